"""Detect short license notices in text with fuzzy matching.

A notice that allows `k` edits is split into `k + 1` seeds. Since `k` edits cannot affect all of them, every
occurrence contains at least one seed unchanged. A single Aho-Corasick pass finds all seeds, and bounded
edit-distance matching then verifies only a small window around each. The scan needs no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sunledger.llm.common.texts import apply_text_udf


class LicenseNotice(NamedTuple):
    """A phrase that indicates a license, and the maximum Levenshtein distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int = 0


# The names by which the four most common licenses are cited.
COMMON_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license", 1),
)
# Additional license names, and boilerplate phrases from license texts.
NOTICES = (
    *COMMON_NOTICES,
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZATION_TABLE = bytes(
    value if _WORD_PATTERN.match(chr(value)) else 32 for value in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add the word count of each row's `text` (`n_words`) and the `notices` found in it, in text order.

    Words are runs of letters, digits and non-ASCII characters. Texts and phrases are normalized before matching:
    A-Z is lowercased and words are joined by single spaces. Each match has a `label`, a `phrase`, its number of
    `edits`, the 0-based index of its first `word`, and the `start` and `end` code point offsets of its words in the
    text. Every exact match is reported; a fuzzy match only if no better match of the same phrase overlaps it.

    Null text is treated as empty. Each row is scanned in full and independently, so duplicate rows give duplicate
    results. Other columns are preserved, except that those named like an added column are overwritten.
    """
    scan_result = apply_text_udf(NoticeMatcher(notices).scan_all, _SCAN_RESULT_TYPE)
    return docs.withColumns(
        {name: scan_result[name] for name in _SCAN_RESULT_TYPE.names}
    )


class NoticeMatcher:
    """Matches license notices using a seed automaton and one fuzzy regex per notice."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self.notices = list(notices)
        self.phrases = [
            b" ".join(_words(notice.phrase.encode())).decode() for notice in notices
        ]
        if not notices or any(
            len(phrase) <= notice.max_edits
            for phrase, notice in zip(self.phrases, notices)
        ):
            raise ValueError(
                "Give at least one notice, each longer than its number of edits"
            )
        self.patterns = [
            regex.compile(
                rf"(?b)(?<= )(?=[^ ])(?:{regex.escape(phrase)}){{e<={notice.max_edits}}}(?<=[^ ])(?= )"
            )
            for phrase, notice in zip(self.phrases, notices)
        ]
        self.seeds = ahocorasick.Automaton()
        for notice_index, (phrase, notice) in enumerate(zip(self.phrases, notices)):
            # The spaces around a phrase are never edited, and make its first and last seeds more selective.
            padded, num_seeds = f" {phrase} ", notice.max_edits + 1
            for start, end in pairwise(
                len(padded) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = padded[start:end]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, []), (notice_index, end - 2)]
                )
        self.seeds.make_automaton()

    def scan_all(self, texts: pa.Array) -> pa.Array:
        """Apply `scan` to each text in an Arrow array."""
        return pa.array(
            [self.scan(text) for text in texts.cast(pa.binary()).to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and the notices found in it."""
        words = _words(text)
        normalized = f" {b' '.join(words).decode()} "
        matches = sorted(_select_best_matches(set(self._verified(normalized))))
        if not matches:
            return len(words), []
        spans = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
        normalized_starts = list(
            accumulate((end - start + 1 for start, end in spans), initial=1)
        )
        results = []
        for start, end, notice_index, edits in matches:
            first_word = bisect_right(normalized_starts, start) - 1
            last_word = bisect_right(normalized_starts, end - 1) - 1
            label, phrase, _ = self.notices[notice_index]
            results.append(
                (
                    label,
                    phrase,
                    edits,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                )
            )
        return len(words), results

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield `(edits, start, end, notice_index)` for each verified match around a seed hit."""
        candidates = {
            (notice_index, pos - offset)
            for pos, entries in self.seeds.iter(normalized)
            for notice_index, offset in entries
        }
        for notice_index, start in candidates:
            phrase = self.phrases[notice_index]
            margin = self.notices[notice_index].max_edits + 1
            if start > 0 and normalized.startswith(f" {phrase} ", start - 1):
                yield 0, start, start + len(phrase), notice_index
                continue
            window_start = max(start - margin, 0)
            if match := self.patterns[notice_index].search(
                normalized[window_start : start + len(phrase) + margin]
            ):
                yield sum(
                    match.fuzzy_counts
                ), window_start + match.start(), window_start + match.end(), notice_index


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _select_best_matches(
    matches: set[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield `(start, end, notice_index, edits)` for exact matches, and fuzzy matches that overlap no better one."""
    covered = set()
    for edits, start, end, notice_index in sorted(matches):
        positions = {(notice_index, pos) for pos in range(start, end)}
        if not edits or covered.isdisjoint(positions):
            covered |= positions
            yield start, end, notice_index, edits
