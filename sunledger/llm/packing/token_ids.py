"""Encode texts as token ids with a `tokenizers` definition, caching the ids of each word."""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import tokenizers

from sunledger.llm.common.arrays import unpack_column
from sunledger.llm.common.texts import TokenizedTexts, build_byte_mask

_NON_SPACE_BYTES = build_byte_mask(rb"[^\x20\x09-\x0D]")
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_TRAILING_PUNCTUATION = ".,:;!?%$#)"
# These limits keep each worker's word cache at about 100 MB.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
# Detects whether whitespace, trailing punctuation or the preceding word affects a word's token ids.
_PROBE_TEXT = " It's  a\ttest:\n\nof The 12 3\r\nspaces , e ́ ΟΔΟΣ \x0b'll\x0cend.) "


class TextEncoder:
    """Batch tokenizer for Arrow text columns.

    Many tokenizers discard whitespace and encode each word independently. For those, token ids are assembled from a
    word cache, which is much faster and gives the same result. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = _WordCache(self.tokenizer)
        added_token_probes = [
            f"a{token.content}"
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                _PROBE_TEXT,
                self._words.letters,
                *(f"Word{mark}" for mark in _TRAILING_PUNCTUATION),
                *added_token_probes,
            ]
        )
        self.by_word = _encode_token_ids(self.tokenizer, probe) == b"".join(
            self._words[word] for word in probe.split()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the offsets of each text."""
        if not self.by_word:
            return unpack_column(
                pa.array(
                    [
                        _encode_token_ids(self.tokenizer, text)
                        for text in texts.to_pylist()
                    ]
                ),
                np.uint32,
            )
        words = TokenizedTexts.of(texts, _NON_SPACE_BYTES)
        encoded_words = list(
            map(self._words.__getitem__, words.spellings.to_numpy(zero_copy_only=False))
        )
        ids, offsets = unpack_column(
            pa.array(encoded_words, pa.large_binary()).take(words.codes), np.uint32
        )
        return ids, offsets[words.word_bounds]


class _WordCache(dict):
    """Bounded cache of token ids by word. It never evicts: frequent words tend to appear before it fills up."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        # Precompute each letter's normalized, pre-tokenized form so plain words can be passed directly to the model.
        pieces_by_letter = {letter: self._pieces(letter) for letter in _LATIN_LETTERS}
        self._prepared = {
            ord(letter): pieces[0]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        self.letters = "".join(map(chr, self._prepared))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        if not stem or stem.strip(self.letters):
            ids = _encode_token_ids(self._tokenizer, word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = array(
                "I",
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._prepared))
                ],
            ).tobytes()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _encode_token_ids(tokenizer: tokenizers.Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
