"""Test license notice matching against a brute-force word search and with random edits."""

import re
import string
from random import Random

import pytest

from sunledger.llm import queries
from sunledger.llm.licenses import (
    COMMON_NOTICES,
    NOTICES,
    LicenseNotice,
    NoticeMatcher,
    scan_licenses,
)
from tests.llm.corpus import with_conflicting_columns, make_documents_df, random_text
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

FINDER = NoticeMatcher(NOTICES)


def brute_force_matches(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [(notice.phrase.split(), notice.label) for notice in COMMON_NOTICES]
    return len(words), [
        (pos, label)
        for pos in range(len(words))
        for p, label in phrases
        if words[pos : pos + len(p)] == p
    ]


def test_report_matches_brute_force(spark, corpus, documents):
    expected = []
    for row in documents:
        word_count, matches = brute_force_matches(row["text"])
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        bounds = {
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
        }
        counts = {"n_words": word_count, "n_base": len(matches)}
        expected.append(
            {"doc_id": row["doc_id"], **counts, **bounds, "base_labels": labels}
        )
    report_df = queries.license_scan(spark, corpus)
    assert any(row["n_base"] for row in expected)
    assert_same_rows(report_df.drop("labels", "score"), expected)
    for row in collect_rows(report_df):
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_finds_exact_matches_in_random_sequences_of_notice_words():
    rng = Random(0)
    words = "gnu general public license License APACHE cc CC by mit submit licenses émit licence".split()
    common_phrases = {notice.phrase for notice in COMMON_NOTICES}
    for _ in range(300):
        text = "".join(
            rng.choice(words) + rng.choice([" ", "-", "_\n", " ", ""])
            for _ in range(25)
        )
        word_count, matches = FINDER.scan(text.encode())
        exact_matches = [
            (word_index, label)
            for label, phrase, edits, word_index, *_ in matches
            if not edits and phrase in common_phrases
        ]
        assert (word_count, exact_matches) == brute_force_matches(text)


@pytest.mark.parametrize(
    "notice",
    [notice for notice in NOTICES if notice.max_edits],
    ids=lambda notice: notice.phrase,
)
def test_matches_notices_within_max_edit_distance(notice):
    rng = Random(notice.phrase)
    for _ in range(60):
        edited = notice.phrase
        for _ in range(notice.max_edits):
            pos = rng.choice([pos for pos, char in enumerate(edited) if char != " "])
            word = edited[edited.rfind(" ", 0, pos) + 1 :].split()[0]
            edited = (
                edited[:pos]
                + rng.choice(["x", edited[pos] + "é", *[""] * (len(word) > 1)])
                + edited[pos + 1 :]
            )
        text = " ".join(
            [
                random_text(rng, rng.randint(0, 3)),
                edited,
                random_text(rng, rng.randint(0, 3)),
            ]
        )
        edit_distances = [
            edits
            for _, phrase, edits, *_ in FINDER.scan(text.encode())[1]
            if phrase == notice.phrase
        ]
        assert len(edit_distances) == 1 and edit_distances[0] <= notice.max_edits, text


def test_spans_index_original_text_and_columns_are_preserved(spark):
    texts = [
        "é😀 under the GNU  Genral\nPublic Licence, v3",
        "gnu gxnxral pxblxc license",
        None,
        "MIT license. " * 5000,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    scanned_df = scan_licenses(docs_df)
    (match,), over_limit_matches, null_matches, repeated_matches = (
        notices for _, notices in collect_sorted_values(scanned_df, "doc_id", "notices")
    )
    assert texts[0][match["start"] : match["end"]] == "GNU  Genral\nPublic Licence"
    assert (
        match["label"],
        match["edits"],
        match["word"],
        over_limit_matches,
        null_matches,
        len(repeated_matches),
    ) == ("gpl", 2, 3, [], [], 5000)
    assert scanned_df.columns == docs_df.columns


def test_empty_input_returns_no_rows(no_documents):
    assert scan_licenses(no_documents).collect() == []


def test_rejects_notice_too_short_for_max_edits():
    with pytest.raises(ValueError, match="longer than"):
        NoticeMatcher([LicenseNotice("bsd", "bsd", 3)])
