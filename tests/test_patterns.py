"""Compare prefiltered LIKE matching with a brute-force check of every pattern against every text."""

import re
from itertools import product

from pyspark.sql import functions as F

from sunledger.operators import patterns as operator
from tests.support import make_df, collect_sorted_values


def count_matches(spark, patterns, texts):
    totals_df = operator.aggregate_by_pattern(
        make_df(
            spark, [{"pattern": pattern} for pattern in patterns], "pattern string"
        ),
        make_df(spark, [{"text": text} for text in texts], "text string"),
        {"matches": (F.sum, F.lit(1))},
    )
    return dict(collect_sorted_values(totals_df, "pattern", "matches"))


def words(alphabet, max_length):
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in product(alphabet, repeat=length)
    ]


def test_all_short_patterns_and_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(operator, "_TEXTS_PER_LANE", 7)
    patterns = words("a🌞%_\\", 4)
    texts = words("a🌞%\n\\", 4)
    expected = {}
    for pattern in patterns:
        tokens = re.findall(r"\\.|.", pattern)
        regex = "".join(
            {"%": ".*", "_": ".", "\\": "(?!)"}.get(token, re.escape(token[-1]))
            for token in tokens
        )
        if count := sum(bool(re.fullmatch(regex, text, re.DOTALL)) for text in texts):
            expected[pattern] = count
    assert count_matches(spark, patterns, texts) == expected


def test_pathological_patterns_do_not_hang_or_crash(spark):
    patterns = [
        "%a" * 30 + "%b",
        "%a" * 30,
        "%_" * 20_000,
        "%" * 20_000,
        "\\a" * 20_000 + "%",
        "(%",
        "%[a",
    ]
    assert count_matches(spark, patterns, ["b" + "a" * 80]) == {
        "%a" * 30: 1,
        "%" * 20_000: 1,
    }
