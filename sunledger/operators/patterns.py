"""Match many LIKE patterns against many texts without a cross join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.operators.sequence import CombineFn
from sunledger.session import checkpoint_to_shared_folder

_NGRAM_SIZE = 3
_TEXTS_PER_LANE = 10_000


def aggregate_by_pattern(
    patterns: DataFrame,
    texts: DataFrame,
    totals: Mapping[str, tuple[CombineFn, Column]],
) -> DataFrame:
    """Aggregate the matching rows of `texts` for each distinct `pattern` that matches at least one `text`.

    In a pattern, `%` matches any sequence of characters, `_` matches one character, and a backslash escapes
    the next character. A pattern ending in an unescaped backslash matches nothing. Only candidate pairs
    produced by an equi-join on a blocking key are tested:

    - a pattern without wildcards joins to the identical text;
    - a pattern with a literal part joins to the texts containing its rarest n-gram of up to three characters;
    - a wildcard-only pattern depends only on text length, so it joins to one pre-aggregated row per length.

    Args:
        totals: Maps each output column to an aggregate function and its input expression. The function must
            be able to merge its own partial results.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()]
    values_df = texts.withColumns({name: value for name, (_, value) in totals.items()})
    text_totals_df = checkpoint_to_shared_folder(
        values_df.groupBy("text").agg(*agg_exprs)
    )
    parsed_df = _parse_patterns(checkpoint_to_shared_folder(patterns))
    exact_matches_df = parsed_df.filter(~F.col("has_wildcard")).join(
        text_totals_df, F.col("literals")[0] == F.col("text")
    )

    length_totals_df = text_totals_df.groupBy(F.length("text").alias("length")).agg(
        F.min("text").alias("text"), *agg_exprs
    )
    index_df = text_totals_df.withColumn(
        "clue", F.explode(_all_ngrams(F.col("text")))
    ).unionByName(length_totals_df.drop("length").withColumn("clue", F.lit("")))
    wildcard_matches_df = _match_patterns(parsed_df.filter("has_wildcard"), index_df)
    return (
        exact_matches_df.select("pattern", *totals)
        .union(wildcard_matches_df.select("pattern", *totals))
        .groupBy("pattern")
        .agg(*agg_exprs)
    )


def _match_patterns(patterns: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join each pattern to its matches in the inverted index, using its rarest n-gram (`clue`) as the join key."""
    pattern_columns = ["pattern", "regex", "min_length"]
    rarest_ngram_df = (
        patterns.select(
            *pattern_columns,
            F.explode(_longest_ngrams(F.col("literals"))).alias("clue"),
        )
        .join(index_df.groupBy("clue").count(), "clue", "left")
        .groupBy(*pattern_columns)
        .agg(F.min(F.struct("count", "clue")).alias("rarest"))
        .select(
            *pattern_columns,
            "rarest.clue",
            F.ceil(F.col("rarest.count") / _TEXTS_PER_LANE).alias("lanes"),
        )
    )
    # Salt frequent n-grams so that no single task has to test all of their texts.
    salt = F.pmod(F.xxhash64("text"), "lanes")
    salted_df = index_df.join(
        rarest_ngram_df.select("clue", "lanes").distinct(), "clue"
    ).withColumn("lane", salt)
    replicated_df = rarest_ngram_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    # Check the length first: a pattern far longer than any text could overflow the regex compiler's stack.
    return salted_df.join(replicated_df, ["clue", "lane"]).filter(
        "if(length(text) < min_length, false, text RLIKE regex)"
    )


def _parse_patterns(patterns: DataFrame) -> DataFrame:
    """Return valid patterns with the `literals` between wildcards, the `min_length` of a match, and a `regex`."""
    token_regex = r"(?s)%++|_|(?:[^%_\\]++|\\.)++|\\"
    tokens = F.col("tokens")

    def is_wildcard(token: Column) -> Column:
        return token.startswith("%") | (token == "_")

    def unescape(token: Column) -> Column:
        return F.regexp_replace(token, r"(?s)\\(.)", "$1")

    def to_regex(token: Column) -> Column:
        escaped = F.regexp_replace(unescape(token), r"\p{Punct}", r"\\$0")
        # Each `%` opens an atomic group. The earliest match is always as good as a later one, so this
        # safely prevents catastrophic backtracking (exponential time) on malicious patterns.
        return (
            F.when(token.startswith("%"), ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(escaped)
        )

    return (
        patterns.withColumn(
            "tokens", F.regexp_extract_all("pattern", F.lit(token_regex), 0)
        )
        .filter(~F.array_contains(tokens, "\\"))
        .select(
            "pattern",
            F.regexp_count("pattern", F.lit(r"(?s)\\.|[^%]")).alias("min_length"),
            F.exists(tokens, is_wildcard).alias("has_wildcard"),
            F.transform(
                F.filter(tokens, lambda token: ~is_wildcard(token)), unescape
            ).alias("literals"),
            F.format_string(
                r"(?s)\A(?>%s\z)", F.array_join(F.transform(tokens, to_regex), "")
            ).alias("regex"),
        )
        .withColumn(
            "literals",
            F.when(F.size("literals") > 0, F.col("literals")).otherwise(F.lit([""])),
        )
    )


def _ngrams(text: Column, size: int) -> Column:
    """Return the character n-grams of length `size` in `text`, or the text itself if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.substring(text, start, size))


def _all_ngrams(text: Column) -> Column:
    ngrams = F.concat(*(_ngrams(text, size) for size in range(1, _NGRAM_SIZE + 1)))
    return F.array_remove(F.array_distinct(ngrams), "")


def _longest_ngrams(literals: Column) -> Column:
    return F.array_distinct(
        F.flatten(F.transform(literals, lambda literal: _ngrams(literal, _NGRAM_SIZE)))
    )
