"""Filter sites by a LIKE pattern using predicates that can be pushed down to Parquet."""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many matching names, apply the pattern directly, since such a long IN list would skip little data.
_MAX_LISTED_NAMES = 1000
# The literal ASCII prefix of a pattern, capped in length so that all its case variants can be enumerated.
_LITERAL_PREFIX = re.compile(r"[^%_\\\x80-\U0010FFFF]{0,5}")
# The two non-ASCII characters whose lowercase form starts with an ASCII letter.
_UNICODE_UPPERCASE_VARIANTS = {"i": "İ", "k": "\N{KELVIN SIGN}"}


def filter_by_site_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose site name matches the case-insensitive LIKE `pattern`.

    `%` and `_` are wildcards, a backslash escapes the next character, and a pattern ending in an unescaped
    backslash matches nothing. Parquet statistics cannot evaluate ILIKE, so the pattern is first resolved to distinct
    site names with a prefix-filtered scan of that column. The rows are then selected with an IN predicate.
    """
    matched_df = df.filter(_matches_prefix(pattern) & _matches_pattern(pattern))
    site_names = [
        row.site_name
        for row in matched_df.select("site_name").distinct().take(_MAX_LISTED_NAMES + 1)
    ]
    return (
        matched_df
        if len(site_names) > _MAX_LISTED_NAMES
        else df.filter(F.col("site_name").isin(site_names))
    )


def _matches_pattern(pattern: str) -> Column:
    if (len(pattern) - len(pattern.rstrip("\\"))) % 2:
        return F.lit(False)
    # Spark only allows a backslash before a wildcard or another backslash.
    normalized_pattern = re.sub(r"(\\[%_\\])|\\", lambda match: match[1] or "", pattern)
    return F.col("site_name").ilike(normalized_pattern)


def _matches_prefix(pattern: str) -> Column:
    prefix = _LITERAL_PREFIX.match(pattern)[0].lower()
    case_variants = [
        sorted({char, char.upper(), _UNICODE_UPPERCASE_VARIANTS.get(char, char)})
        for char in prefix
    ]
    return reduce(
        or_,
        (
            F.col("site_name").startswith("".join(variant))
            for variant in product(*case_variants)
        ),
    )
