"""Per-key linear regression from sufficient statistics that Spark aggregates in a single pass.

The sums are exact decimals and each key's normal equations are solved with rational arithmetic, so the
fit is independent of row order and detecting a singular system needs no tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.session import shipped


def fit_ols_per_key(
    samples_df: DataFrame,
    keys: Sequence[str],
    target: Column,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit ordinary least squares of `target` on `features` for each key. Both must be non-null decimals.

    Returns the keys, the `samples` count, `intercept`, one coefficient column per feature, and `rmse`.
    The intercept, coefficients and `rmse` are null where the solution is not unique.
    """
    output_columns = ["intercept", *features, "rmse"]

    @F.pandas_udf(", ".join(f"{name} double" for name in output_columns))
    @shipped
    def solve(moments: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_solve_normal_equations(sums, len(output_columns)) for sums in moments],
            columns=output_columns,
            dtype=float,
        )

    terms = [F.lit(1), *features.values(), target]
    product_sums = [
        F.sum(left * right).cast("string")
        for left, right in combinations_with_replacement(terms, 2)
    ]
    return (
        samples_df.groupBy(*keys)
        .agg(F.count("*").alias("samples"), F.array(*product_sums).alias("moments"))
        .select(*keys, "samples", solve("moments").alias("fit"))
        .select(*keys, "samples", "fit.*")
    )


def _solve_normal_equations(sums: Sequence[str], size: int) -> list[float | None]:
    """Run Gauss-Jordan elimination on the Gram matrix, leaving the residual sum of squares in its last entry."""
    upper_triangle = dict(
        zip(combinations_with_replacement(range(size), 2), map(Fraction, sums))
    )
    matrix = [
        [upper_triangle[min(row, column), max(row, column)] for column in range(size)]
        for row in range(size)
    ]
    for step in range(size - 1):
        if matrix[step][step] == 0:
            return [None] * size
        pivot_row = [value / matrix[step][step] for value in matrix[step]]
        matrix = [
            [
                value - row[step] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in matrix
        ]
        matrix[step] = pivot_row
    *coefficients, squared_error = (row[-1] for row in matrix)
    return [*map(float, coefficients), math.sqrt(squared_error / upper_triangle[0, 0])]
