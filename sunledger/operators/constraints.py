"""Validate rows against a table schema without failing the job on invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def cast_and_validate(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types in `schema` and report each row's violations. Other columns pass through.

    Numbers are rounded half away from zero to their column's scale, and schema columns missing from `df`
    are filled with null. Values that fail the cast become null, and their column names are listed in sorted
    order in `bad_columns`. `is_incomplete` flags rows that are missing a required value.
    """
    input_columns = df.columns
    source_exprs = {
        name: f"`{name}`" if name in input_columns else "NULL" for name in schema.names
    }
    cast_exprs = [
        f"try_cast({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS `_fit_{field.name}`"
        for field in schema
    ]
    cast_checks = [
        f"if({source_exprs[name]} IS NOT NULL AND `_fit_{name}` IS NULL, '{name}', '')"
        for name in sorted(source_exprs)
    ]
    null_checks = [
        f"{source_exprs[field.name]} IS NULL" for field in schema if not field.nullable
    ]
    return df.selectExpr("*", *cast_exprs).selectExpr(
        *(f"`{name}`" for name in input_columns if name not in source_exprs),
        *(f"`_fit_{name}` AS `{name}`" for name in source_exprs),
        f"array_remove(array({', '.join(cast_checks)}), '') AS bad_columns",
        f"{' OR '.join(null_checks) or 'false'} AS is_incomplete",
    )
