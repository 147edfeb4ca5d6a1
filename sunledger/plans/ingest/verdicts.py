"""Rejection reasons and schema validation for landed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.operators.constraints import cast_and_validate

NOT_REGISTERED = "not_registered"
UNDECODABLE = "undecodable"
TOO_SOON = "too_soon"
OVERFLOW = "overflow"
INCOMPLETE = "incomplete"
# Applies to a whole file, since its individual records cannot be read.
UNREADABLE = "unreadable"


def validate_rows(
    df: DataFrame, schema: StructType, id_column: str, rejection_reason: Column
) -> DataFrame:
    """Cast and validate decoded rows against `schema`. The feed's `rejection_reason` takes precedence over schema errors."""
    typed_df = cast_and_validate(df.withColumn("refusal", rejection_reason), schema)
    reason = F.coalesce(
        "refusal",
        F.when(F.size("bad_columns") > 0, OVERFLOW),
        F.when(F.col("is_incomplete") | F.col(id_column).isNull(), INCOMPLETE),
    )
    bad_columns = F.when(F.col("refusal").isNull(), F.col("bad_columns")).otherwise(
        F.array()
    )
    return typed_df.select(
        id_column,
        *schema.names,
        reason.alias("reason"),
        bad_columns.alias("bad_columns"),
    )
