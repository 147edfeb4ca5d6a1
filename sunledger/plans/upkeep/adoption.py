"""Bootstrap a store from an existing deployment's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.plans.upkeep.backfill import VerificationError
from sunledger.sources import schemas
from sunledger.sources.store import Store


def bootstrap_table(store: Store, name: str, df: DataFrame) -> None:
    """Load `df` into the store's empty table `name`. Nothing is committed if any row violates a constraint."""
    table = store.table(name)
    base_version = table.version()
    if base_version.folders and not table.read(version=base_version).isEmpty():
        raise FileExistsError(f"{table.path} already holds rows")

    def validate_constraints(staged_df: DataFrame) -> None:
        for violation, invalid_df in _find_constraint_violations(
            staged_df, name
        ).items():
            if example := invalid_df.first():
                raise VerificationError(f"{name} has {violation}, as in {example}")

    table.replace(df, based_on=base_version, check=validate_constraints)


def _find_constraint_violations(df: DataFrame, name: str) -> dict[str, DataFrame]:
    required_cols = [
        column.name for column in schemas.SCHEMAS_BY_NAME[name] if not column.nullable
    ]
    violations = {
        "a missing required value": df.filter(
            " OR ".join(f"{column} IS NULL" for column in required_cols)
        )
    }
    if name == "sites":
        violations["an unknown vendor"] = df.filter(
            ~F.col("source_type").isin(*schemas.VENDORS)
        )
        for key in ("id", "site_name"):
            violations[f"a repeated {key}"] = (
                df.groupBy(key).count().filter(F.col("count") > 1)
            )
    return violations
