"""Publish reports as JSON files for a web front end."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField, TimestampType

from sunledger.functions import loose_json
from sunledger.functions.labels import utc_text
from sunledger.sources.files import Folder

# Marker file that identifies a folder as an export. JSON readers skip files that start with an underscore.
_EXPORT_MARKER = "_EXPORT"


def export_json(reports: Mapping[str, DataFrame], target_dir: str) -> dict[str, str]:
    """Write each report as JSON Lines to `<target_dir>/<name>` and return the output paths by report name.

    Every object includes every column, even when null. Decimals and timestamps are serialized as
    strings, since a JSON reader would parse a number as a float.

    Exports are staged and moved into place only after all writes succeed. Nothing is deleted: previous exports
    are archived under `<target_dir>/_earlier`, and an existing folder that is not an export raises `FileExistsError`.
    """
    if not reports:
        return {}
    folder = Folder(next(iter(reports.values())).sparkSession, target_dir)
    run_id = uuid.uuid4().hex
    for name in reports:
        if folder.exists(name) and not folder.exists(f"{name}/{_EXPORT_MARKER}"):
            raise FileExistsError(f"{folder.path}/{name} is not an earlier export")
    for name, report in reports.items():
        json_safe_df = report.select(
            *(_to_json_safe(field).alias(field.name) for field in report.schema)
        )
        json_safe_df.write.json(
            f"{folder.path}/_pending/{name}-{run_id}", ignoreNullFields=False
        )
        folder.write_text(f"_pending/{name}-{run_id}/{_EXPORT_MARKER}", run_id)
    folder.make("_earlier")
    for name in reports:
        is_path_available = not folder.exists(name) or folder.rename(
            name, f"_earlier/{name}-{run_id}"
        )
        if not (is_path_available and folder.rename(f"_pending/{name}-{run_id}", name)):
            raise OSError(f"Could not publish {folder.path}/{name}")
    return {name: f"{folder.path}/{name}" for name in reports}


def parse_exported_fields(json_lines: DataFrame, report_name: str) -> DataFrame:
    """Parse exported JSON Lines into one row per object and field, with its JSON type and string value."""
    field_value = F.col("member")
    return (
        json_lines.select(F.parse_json("value").alias("object"))
        .select(
            loose_json.get_string("object", "site_name").alias("site_name"),
            F.coalesce(loose_json.get_string("object", "day"), F.lit("")).alias("day"),
            F.explode(loose_json.variant_to_map("object")).alias("field", "member"),
        )
        .filter(~F.col("field").isin("site_name", "day"))
        .select(
            F.lit(report_name).alias("report"),
            "site_name",
            "day",
            "field",
            loose_json.json_type(field_value).alias("json_type"),
            field_value.cast("string").alias("value"),
        )
    )


def _to_json_safe(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return utc_text(value)
    return (
        value.cast("string")
        if isinstance(field.dataType, (DecimalType, DateType))
        else value
    )
