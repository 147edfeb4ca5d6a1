"""Apply a change log to the site registry.

The log is ordered, but it does not need to be replayed sequentially. A site is inserted once, and
each later edit overwrites one field: its location, its enabled flag or the serial in one inverter slot.
The final state is therefore the latest edit per field, which can be computed as an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.operators.latest import get_max_row_per_key
from sunledger.operators.ranking import with_global_row_number
from sunledger.sources import schemas

# Field indices for the location and the enabled flag. Indices from 0 up refer to the serial in that slot of `inverters`.
_PLACE, _SWITCH = -2, -1


def validate_adds(changes: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each submitted new site with defaults applied, its `violations` and an `accepted` flag.

    A name is taken if it exists in the registry or in an earlier add that has no other violations.
    """
    adds = changes.filter(F.col("kind") == "add").dropDuplicates(["change_id"])
    row_checks = _validation_checks()
    taken_names = get_initial_site_states(sites, changes).select(
        "site_name", "added_by", F.lit(True).alias("is_owned")
    )
    is_taken = F.col("is_owned") & _is_after_position("added_by")
    checks = [
        F.when(failed, name)
        for name, failed in {**row_checks, "name_taken": is_taken}.items()
    ]
    violations = F.array_compact(F.array(*checks))
    return adds.join(taken_names, "site_name", "left").select(
        "change_id",
        "site_name",
        _enabled_by_default().alias("enabled"),
        (F.size(violations) == 0).alias("accepted"),
        violations.alias("violations"),
    )


def get_new_sites(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the earliest valid add for each name not in `sites`, with its log position as `added_by`."""
    is_valid = ~F.array_contains(F.array(*_validation_checks().values()), True)
    return (
        changes.filter((F.col("kind") == "add") & is_valid)
        .withColumn("enabled", _enabled_by_default())
        .groupBy("site_name")
        .agg(
            F.min(_log_position()).alias("added_by"),
            F.min_by(F.struct(*schemas.SITE_DETAIL_COLUMNS[1:]), _log_position()).alias(
                "details"
            ),
        )
        .join(sites.select("site_name"), "site_name", "left_anti")
        .select("site_name", "details.*", "added_by")
        .withColumns(
            dict.fromkeys(["created_at", "updated_at"], F.col("added_by.changed_at"))
        )
    )


def assign_site_ids(new_sites: DataFrame, sites: DataFrame) -> DataFrame:
    """Assign `new_sites` consecutive ids above the maximum id in `sites`, in the order they were added."""
    max_id = sites.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return with_global_row_number(new_sites, ["added_by"], "id").withColumn(
        "id", F.col("id") + max_id
    )


def get_initial_site_states(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the state of every existing and newly added site before any edits."""
    return sites.unionByName(get_new_sites(sites, changes), allowMissingColumns=True)


def get_field_edits(initial_states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the edits that apply to `initial_states`, as `site_name`, `field` and an `edit` struct.

    Edits to unknown sites, edits that precede a site's add, and serial edits for an empty slot are dropped.
    """
    kind = F.col("kind")
    index = F.col("inverter_index")
    field = (
        F.when(kind == "locate", _PLACE)
        .when((kind == "enable") & F.col("enabled").isNotNull(), _SWITCH)
        .when((kind == "serial") & (index >= 0), index)
    )
    edit = F.struct(
        "changed_at",
        "change_id",
        "location",
        "latitude",
        "longitude",
        "enabled",
        "inverter_sn",
    )
    has_target = (F.col("field") < 0) | F.get("inverters", "field").isNotNull()
    return (
        changes.select(
            "site_name",
            "changed_at",
            "change_id",
            field.alias("field"),
            edit.alias("edit"),
        )
        .filter(F.col("field").isNotNull())
        .join(initial_states.select("site_name", "added_by", "inverters"), "site_name")
        .filter(_is_after_position("added_by") & has_target)
        .select("site_name", "field", "edit")
    )


def collect_edits() -> Column:
    """Collect one `edit` per `field` into an array. Its size is at most the site's number of inverter slots plus two."""
    return F.collect_list(F.struct("field", "edit")).alias("edits")


def all_field_indices() -> Column:
    """Return the indices of all of a site's editable fields, in ascending order."""
    return F.sequence(
        F.lit(_PLACE), F.greatest(F.size("inverters") - 1, F.lit(_SWITCH))
    )


def apply_edits(sites: DataFrame, complete: bool = False) -> DataFrame:
    """Apply each site's `edits` (a `collect_edits` array or null) to its columns, using the first entry per field.

    Args:
        complete: Whether the array has an entry for each of `all_field_indices`, in order, and can be indexed directly.
    """
    sites = sites.withColumn("edited_fields", F.col("edits.field"))

    def get_edited_value(field: Column | int, name: str, default: Column) -> Column:
        index = (
            F.lit(field) - _PLACE
            if complete
            else F.array_position("edited_fields", field).cast("int") - 1
        )
        edit = F.get("edits", index)["edit"]
        return F.when(edit.isNotNull(), edit[name]).otherwise(default)

    def update_serial(inverter: Column, slot: Column) -> Column:
        return inverter.withField(
            "inverter_sn",
            get_edited_value(slot, "inverter_sn", inverter["inverter_sn"]),
        )

    return sites.withColumns(
        {
            **{
                name: get_edited_value(_PLACE, name, F.col(name))
                for name in ("location", "latitude", "longitude")
            },
            "enabled": get_edited_value(_SWITCH, "enabled", F.col("enabled")),
            "inverters": F.transform("inverters", update_serial),
            "updated_at": F.greatest(
                "updated_at", F.array_max("edits.edit.changed_at")
            ),
        }
    ).drop("edits", "edited_fields")


def apply_site_changes(initial_states: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all edits in `changes` to `initial_states`."""
    latest_edits = get_max_row_per_key(
        get_field_edits(initial_states, changes), ["site_name", "field"], ["edit"]
    )
    return apply_edits(
        initial_states.join(
            latest_edits.groupBy("site_name").agg(collect_edits()), "site_name", "left"
        )
    )


def build_merged_registry(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the full change log into the registry. The result is equivalent to replaying the changes in order."""
    new_sites = assign_site_ids(get_new_sites(sites, changes), sites)
    initial_states = sites.unionByName(new_sites, allowMissingColumns=True)
    return apply_site_changes(initial_states, changes).select(*sites.columns)


def _log_position() -> Column:
    return F.struct("changed_at", "change_id")


def _is_after_position(position_col: str) -> Column:
    """Return whether a change comes after the log position in `position_col`. Null means the start of the log."""
    return F.col(position_col).isNull() | (_log_position() > F.col(position_col))


def _enabled_by_default() -> Column:
    return F.coalesce("enabled", F.lit(True))


def _validation_checks() -> dict[str, Column]:
    """Return the row-level checks for an add, mapping each violation name to its failure condition."""
    return {
        "missing_name": F.col("site_name").isNull(),
        "missing_display_name": F.col("display_name").isNull(),
        "bad_source_type": ~F.coalesce(
            F.col("source_type").isin(*schemas.VENDORS), F.lit(False)
        ),
    }
