"""Retry records quarantined as unregistered and report the outcome of every ingested record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.loose_json import LOSSLESS_JSON_OPTIONS
from sunledger.operators.periods import daily_spans
from sunledger.plans.ingest import loader, verdicts
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources import schemas
from sunledger.sources.store import Store

RECORD_KEYS = ["feed", "record_id"]


def filter_unregistered(quarantine: DataFrame) -> DataFrame:
    """Return the records quarantined as unregistered, which may become valid after a registry change."""
    return quarantine.filter(F.col("reason") == verdicts.NOT_REGISTERED)


def retry_unregistered(
    store: Store, feed: loader.Feed, rules: loader.ValidationRules
) -> None:
    """Revalidate a feed's unregistered records from their raw content in the quarantine.

    Accepted records are stored before being removed from the quarantine, so a failure in between loses no data and
    the next retry completes the removal. Records that are still rejected stay quarantined with their current reason.
    """
    loader.ensure_tables(store, feed)
    base_version = store.quarantine.version()
    is_retryable = (F.col("feed") == feed.name) & (
        F.col("reason") == verdicts.NOT_REGISTERED
    )
    raw = F.from_json("raw", feed.landed_schema, LOSSLESS_JSON_OPTIONS).alias("raw")
    records = checkpoint_to_shared_folder(
        store.quarantine.read(version=base_version)
        .filter(is_retryable)
        .select(raw)
        .select("raw.*")
    )
    days = store.quarantine.partitions_of(records)
    spans = daily_spans(records)
    if not days:
        return
    pending = records.join(feed.stored_rows(store, spans), feed.id_column, "left_anti")
    validated = checkpoint_to_shared_folder(
        loader.validate_records(
            store, feed, loader.repartition_for_decoding(feed, pending), rules, spans
        )
    )
    if not (accepted := loader.get_accepted_rows(feed, validated)).isEmpty():
        store.table(feed.stored_table).append(accepted)
    unchanged_rows = (
        store.quarantine.read(days, base_version)
        .filter(~is_retryable)
        .select(*schemas.QUARANTINE.names)
    )
    store.quarantine.replace(
        unchanged_rows.unionByName(
            loader.build_quarantine_rows(feed, validated, pending)
        ),
        days,
        based_on=base_version,
    )


def get_record_outcomes(store: Store) -> DataFrame:
    """Return each ingested record's outcome: the sites it was stored for (`stored_for`) or its quarantine `reason`.

    `with_temp` counts the record's rows that have an inverter or air temperature.
    """
    quarantined = (
        store.quarantine.read()
        .filter(F.col("reason") != verdicts.UNREADABLE)
        .select(*RECORD_KEYS, "time", "reason")
    )
    feed_name_cases = [
        F.when(F.col("source_type") == feed.vendor, feed.name)
        for feed in loader.FEEDS
        if feed.vendor
    ]
    polls = store.readings.read().select(
        F.coalesce(*feed_name_cases), "poll_id", "time", "site_name", "inverter_temp"
    )
    fetches = store.weather.read().select(
        F.lit(loader.WEATHER.name), "fetch_id", "time", "site_name", "temp_c"
    )
    stored = polls.union(fetches).toDF(*RECORD_KEYS, "time", "site_name", "temp")
    return (
        quarantined.unionByName(
            stored.filter("feed IS NOT NULL AND record_id IS NOT NULL"),
            allowMissingColumns=True,
        )
        .groupBy(*RECORD_KEYS)
        .agg(
            F.min("time").alias("time"),
            F.sort_array(F.collect_list("site_name")).alias("stored_for"),
            F.count("temp").alias("with_temp"),
            F.when(F.count("site_name") == 0, F.min("reason")).alias("reason"),
        )
    )
