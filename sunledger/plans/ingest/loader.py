"""Load validated records, writing each exactly once to either its target table or the quarantine."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sunledger.functions.loose_json import LOSSLESS_JSON_OPTIONS
from sunledger.operators.periods import STORED_DAY, TimeRange, daily_spans
from sunledger.plans.ingest import cloud, modbus, verdicts, weather
from sunledger.plans.ingest.poll_counter import PollCounter
from sunledger.session import cached, checkpoint_to_shared_folder
from sunledger.sources import schemas
from sunledger.sources.fleet import Fleet, spread
from sunledger.sources.landed import read_landed_files
from sunledger.sources.store import Store
from sunledger.sources.table import Table

log = logging.getLogger(__name__)

ForwardFn = Callable[[DataFrame], None]

# Broadcast up to this many rejections (about 100 bytes each) to avoid shuffling the raw records in the join.
_MAX_BROADCAST_REJECTIONS = 500_000


@dataclass(frozen=True)
class Feed:
    """A source of landed records. `vendor` is the `source_type` of its readings, or None for weather."""

    name: str
    landed_table: str
    stored_table: str
    id_column: str
    vendor: str | None

    @property
    def landed_schema(self) -> StructType:
        """The schema of the feed's raw records."""
        return schemas.SCHEMAS_BY_NAME[self.landed_table]

    @property
    def stored_schema(self) -> StructType:
        """The schema of the target table, with the source record id as the first column."""
        return StructType(
            [
                StructField(self.id_column, LongType()),
                *schemas.SCHEMAS_BY_NAME[self.stored_table],
            ]
        )

    def stored_rows(
        self, store: Store, spans: Sequence[TimeRange] | None = None
    ) -> DataFrame:
        """Read this feed's rows from the target table, optionally only those around the given time ranges."""
        table = store.table(self.stored_table)
        rows = table.read() if spans is None else table.around(spans)
        return rows.filter(F.col("source_type") == self.vendor) if self.vendor else rows


MODBUS = Feed(
    "modbus", "modbus_polls", "solar_readings", "poll_id", schemas.MODBUS_VENDOR
)
CLOUD = Feed("cloud", "cloud_polls", "solar_readings", "poll_id", schemas.CLOUD_VENDOR)
WEATHER = Feed("weather", "weather_fetches", "weather_readings", "fetch_id", None)
FEEDS = (MODBUS, CLOUD, WEATHER)


@dataclass(frozen=True)
class ValidationRules:
    """Validation inputs for a feed: the registered dongles, inverters or sites, plus feed-specific settings."""

    admitted: DataFrame
    registers: Sequence[modbus.Register] = ()
    weather_interval_s: int = weather.MIN_FETCH_INTERVAL_S

    @classmethod
    def of(
        cls, feed: Feed, registry: Fleet, sites: DataFrame | None = None
    ) -> ValidationRules:
        """Build a feed's rules from the current registry. If given, `sites` overrides the registry's sites."""
        sites = registry.sites if sites is None else sites
        if feed == MODBUS:
            return cls(
                modbus.get_dongle_identities(sites),
                modbus.load_registers(registry.table("register_map")),
            )
        if feed == CLOUD:
            return cls(cloud.get_inverter_names(sites, registry.table("cloud_plants")))
        return cls(weather.get_weather_sites(sites))


def ensure_tables(store: Store, feed: Feed) -> None:
    """Create the feed's target table and the quarantine table, or add any missing columns."""
    store.table(feed.stored_table).ensure(feed.stored_schema)
    store.quarantine.ensure(schemas.QUARANTINE)


def read_landed_records(store: Store, feed: Feed, uris: Sequence[str]) -> DataFrame:
    """Read landed files from URIs as listed by Spark. Each unreadable file is recorded once in the quarantine."""
    ensure_tables(store, feed)
    landed, unreadable_paths = read_landed_files(
        store.spark, list(map(unquote, uris)), feed.landed_schema
    )
    if unreadable_paths:
        log.warning("%s: cannot read %s", feed.name, ", ".join(unreadable_paths))
        payloads = [json.dumps({"path": path}) for path in unreadable_paths]
        existing_rows = store.quarantine.read([None]).filter(
            (F.col("feed") == feed.name) & F.col("raw").isin(payloads)
        )
        existing_payloads = {row.raw for row in existing_rows.select("raw").collect()}
        if new_rows := [
            (feed.name, None, None, verdicts.UNREADABLE, [], raw)
            for raw in payloads
            if raw not in existing_payloads
        ]:
            store.quarantine.append(
                store.spark.createDataFrame(new_rows, schemas.QUARANTINE)
            )
    return landed


def get_dedup_time_ranges(
    store: Store, feed: Feed, landed: DataFrame
) -> list[TimeRange]:
    """Return the time ranges to check for duplicates of these records, or none if the store has no dated rows."""
    return (
        daily_spans(landed)
        if _has_dated_rows(store.table(feed.stored_table))
        or _has_dated_rows(store.quarantine)
        else []
    )


def ingest(
    store: Store,
    feed: Feed,
    landed: DataFrame,
    rules: ValidationRules,
    forward: ForwardFn | None = None,
    spans: Sequence[TimeRange] | None = None,
) -> None:
    """Append a feed's accepted rows to its target table and its rejected records to the quarantine.

    Records already in either table are dropped before decoding. This makes ingestion idempotent across redelivery,
    reruns and a failure between the two appends, and means processed records are never revalidated here.

    Args:
        forward: Callback given the accepted rows just before the write. Called again on retry if the job stops
            before they are written.
        spans: The result of `get_dedup_time_ranges` for `landed`, if already computed.
    """
    ensure_tables(store, feed)
    table = store.table(feed.stored_table)
    # Duplicates share a timestamp, so only this batch's time ranges need to be read from the store.
    spans = get_dedup_time_ranges(store, feed, landed) if spans is None else spans
    new_records = repartition_for_decoding(feed, landed).join(
        _get_processed_ids(store, feed, spans), _matches_record_id(feed), "left_anti"
    )
    with cached(validate_records(store, feed, new_records, rules, spans)) as validated:
        counts_by_reason = dict(validated.groupBy("reason").count().collect())
        accepted_count = counts_by_reason.pop(None, 0)
        if accepted_count:
            if forward:
                forward(get_accepted_rows(feed, validated))
            table.append(get_accepted_rows(feed, validated))
        if counts_by_reason:
            should_broadcast = (
                sum(counts_by_reason.values()) <= _MAX_BROADCAST_REJECTIONS
            )
            store.quarantine.append(
                build_quarantine_rows(feed, validated, landed, should_broadcast)
            )
    log.info(
        "%s: stored %d rows, set aside %s",
        feed.name,
        accepted_count,
        counts_by_reason or "none",
    )


def repartition_for_decoding(feed: Feed, records: DataFrame) -> DataFrame:
    """Repartition a JSON feed's records. Call before any join, or Spark runs the join just to count partitions."""
    return records if feed == MODBUS else spread(records)


def validate_records(
    store: Store,
    feed: Feed,
    new_records: DataFrame,
    rules: ValidationRules,
    spans: Sequence[TimeRange],
) -> DataFrame:
    """Decode and validate new records within `spans`, resuming from stored poll counts and weather throttling state."""
    if feed == MODBUS:
        return modbus.judge_polls(new_records, rules.admitted, rules.registers)
    if feed == CLOUD:
        decoded = checkpoint_to_shared_folder(
            cloud.decoded_once(new_records).join(
                rules.admitted, cloud.DEVICE_KEYS, "left"
            )
        )
        usable_polls = decoded.filter(cloud.is_usable()).dropna(subset="inverter_name")
        poll_numbers = PollCounter(store.spark, f"{store.root}/poll_counts").number(
            usable_polls
        )
        return cloud.validate_polls(decoded.join(poll_numbers, "poll_id", "left"))
    decoded = checkpoint_to_shared_folder(weather.decoded_once(new_records, store.zone))
    accepted = weather.throttle_fetches(
        decoded, _get_accepted_weather(store, spans, rules), rules.weather_interval_s
    )
    return weather.validate_fetches(
        weather.with_accepted_flag(decoded, accepted), rules.admitted
    )


def get_accepted_rows(feed: Feed, validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, projected to the target table's columns."""
    return validated.filter(F.col("reason").isNull()).selectExpr(
        *feed.stored_schema.names
    )


def build_quarantine_rows(
    feed: Feed, validated: DataFrame, landed: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Return the rejected records with their rejection reason and raw content as JSON."""
    rejections = validated.dropna(subset="reason").selectExpr(
        f"{feed.id_column} AS record_id", "reason", "bad_columns"
    )
    raw = F.to_json(F.struct(*feed.landed_schema.names), LOSSLESS_JSON_OPTIONS)
    return (
        landed.join(
            F.broadcast(rejections) if broadcast else rejections,
            _matches_record_id(feed),
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "record_id",
            "time",
            "reason",
            "bad_columns",
            raw.alias("raw"),
        )
        .dropDuplicates(["record_id"])
    )


def summarise_store(store: Store) -> DataFrame:
    """Summarise the stored rows per feed, site and local day."""
    readings = store.readings.read().withColumnsRenamed(
        {"source_type": "feed", "inverter_temp": "temp"}
    )
    observations = store.weather.read().withColumns(
        {"feed": F.lit(WEATHER.name), "temp": F.col("temp_c")}
    )
    return (
        readings.unionByName(observations, allowMissingColumns=True)
        .groupBy("feed", "site_name", F.col(STORED_DAY).alias("local_day"))
        .agg(
            F.count("*").alias("stored"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_if(~F.col("poll_success")).alias("failed_polls"),
            F.count("temp").alias("with_temp"),
            F.sum("load_power").alias("load_sum"),
        )
    )


def _has_dated_rows(table: Table) -> bool:
    """Return whether any row has a timestamp. Quarantine entries for unreadable files have none."""
    version = table.version()
    return version.folders != version.folders_of([None])


def _get_processed_ids(
    store: Store, feed: Feed, spans: Sequence[TimeRange]
) -> DataFrame:
    """Return the ids of stored or quarantined records that fall within `spans` or have no timestamp."""
    quarantined = store.quarantine.around(spans).union(store.quarantine.read([None]))
    quarantined = quarantined.filter(
        (F.col("feed") == feed.name) & (F.col("reason") != verdicts.UNREADABLE)
    )
    return quarantined.select("record_id").union(
        feed.stored_rows(store, spans).select(feed.id_column).dropna()
    )


def _get_accepted_weather(
    store: Store, spans: Sequence[TimeRange], rules: ValidationRules
) -> DataFrame:
    """Return the site and time of previously accepted fetches near `spans`, including any quarantined for overflow."""
    margin = timedelta(seconds=rules.weather_interval_s)
    stored = (
        store.weather.around(spans, margin)
        .dropna(subset=WEATHER.id_column)
        .select("site_name", "time")
    )
    overflowed = store.quarantine.around(spans, margin).filter(
        (F.col("feed") == WEATHER.name) & (F.col("reason") == verdicts.OVERFLOW)
    )
    return stored.union(
        overflowed.select(F.get_json_object("raw", "$.site_name"), "time")
    )


def _matches_record_id(feed: Feed) -> Column:
    return F.col(feed.id_column).eqNullSafe(F.col("record_id"))
