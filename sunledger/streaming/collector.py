"""Streaming ingestion of the three landed feeds into the readings, weather and quarantine tables."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.plans.ingest import loader, weather
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources.fleet import Fleet
from sunledger.sources.store import Store
from sunledger.sources.table import Batch
from sunledger.streaming.outbox import Outbox
from sunledger.streaming.reloading import RELOAD_INTERVAL_S, Reloading
from sunledger.streaming.runner import (
    MAX_BATCH_BYTES,
    for_each_batch,
    read_file_path_stream,
    supervise_queries,
)


@dataclass(frozen=True)
class CollectorSettings:
    """Input paths, output paths and scheduling options for the collector.

    Attributes:
        landing: Path containing the `modbus_polls`, `cloud_polls` and `weather_fetches` folders.
        registry: Path containing the `sites`, `cloud_plants` and `register_map` tables. May be the same as `store`.
        store: Path for the output tables and the checkpoints used to resume after a restart.
        outbox: Optional path that also receives every accepted row, for downstream streaming jobs to consume.
        cycle_s: Trigger interval in seconds. If None, the collector processes its backlog and stops.
        reload_s: Registry reload interval in seconds.
        weather_interval_s: Minimum number of seconds between two stored weather rows for a site.
        max_batch_bytes: Approximate size limit per batch when processing a backlog.
        merge_fan_in: Number of small folders in a date partition to compact at a time.
    """

    landing: str
    registry: str
    store: str
    outbox: str | None = None
    cycle_s: int | None = 60
    reload_s: int = RELOAD_INTERVAL_S
    weather_interval_s: int = weather.MIN_FETCH_INTERVAL_S
    zone: str = DEFAULT_ZONE
    max_batch_bytes: int | None = MAX_BATCH_BYTES
    merge_fan_in: int = 16


class Collector:
    """Runs one streaming query per feed, so that a slow feed does not block the others.

    Each query streams the paths of landed files and passes them to the batch loader in micro-batches. As a result,
    an unreadable file is quarantined instead of failing the stream. Poll counts and weather throttle state are kept
    in the store, so late records are checked against them in the same way as on-time records.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: CollectorSettings,
        clock: Callable[[], float] = time.time,
    ) -> None:
        self._spark = spark
        self._settings = settings
        self.store = Store(spark, settings.store, settings.zone)
        self._rules = {}
        for feed in loader.FEEDS:
            loader.ensure_tables(self.store, feed)
            self._rules[feed] = Reloading(
                partial(self._load_rules, feed), settings.reload_s, clock
            )

    def start(self) -> list[StreamingQuery]:
        """Start the three queries, resuming from their checkpoints if present."""
        return [self._start(feed) for feed in loader.FEEDS]

    def run(self, stop_event: threading.Event | None = None) -> None:
        """Run the queries until they finish, one fails or `stop_event` is set."""
        supervise_queries(self.start(), stop_event)

    def _start(self, feed: loader.Feed) -> StreamingQuery:
        settings, store = self._settings, self.store
        outbox = (
            Outbox(self._spark, settings.outbox, feed.stored_table)
            if settings.outbox
            else None
        )

        def process_batch(files: DataFrame, batch: Batch) -> None:
            write_to_outbox = partial(outbox.put, batch=batch) if outbox else None
            records = loader.read_landed_records(
                store, feed, [file.path for file in files.collect()]
            )
            time_ranges = loader.get_dedup_time_ranges(store, feed, records)
            # Any time range implies a non-empty batch. Unlike `isEmpty`, `take` stops at the first file with a record.
            if time_ranges or records.select(feed.id_column).take(1):
                loader.ingest(
                    store,
                    feed,
                    records,
                    self._rules[feed].get(),
                    write_to_outbox,
                    time_ranges,
                )
            for table in (store.table(feed.stored_table), store.quarantine):
                table.merge_small(settings.merge_fan_in)

        files = read_file_path_stream(
            self._spark,
            f"{settings.landing}/{feed.landed_table}",
            settings.max_batch_bytes,
        )
        folder = f"{store.root}/collector/{feed.landed_table}"
        return for_each_batch(
            files, process_batch, folder, settings.cycle_s, cache=False
        )

    def _load_rules(self, feed: loader.Feed) -> loader.ValidationRules:
        rules = loader.ValidationRules.of(
            feed, Fleet(self._spark, self._settings.registry)
        )
        interval_s = self._settings.weather_interval_s
        return replace(
            rules,
            admitted=checkpoint_to_shared_folder(rules.admitted),
            weather_interval_s=interval_s,
        )
