"""Point-in-time join of Modbus polls with the registry version in effect at each poll's event time."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunledger.functions.clock import DEFAULT_ZONE, period_ceiling, period_start
from sunledger.operators.periods import daily_spans
from sunledger.plans.ingest.modbus import get_dongle_identities
from sunledger.plans.registry.history import build_site_periods
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources.fleet import read_table
from sunledger.sources.table import Batch, DatedTable
from sunledger.streaming.reloading import RELOAD_INTERVAL_S, Reloading
from sunledger.streaming.runner import for_each_batch


def build_dongle_periods(
    sites: DataFrame, changes: DataFrame, reload_s: int
) -> DataFrame:
    """Return the validity periods of each dongle-to-inverter mapping. Changes take effect at the next reload."""
    tracked_columns = [F.col(name) for name in ("source_type", "enabled", "inverters")]
    periods = build_site_periods(
        sites, changes, tracked_columns, takes_effect=partial(period_ceiling, reload_s)
    )
    return get_dongle_identities(periods, "valid_from", "valid_to")


def tag_polls(polls: DataFrame, periods: DataFrame, reload_s: int) -> DataFrame:
    """Return one row per poll and inverter mapped to its dongle as of the last reload before the poll.

    Periods are looked up once per dongle and reload, to avoid joining a high-volume dongle's polls to its full history.
    """
    join_keys = ["dongle_serial", "loaded_at"]
    is_active = "(valid_from IS NULL OR valid_from <= loaded_at) AND (valid_to IS NULL OR loaded_at < valid_to)"
    keyed_polls = polls.withColumn("loaded_at", period_start(reload_s))
    active_periods = (
        keyed_polls.select(*join_keys)
        .distinct()
        .join(periods, "dongle_serial")
        .filter(is_active)
    )
    return keyed_polls.join(active_periods, join_keys)


class RegistryJoin:
    """Maintains a table of polls tagged with their site and inverter from a periodically reloaded registry.

    Each registry snapshot includes the full change history, so a late poll is tagged as if it had arrived on time.

    Args:
        registry: Path containing the `sites` and `site_changes` tables.
    """

    COLUMNS = ["poll_id", "time", "dongle_serial"]
    SCHEMA = "poll_id long, time timestamp, loaded_at timestamp, site_name string, inverter_name string, inverter_sn string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: str,
        zone: str = DEFAULT_ZONE,
        reload_s: int = RELOAD_INTERVAL_S,
        clock: Callable[[], float] = time.time,
    ) -> None:
        def load_periods() -> DataFrame:
            sites, changes = (
                read_table(spark, registry, name) for name in ("sites", "site_changes")
            )
            return checkpoint_to_shared_folder(
                build_dongle_periods(sites, changes, reload_s)
            )

        self._folder, self._reload_s = folder, reload_s
        self._periods = Reloading(load_periods, reload_s, clock)
        self._schema = StructType.fromDDL(self.SCHEMA)
        self._tagged = DatedTable(spark, f"{folder}/tagged_polls", zone).ensure(
            self._schema
        )

    def start(self, polls: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the query on a stream of landed Modbus polls."""
        return for_each_batch(
            polls.select(*self.COLUMNS).dropna(),
            self._tag,
            self._folder,
            every_s,
            cache=False,
        )

    def read(self) -> DataFrame:
        """Return the tagged polls."""
        return self._tagged.read().select(*self._schema.names)

    def _tag(self, polls: DataFrame, batch: Batch) -> None:
        existing_polls = self._tagged.around(daily_spans(polls))
        new_polls = polls.distinct().join(existing_polls, "poll_id", "left_anti")
        self._tagged.append(
            tag_polls(new_polls, self._periods.get(), self._reload_s).select(
                *self._schema.names
            ),
            batch,
        )
        self._tagged.merge_small()
