"""Batch rate limiting: keep each event that occurs at least a minimum gap after the last kept event.

Each decision depends on all earlier ones, so the rule appears sequential. However, the only state a time slice
inherits is the earliest allowed timestamp, which only determines which of its first few events is kept first.
Each slice therefore computes its last kept time for every possible first event. These small summaries are
scanned in order per key, and then all slices are filtered in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, MICROS_PER_SECOND, period_start
from sunledger.session import shipped


def throttle_events(
    events_df: DataFrame, keys: Sequence[str], gap_s: int, slice_s: int = 6 * HOUR
) -> DataFrame:
    """Return the keys and `time` of each key's first event and of each event at least `gap_s` after the last kept."""
    if gap_s <= 0:
        raise ValueError("The gap must be positive")
    gap_micros = gap_s * MICROS_PER_SECOND

    @F.pandas_udf("openings array<long>, closings array<long>")
    @shipped
    def slice_outcomes_udf(times: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_compute_slice_outcomes(slice_times, gap_micros) for slice_times in times],
            columns=["openings", "closings"],
        )

    @F.pandas_udf("array<long>")
    @shipped
    def earliest_allowed_udf(
        first_times: pd.Series, last_times: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _compute_earliest_allowed_times(*outcomes, gap_micros)
                for outcomes in zip(first_times, last_times)
            ]
        )

    @F.pandas_udf("array<long>")
    @shipped
    def throttle_udf(times: pd.Series, earliest_times: pd.Series) -> pd.Series:
        return pd.Series(
            [
                slice_times[select_spaced_indices(slice_times, earliest, gap_micros)]
                for slice_times, earliest in zip(times, earliest_times)
            ]
        )

    slices_df = events_df.groupBy(*keys, period_start(slice_s).alias("slice")).agg(
        F.sort_array(F.collect_set(F.unix_micros("time"))).alias("times")
    )
    # The join would otherwise infer this filter on only one branch, making Spark scan the events twice.
    slices_df = slices_df.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, "slice"))
    )
    earliest_allowed_df = (
        slices_df.select(
            *keys,
            F.struct("slice", slice_outcomes_udf("times").alias("outcomes")).alias(
                "report"
            ),
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("report")).alias("reports"))
        .select(*keys, "reports.slice", "reports.outcomes")
        .withColumn(
            "due", earliest_allowed_udf("outcomes.openings", "outcomes.closings")
        )
        .select(*keys, F.inline_outer(F.arrays_zip("slice", "due")))
    )
    return (
        slices_df.join(earliest_allowed_df, [*keys, "slice"])
        .select(*keys, F.explode(throttle_udf("times", "due")).alias("micros"))
        .select(*keys, F.timestamp_micros("micros").alias("time"))
    )


def select_spaced_indices(
    times: np.ndarray, earliest_allowed: int, gap: int
) -> list[int]:
    """Greedily select indices of the sorted `times` that are at least `gap` apart, starting at `earliest_allowed`."""
    selected = []
    index = times.searchsorted(earliest_allowed)
    while index < len(times):
        selected.append(index)
        index = times.searchsorted(times[index] + gap)
    return selected


def _compute_slice_outcomes(
    times: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's candidate first kept times and the last kept time that results from each.

    Candidates often converge, so only the latest of consecutive candidates with the same outcome is returned.
    """
    next_idx = times.searchsorted(times + gap)
    successor_idx = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
    last_idx = np.arange(min(next_idx[0] + 1, len(times)))
    while (successor_idx[last_idx] != last_idx).any():
        last_idx = successor_idx[last_idx]
    candidate_idx = np.flatnonzero(np.diff(last_idx, append=-1))
    return times[candidate_idx], times[last_idx[candidate_idx]]


def _compute_earliest_allowed_times(
    first_times: Sequence[np.ndarray], last_times: Sequence[np.ndarray], gap: int
) -> list[int]:
    """Scan a key's slices in order and return the earliest event time allowed in each."""
    earliest_times = []
    earliest_allowed = np.iinfo(np.int64).min
    for slice_first_times, slice_last_times in zip(first_times, last_times):
        earliest_times.append(earliest_allowed)
        index = np.searchsorted(slice_first_times, earliest_allowed)
        if index < len(slice_first_times):
            earliest_allowed = slice_last_times[index] + gap
    return earliest_times
