"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé 1998; Srinivasan 2001).

Every document in a source has the same expected number of copies, usually fractional. Rounding each independently
would miss the source's target by an error that grows with the source. Instead, each pivot step randomly shifts
weight between two fractional documents until one has an integer count, preserving their total word count and both
expected values. The other is then paired with the next document. The nodes of a tree do this in parallel, each
passing its one remaining fractional document to the next level, so no task processes much of a source.

The document left at the root cannot be paired, and tends to be the source's longest. Longer documents are therefore
rounded first, and the shorter ones then make up the remainder of the target.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common.frames import content_hash, skew_aware_left_join
from sunledger.operators.ranking import with_global_row_number
from sunledger.session import checkpoint_to_shared_folder

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ADDED_COLUMNS = ("size", "source_size", "target", "copies")
# Accumulator for one tree node: the entry that is still fractional (`holder`) and those already rounded (`done`).
_PIVOT_STATE_TYPE = """struct<
    holder struct<place int, share double, words double, coin double>,
    done array<struct<place int, share double>>
>"""


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each `(doc_id, text, source)` row to include in the mix.

    `budget` times the total word count is allocated to the sources by weight. `weights` is either a mapping from
    source name to weight (unlisted sources get 0), or a list assigned round-robin to the sources in code point
    order, nulls last. Each target is capped at `max_copies` times the source's size; the excess is redistributed
    to the other sources by weight.

    Adds `size` (word count, split on ASCII whitespace), `source_size`, `target` (per source, in words) and `copies`.
    Documents are never split: `copies` is the source's sampling rate, rounded down or up. A source misses its
    target by at most half a document, usually a short one. For a given `seed`, the result is independent of
    partitioning. Other columns are preserved, except that those named like an added column are overwritten.

    Null text has no words, and a null source is treated like any other. A document with no words gets its source's
    rate rounded to the nearest integer. Rows with the same id, source and text are each counted, and their copies
    are distributed as evenly as possible. Ids may be null. Empty input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_copies) < 0 or fan_in < 2:
        raise ValueError(
            "Give at least one weight, no negative amounts, and a fan_in of at least 2"
        )
    unit_key = content_hash("doc_id", "source", "text").alias("unit")
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = docs.select(
        unit_key, F.col("source").cast("string"), word_count.alias("size")
    )
    units = checkpoint_to_shared_folder(
        doc_sizes.groupBy("unit", "source", "size").agg(F.count("*").alias("uses"))
    )

    sources = units.groupBy("source").agg(
        F.expr("sum(size * uses) AS source_size"),
        F.expr("sum(size * uses) / sum(uses) AS mean_size"),
        F.expr("max(uses) > 1 AS has_repeats"),
        F.count("*").alias("uses"),
    )
    sources = _with_targets(_with_weights(sources, weights), budget, max_copies)
    targets = sources.select(
        content_hash("source").alias("source"),
        "source_size",
        "mean_size",
        "target",
        "uses",
    )
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_copies)),
    )
    units_with_targets = skew_aware_left_join(
        units.withColumn("source", content_hash("source")),
        targets,
        "source",
        F.col("unit"),
    )
    max_source_units, has_duplicates = sources.agg(
        F.max("uses"), F.max("has_repeats")
    ).first()
    round_fn = partial(
        _hierarchical_round, largest=max_source_units or 1, fan_in=fan_in, seed=seed
    )
    rounded = _round_by_size_class(
        units_with_targets.withColumn("rate", rate), round_fn
    )

    # Wrap the input row in a struct so its column names cannot collide with the internal ones.
    keyed_docs = docs.select(unit_key, F.struct("*").alias("doc"))
    plan = skew_aware_left_join(
        keyed_docs,
        rounded.selectExpr("unit", "uses", "uses AS equals", *_ADDED_COLUMNS),
        "unit",
        F.col("doc.doc_id"),
    )
    passthrough_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return (_distribute_copies(plan) if has_duplicates else plan).select(
        *passthrough_cols, *_ADDED_COLUMNS
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], **options
) -> DataFrame:
    """Repeat each row as many times as `plan_mix` specifies, returning exactly the input columns."""
    # Temporarily rename pass-through columns by position so they cannot collide with the plan's columns.
    temp_names = [
        name if name.lower() in ("doc_id", "source", "text") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    plan = plan_mix(docs.toDF(*temp_names), weights, **options).filter("copies > 0")
    return (
        plan.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(*temp_names)
        .toDF(*docs.columns)
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return checkpoint_to_shared_folder(
            sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )
    numbered = with_global_row_number(
        sources.withColumn("unnamed", F.isnull("source")),
        ["unnamed", "source"],
        "number",
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(F.col("number") - 1) % len(weights)]
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _round_by_size_class(
    units: DataFrame, round_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Round units above their source's mean size first, then the rest at a rate adjusted to meet the target."""
    is_short = F.col("size").between(1, F.col("mean_size"))
    long_units = checkpoint_to_shared_folder(round_fn(units.filter(~is_short)))
    long_totals = long_units.groupBy("source").agg(
        F.expr("sum(size * copies) AS taken")
    )
    short_units = units.filter(is_short)
    short_totals = short_units.groupBy("source").agg(
        F.expr("sum(size * uses) AS offered"), F.count("*").alias("uses")
    )
    short_units = skew_aware_left_join(
        short_units,
        checkpoint_to_shared_folder(short_totals.join(long_totals, "source", "left")),
        "source",
        F.col("unit"),
    )
    adjusted_rate = F.expr(
        "greatest(floor(rate), least(ceil(rate), (target - coalesce(taken, 0)) / offered))"
    )
    return long_units.unionByName(
        checkpoint_to_shared_folder(
            round_fn(
                short_units.withColumn("rate", adjusted_rate).select(units.columns)
            )
        )
    )


def _distribute_copies(plan: DataFrame) -> DataFrame:
    """Distribute each unit's `copies` evenly over its duplicate rows, whose count is in `equals`.

    The rows are numbered with a range-partitioned sort, which spreads the work over many tasks.
    """
    sort_keys = {
        "rest": F.col("doc").dropFields("text").cast("string"),
        "row": F.monotonically_increasing_id(),
    }
    duplicates = with_global_row_number(
        checkpoint_to_shared_folder(plan.filter("equals > 1").withColumns(sort_keys)),
        ["unit", *sort_keys],
        "position",
    )
    distributed = duplicates.withColumn(
        "copies", F.expr("(copies + position % equals) div equals")
    )
    return plan.filter("equals = 1").unionByName(distributed.select(plan.columns))


def _hierarchical_round(
    units: DataFrame, largest: int, fan_in: int, seed: int
) -> DataFrame:
    """Add `copies`, the integer total for all rows of a unit at its `rate`.

    Each tree level hash-partitions a source's fractional units into nodes of about `fan_in` units.
    """
    units = units.withColumn("copies", F.col("rate") * F.col("uses"))
    needs_pivot = (F.col("copies") != F.floor("copies")) & (F.col("size") > 0)
    finalized, num_nodes = [], largest
    while num_nodes > 1:
        num_nodes = -(-num_nodes // fan_in)
        finalized.append(units.filter(~needs_pivot))
        node_hash, order_hash, draw_hash = (
            F.xxhash64(F.lit(f"{seed} {num_nodes} {salt}"), "unit")
            for salt in ("node", "turn", "coin")
        )
        entry = F.struct(
            order_hash.alias("turn"),
            (F.shiftrightunsigned(draw_hash, 11) / (1 << 53)).alias("coin"),
            *units.columns,
        )
        entries = F.sort_array(F.collect_list(entry)).alias("entries")
        grouped = (
            units.filter(needs_pivot)
            .groupBy("source", F.pmod(node_hash, F.lit(num_nodes)))
            .agg(entries)
        )
        sampled = grouped.select(
            "entries", _sequential_pivotal_sample(F.col("entries")).alias("outcomes")
        )
        exploded = sampled.select(F.inline(F.arrays_zip("entries", "outcomes")))
        units = checkpoint_to_shared_folder(
            exploded.select(*(_pivoted_field(name) for name in units.columns))
        )
    # The unit left at the root cannot be paired, so round it to the nearest integer.
    return reduce(DataFrame.unionByName, finalized, units).withColumn(
        "copies", F.round("copies").cast("long")
    )


def _pivoted_field(name: str) -> Column:
    if name == "copies":
        return (F.floor("entries.copies") + F.col("outcomes.share")).alias(name)
    return F.col("entries")[name].alias(name)


def _sequential_pivotal_sample(entries: Column) -> Column:
    """Return each entry's final `share` of an extra copy, in input order. All shares but one are 0 or 1."""

    def to_candidate(entry: Column, index: Column) -> Column:
        word_count = entry["size"].cast("double")
        share = entry["copies"] - F.floor(entry["copies"])
        return F.struct(
            index.alias("place"),
            share.alias("share"),
            word_count.alias("words"),
            entry["coin"].alias("coin"),
        )

    def pivot_step(state: Column, incoming: Column) -> Column:
        current = state["holder"]
        total_words = (
            current["share"] * current["words"] + incoming["share"] * incoming["words"]
        )
        upper = F.least(total_words, current["words"])
        lower = F.greatest(total_words - incoming["words"], F.lit(0.0))
        current_increases = (
            incoming["coin"] * (upper - lower)
            < current["share"] * current["words"] - lower
        )

        def transfer_share(recipient: Column, donor: Column) -> Column:
            recipient_rounded_up = _next_pivot_state(
                state,
                recipient,
                1.0,
                donor,
                (total_words - recipient["words"]) / donor["words"],
            )
            donor_rounded_down = _next_pivot_state(
                state, donor, 0.0, recipient, total_words / recipient["words"]
            )
            return F.when(
                total_words >= recipient["words"], recipient_rounded_up
            ).otherwise(donor_rounded_down)

        return F.when(current_increases, transfer_share(current, incoming)).otherwise(
            transfer_share(incoming, current)
        )

    candidates = F.transform(entries, to_candidate)
    return F.aggregate(
        F.slice(candidates, 2, F.size(entries)),
        F.struct(candidates[0].alias("holder"), F.array().alias("done")).cast(
            _PIVOT_STATE_TYPE
        ),
        pivot_step,
        lambda state: F.sort_array(
            F.array_append(
                state["done"], _result(state["holder"], state["holder"]["share"])
            )
        ),
    )


def _next_pivot_state(
    state: Column,
    rounded: Column,
    rounded_share: float,
    pending: Column,
    pending_share: Column,
) -> Column:
    """Return the state with `rounded` finalized at `rounded_share` and `pending` carried forward with `pending_share`."""
    finalized = F.array_append(state["done"], _result(rounded, F.lit(rounded_share)))
    return F.struct(
        pending.withField("share", F.least(pending_share, F.lit(1.0))).alias("holder"),
        finalized.alias("done"),
    )


def _result(candidate: Column, share: Column) -> Column:
    return F.struct(candidate["place"].alias("place"), share.alias("share"))
