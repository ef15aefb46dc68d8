"""Partition documents into size-balanced shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Uses only the DataFrame API and collects only a few aggregates per shard to the
driver.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import array_literal
from spendcast.functions.draws import SEED, shuffle_key
from spendcast.llm.components import symmetrize_edges
from spendcast.llm.groups import with_group_minimum
from spendcast.operators.ranking import with_running_totals
from spendcast.operators.skew import detect_hot_keys, join_lookup
from spendcast.session import checkpoint

ROW_OVERHEAD_BYTES = 16

_BUCKETS_PER_GAIN_CLASS = 64
# Stop early once the last two steps (one per direction) realize less than this fraction of the initial potential gain.
_MIN_PROGRESS = 0.01
# Assign documents larger than 1/8 of a shard first, then those larger than 1/64, so small ones can balance the load.
_SIZE_TIERS = (8, 64)


def document_size() -> Column:
    """Return a document's size in a shard, in bytes. A null text counts only the row overhead."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES).cast(
        "long"
    )


def build_links_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Link each document to the smallest `doc_id` with the same non-null key, such as a digest or a host."""
    keyed = docs.select(F.col("doc_id").alias("src"), F.col(key).alias("key")).dropna()
    return (
        with_group_minimum(keyed, "key", "src", "dst")
        .filter(F.col("src") != F.col("dst"))
        .drop("key")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    max_steps: int = 10,
    slack: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` within that shard to rows with a `doc_id` and a `size`.

    Documents with `links` (`src`, `dst`) start in random shards and iteratively move to the shard that holds most of
    their neighbours, subject to per-shard quotas. Each shard retains its most strongly connected documents, up to
    `slack` above the mean shard size. The rest, including documents with no neighbour in their shard, then fill the
    remaining capacity, ordered so that those with the same smallest neighbour are adjacent. No shard exceeds the mean
    size by more than the slack plus one document per size tier, so a group larger than a shard is split, but across a
    range of shards rather than all of them.

    Every row is assigned. Duplicate rows each get a slot, rows with a null id have no links, and a null size counts as
    1. Links to unknown ids are ignored, ties are broken by id, and empty input returns an empty DataFrame. Other
    columns are preserved, except any existing `shard` and `slot`. Drop the text column first so that it is only
    shuffled by `write_shards`.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(1))
    input_row = F.struct("*").alias("row")
    rows = checkpoint(
        docs.drop("shard", "slot").select(
            F.col("doc_id").alias("id"), size.alias("size"), input_row
        )
    )
    mean_load = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    capacity = mean_load * (1 + slack)

    edges = checkpoint(
        symmetrize_edges(links.select("src", "dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    anchors = edges.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("anchor"))
    linked = rows.join(anchors, "id", "left_semi")
    seed_shard = F.pmod(shuffle_key("first shard", seed, "id"), F.lit(shards)).cast(
        "int"
    )
    state = (
        linked.groupBy("id")
        .agg(F.sum("size").alias("size"))
        .withColumns({"shard": seed_shard, "pull": F.lit(0)})
    )
    state = _propagate_labels(
        checkpoint(state), edges, shards, capacity, max_steps, seed
    )

    retained = _trim_overfull_shards(state.filter(F.col("pull") > 0), capacity).select(
        "id", "shard"
    )
    partially_assigned = checkpoint(
        rows.join(anchors.join(retained, "id", "left"), "id", "left")
    )
    assigned = _assign_remaining_rows(partially_assigned, shards, mean_load, seed)
    ranked = with_running_totals(
        assigned,
        ["shard"],
        [shuffle_key("slot", seed, "id"), "id", "size"],
        slot=F.lit(1),
    )
    return ranked.select("row.*", "shard", (F.col("slot_through") - 1).alias("slot"))


def find_cross_shard_links(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose endpoints `assign_shards` assigned to different shards."""
    shard_lookup = assignments.groupBy("doc_id").agg(F.min("shard"))
    joined = join_lookup(
        links, shard_lookup.toDF("src", "src_shard"), "src", "dst", "inner"
    )
    joined = join_lookup(
        checkpoint(joined), shard_lookup.toDF("dst", "dst_shard"), "dst", "src", "inner"
    )
    return joined.filter(F.col("src_shard") != F.col("dst_shard"))


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new directory, partitioned by shard with files and rows in slot order. Needs unique ids."""
    joined = docs.drop("shard", "slot").join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, None, "shard")


def _propagate_labels(
    state: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_steps: int,
    seed: int,
) -> DataFrame:
    """Return each linked document's final `shard` and its `pull`, the number of its neighbours in that shard."""
    hot_keys = detect_hot_keys(edges, "dst")
    gains = []
    min_gain = None
    for step in range(max_steps):
        proposals = checkpoint(_propose_moves(state, edges, hot_keys, step, seed))
        balances = _compute_shard_balances(proposals).collect()
        potential_gain = sum(balance.gain for balance in balances)
        if not potential_gain:
            return proposals
        net_loads = {balance.shard: balance.held for balance in balances}
        cutoffs = _compute_admission_cutoffs(
            proposals, [capacity - net_loads.get(shard, 0) for shard in range(shards)]
        ).collect()
        cutoff_by_shard = dict.fromkeys(range(shards)) | {
            row.target: row.last_lot for row in cutoffs
        }
        admitted = F.col("lot") <= F.get(
            array_literal(list(cutoff_by_shard.values()), "long"), F.col("target")
        )
        state = proposals.select(
            "id",
            "size",
            F.when(admitted, F.col("target")).otherwise(F.col("shard")).alias("shard"),
        )
        gains.append(sum(row.gain for row in cutoffs))
        min_gain = min_gain or _MIN_PROGRESS * potential_gain
        if step and sum(gains[-2:]) < min_gain:
            break
    return checkpoint(_propose_moves(state, edges, hot_keys, max_steps, seed))


def _propose_moves(
    state: DataFrame, edges: DataFrame, hot_keys: list, step: int, seed: int
) -> DataFrame:
    """Compute each document's `pull`, its `gain` in the best shard, and that shard as `target` if it may move.

    Two neighbours moving simultaneously would just swap shards, so steps alternate direction: documents move towards
    smaller ids on even steps and larger ids on odd steps. `lot` is a priority bucket: lower values mean more gain per
    byte, with ties broken at random.
    """
    labels = state.select(F.col("id").alias("dst"), F.col("shard").alias("there"))
    neighbours = join_lookup(
        edges, labels, "dst", "src", "inner", hot_keys
    ).withColumnRenamed("src", "id")
    votes = neighbours.groupBy("id", "there").agg(
        F.count("*").alias("votes"), F.min("dst").alias("lowest")
    )
    local_degree = F.sum(
        F.when(F.col("there") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    scores = (
        state.join(votes, "id", "left")
        .groupBy("id", "size", "shard")
        .agg(
            local_degree.alias("pull"),
            F.coalesce(F.max("votes") - local_degree, F.lit(0)).alias("gain"),
            F.min(F.struct(-F.col("votes"), "lowest", "there")).alias("best"),
        )
    )
    can_move = (F.col("gain") > 0) & (
        (F.col("best.lowest") < F.col("id")) == (step % 2 == 0)
    )
    gain_class = F.floor(-2 * F.log2(F.col("gain") / F.col("size")))
    bucket = gain_class * _BUCKETS_PER_GAIN_CLASS + F.pmod(
        shuffle_key("lot", seed + step, "id"), F.lit(_BUCKETS_PER_GAIN_CLASS)
    )
    return scores.withColumns(
        {"target": F.when(can_move, F.col("best.there")), "lot": bucket}
    ).drop("best")


def _compute_shard_balances(proposals: DataFrame) -> DataFrame:
    """Compute each shard's bytes `held`, net of pairwise swaps, and its share of the total potential `gain`."""
    low = F.least("shard", "target")
    high = F.greatest("shard", "target")
    pairs = proposals.groupBy(low.alias("low"), high.alias("high")).agg(
        F.sum(
            F.when(F.col("shard") == low, F.col("size")).otherwise(-F.col("size"))
        ).alias("upwards"),
        F.sum("gain").alias("gain"),
    )
    surplus_shard = (
        F.when(F.col("upwards") > 0, F.col("low"))
        .otherwise(F.col("high"))
        .alias("shard")
    )
    return pairs.groupBy(surplus_shard).agg(
        F.sum(F.abs("upwards")).alias("held"), F.sum("gain").alias("gain")
    )


def _compute_admission_cutoffs(
    proposals: DataFrame, quotas: Sequence[float]
) -> DataFrame:
    """For each `target` that admits moves, return the `last_lot` within its byte quota and the cumulative `gain`."""
    requests = proposals.filter(F.col("target").isNotNull())
    buckets = requests.groupBy("target", "lot").agg(
        F.sum("size").alias("size"), F.sum("gain").alias("gain")
    )
    cumulative = buckets.withColumn(
        "through", F.sum("size").over(Window.partitionBy("target").orderBy("lot"))
    )
    within_quota = cumulative.filter(
        F.col("through") <= F.get(array_literal(quotas, "double"), F.col("target"))
    )
    return within_quota.groupBy("target").agg(
        F.max("lot").alias("last_lot"), F.sum("gain").alias("gain")
    )


def _trim_overfull_shards(state: DataFrame, capacity: float) -> DataFrame:
    """Evict the least connected documents from shards overfilled by random initialization or a one-sided swap."""
    state = state.select("id", "size", "shard", "pull")
    loads = state.groupBy("shard").agg(F.sum("size").alias("load"))
    overfull_shards = [
        row.shard for row in loads.filter(F.col("load") > capacity).collect()
    ]
    if not overfull_shards:
        return state
    is_overfull = F.col("shard").isin(overfull_shards)
    order_by = [F.desc(F.col("pull") / F.col("size")), "id"]
    ranked = with_running_totals(
        state.filter(is_overfull), ["shard"], order_by, load="size"
    )
    return state.filter(~is_overfull).union(
        ranked.filter(F.col("load_through") <= capacity).select(*state.columns)
    )


def _assign_remaining_rows(
    rows: DataFrame, shards: int, mean_load: float, seed: int
) -> DataFrame:
    """Range-partition unassigned rows by cumulative size, one size tier at a time, in proportion to free capacity."""
    tier = sum(
        (F.col("size") <= mean_load / divisor).cast("int") for divisor in _SIZE_TIERS
    )
    rows = rows.withColumn("tier", F.when(F.col("shard").isNull(), tier))
    totals = rows.groupBy("tier", "shard").agg(F.sum("size").alias("bytes")).collect()
    loads = dict.fromkeys(range(shards), 0) | {
        row.shard: row.bytes for row in totals if row.tier is None
    }

    assigned_dfs = [rows.filter(F.col("tier").isNull())]
    for tier_id, tier_bytes in sorted(
        (row.tier, row.bytes) for row in totals if row.tier is not None
    ):
        cum_free = list(accumulate(max(mean_load - load, 0) for load in loads.values()))
        order_by = [shuffle_key("fill", seed, "least(id, anchor)"), "id", "size"]
        cumulative = with_running_totals(
            rows.filter(F.col("tier") == tier_id), ["tier"], order_by, line="size"
        )
        shard = _bucketize(
            F.col("line_through") - F.col("size") / 2,
            [tier_bytes * free / cum_free[-1] for free in cum_free],
        )
        assigned_dfs.append(
            checkpoint(cumulative.withColumn("shard", shard).select(*rows.columns))
        )
        for shard_id, added_bytes in (
            assigned_dfs[-1].groupBy("shard").sum("size").collect()
        ):
            loads[shard_id] += added_bytes
    return reduce(DataFrame.union, assigned_dfs).drop("tier")


def _bucketize(position: Column, splits: Sequence[float]) -> Column:
    """Count the split points at or before `position`, using binary search. `splits` must be sorted ascending."""
    values = array_literal(splits, "double")
    strides = [2**bit for bit in reversed(range(len(splits).bit_length()))]

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(values, index + stride - 1) <= position, index + stride
        ).otherwise(index)

    return F.aggregate(array_literal(strides, "int"), F.lit(0), search_step)
