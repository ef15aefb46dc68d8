"""Hot key detection, and skew-resistant joins and writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.session import checkpoint, get_shuffle_partitions

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_BYTES = 32 * 2**20

_SAMPLED_ROWS_PER_HOT_KEY = 50
_COPIES_PER_TASK = 100_000
_SALT_BUCKETS_PER_PARTITION = 16


def detect_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null keys with more than about `HOT_KEY_ROWS` rows, estimated from a sample.

    The list only affects partitioning, never query results. It is capped at the `MAX_HOT_KEYS` most frequent keys;
    any key dropped by the cap has less than 0.1% of the rows.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
    )
    top_keys = (
        counts.filter(F.col("count") > HOT_KEY_ROWS * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in top_keys.collect()]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    how: str = "left",
    hot_keys: list | None = None,
) -> DataFrame:
    """Left or inner join `df` to a lookup table of any size that has one row per key.

    Rows with a hot or null key are salted by `row_id`, and only the lookup rows of hot keys are replicated. Unless
    `hot_keys` is provided, `df` is read twice, so it should be cheap or checkpointed.
    """
    is_hot = F.col(key).isin(detect_hot_keys(df, key) if hot_keys is None else hot_keys)
    num_salts = get_shuffle_partitions(df.sparkSession)
    salt = F.when(
        is_hot | F.col(key).isNull(), F.pmod(F.hash(row_id), F.lit(num_salts))
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    joined = df.withColumn("_salt", salt).join(
        lookup.withColumn("_salt", lookup_salt), [key, "_salt"], how
    )
    return joined.drop("_salt")


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Checkpoint a per-group summary and add a broadcast hint if its measured size allows.

    Larger summaries use a shuffle join. The checkpoint gives them their own exchange, which adaptive query execution
    (AQE) needs in order to split a skewed join.
    """
    summary = checkpoint(summary)
    return F.broadcast(summary) if fits_broadcast(summary) else summary


def without_known_keys(
    new: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `new`, which must have unique keys, against the much larger table `known`.

    A plain anti join would shuffle `known`. This only scans it, provided the keys of `new` fit in a broadcast.
    """
    new = checkpoint(new)
    new_keys = new.select(*keys)
    if fits_broadcast(new_keys):
        new_keys = F.broadcast(new_keys)
    matched_keys = known.select(*keys).join(new_keys, list(keys), "left_semi")
    return new.join(matched_keys, list(keys), "left_anti")


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row `count` times and drop that column. Rows with very large counts are split across tasks."""
    to_repeat = df.filter(F.col(count) > 0)
    chunks = to_repeat.withColumn(
        "_done",
        F.explode(F.sequence(F.lit(0), F.col(count) - 1, F.lit(_COPIES_PER_TASK))),
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    chunk_size = F.least(F.col(count) - F.col("_done"), F.lit(_COPIES_PER_TASK))
    return repartitioned.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).drop(count, "_done", "_copy")


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Rebalance rows for a write partitioned by `partition_cols`.

    This keeps the file count low without sending an entire output partition to one task. AQE coalesces small salted
    partitions and splits large ones further.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*row_id), F.lit(_SALT_BUCKETS_PER_PARTITION))
    )
    return salted.hint("rebalance", *partition_cols, "_salt").drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size of `df` is within `MAX_BROADCAST_BYTES`."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES
