"""Exact ranking without a single-partition sort.

``NTILE`` over a whole table and ``ROW_NUMBER`` within a group both need each
row's position in a total order.  Spark's window functions compute those in
one task per window partition: for a global order that is one task for the
whole table, and for a group it is one task for the largest group.  Here
positions come from range partitions instead, at every size:

1. ``repartitionByRange`` on the full sort key, then sort inside partitions.
2. A reliable ``checkpoint`` pins the partitions: range bounds are sampled,
   so an unpinned plan could place rows differently on its next evaluation.
3. Row counts per partition (one number per partition, collected to the
   driver) turn into partition offsets.  The position of a row inside its
   partition is the low 33 bits of ``monotonically_increasing_id``.

Every step keeps rows spread over many partitions, so a key that holds a
third of all rows does not end up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.session import checkpoint_dir

_PID = "__pid"
_POS = "__pos"
_LOCAL_MASK = (1 << 33) - 1
ROWS_PER_RANGE_PARTITION = 1_000_000


def ntile_of(rank0: Column, total: Column | int, buckets: int) -> Column:
    """Bucket (1..``buckets``) of the 0-based position ``rank0`` among ``total`` rows.

    The first ``total mod buckets`` buckets hold one row more than the rest,
    which is how SQL ``NTILE`` splits rows.
    """
    n = total if isinstance(total, Column) else F.lit(total)
    q = F.call_function("div", n, F.lit(buckets))
    r = n % F.lit(buckets)
    big = r * (q + 1)
    return (
        F.when(rank0 < big, F.call_function("div", rank0, q + 1) + 1)
        .otherwise(r + F.call_function("div", rank0 - big, q) + 1)
        .cast("long")
    )


def _range_partitions(spark, n_rows: int, requested: int | None) -> int:
    if requested:
        return requested
    parallel = spark.sparkContext.defaultParallelism
    return max(parallel, math.ceil(n_rows / ROWS_PER_RANGE_PARTITION))


def _pinned_positions(df: DataFrame, order: Sequence[Column], partitions: int) -> tuple[DataFrame, list[int]]:
    """Range-partition ``df`` on ``order``, pin it, and tag partition and local position.

    Returns the tagged frame and the row count of each partition.
    """
    checkpoint_dir(df.sparkSession)
    pinned = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = pinned.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))).alias(_POS),
    )
    counts = dict(tagged.groupBy(_PID).count().collect())
    n_parts = pinned.rdd.getNumPartitions()
    return tagged, [int(counts.get(p, 0)) for p in range(n_parts)]


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    *,
    n_rows: int,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: each row's 0-based position in the total order ``order``.

    ``order`` must be a total order (end it with a unique key), so that the
    positions are deterministic.  ``n_rows`` is the row count of ``df``.
    """
    tagged, counts = _pinned_positions(df, order, _range_partitions(df.sparkSession, n_rows, partitions))
    offsets, running = [], 0
    for c in counts:
        offsets.append(running)
        running += c
    offset_of = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), F.col(_PID) + 1)
    return tagged.withColumn(out, offset_of + F.col(_POS)).drop(_PID, _POS)


def number_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    out: str,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group of ``groups`` in the order ``order``.

    Null group values form one group.
    """
    n_rows = df.count()
    key = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged, counts = _pinned_positions(df, key, _range_partitions(df.sparkSession, n_rows, partitions))
    spark = df.sparkSession
    # First and last group of each partition, and their row counts there:
    # at most two rows per partition reach the driver.
    gstruct = F.struct(*[F.col(g) for g in groups])
    ends = tagged.groupBy(_PID).agg(
        F.min_by(gstruct, F.col(_POS)).alias("fg"), F.max_by(gstruct, F.col(_POS)).alias("lg")
    ).collect()
    first_group = {r[_PID]: tuple(r["fg"]) for r in ends}
    last_group = {r[_PID]: tuple(r["lg"]) for r in ends}
    edge_rows = sorted({(pid, *g) for pid, g in first_group.items()} | {(pid, *g) for pid, g in last_group.items()}, key=repr)
    key_schema = ", ".join([f"{_PID} int"] + [f"{g} {df.schema[g].dataType.simpleString()}" for g in groups])
    edge_df = spark.createDataFrame(edge_rows, key_schema)
    on = F.col("t." + _PID) == F.col("e." + _PID)
    for g in groups:
        on = on & F.col("t." + g).eqNullSafe(F.col("e." + g))
    edge_counts = {
        (r[_PID], tuple(r[g] for g in groups)): r["count"]
        for r in tagged.alias("t")
        .join(F.broadcast(edge_df.alias("e")), on, "left_semi")
        .groupBy(_PID, *groups)
        .count()
        .collect()
    }
    # Rows of a partition's first group that sit in earlier partitions.
    carry_in: dict[int, int] = {}
    carry_out_prev, last_prev = 0, None
    for pid in range(len(counts)):
        if counts[pid] == 0:
            continue
        fg, lg = first_group[pid], last_group[pid]
        cin = carry_out_prev if (last_prev is not None and fg == last_prev) else 0
        carry_in[pid] = cin
        own_last = edge_counts.get((pid, lg), 0)
        carry_out_prev = own_last + (cin if fg == lg else 0)
        last_prev = lg
    carry_rows = [(pid, *first_group[pid], carry_in[pid]) for pid in carry_in if carry_in[pid]]
    local = tagged.withColumn(
        out, F.row_number().over(Window.partitionBy(_PID, *groups).orderBy(F.col(_POS))).cast("long")
    )
    if not carry_rows:
        return local.drop(_PID, _POS)
    schema = ", ".join([f"{_PID} int"] + [f"{g} {df.schema[g].dataType.simpleString()}" for g in groups] + ["__carry long"])
    carries = spark.createDataFrame(carry_rows, schema)
    cond = F.col("l." + _PID) == F.col("c." + _PID)
    for g in groups:
        cond = cond & F.col("l." + g).eqNullSafe(F.col("c." + g))
    joined = local.alias("l").join(F.broadcast(carries.alias("c")), cond, "left")
    result = joined.select(
        *[F.col("l." + c) for c in local.columns if c != out],
        (F.col("l." + out) + F.coalesce(F.col("c.__carry"), F.lit(0))).alias(out),
    )
    return result.drop(_PID, _POS)


def ntile_scores(df: DataFrame, key: str, metrics: dict[str, bool], buckets: int = 5, partitions: int | None = None) -> DataFrame:
    """Add ``<metric>_score`` (1..``buckets``), the exact ``NTILE`` of each metric with ties in order of ``key``.

    ``metrics`` maps a column to whether it ranks from high to low. Only (metric, ``key``) is
    ever sorted. The first row of each bucket is looked up, and all rows are scored by comparing with these few.
    """
    n = df.count()
    starts = [n // buckets * b + min(b, n % buckets) for b in range(1, buckets)]
    for metric, high_first in metrics.items():
        value = F.col(metric)
        order = [value.desc_nulls_last() if high_first else value.asc_nulls_first(), F.col(key).asc()]
        placed = global_positions(df.select(metric, key), order, _POS + "_all", n_rows=n, partitions=partitions)
        first = placed.where(F.col(_POS + "_all").isin(starts)).collect()  # one row per bucket at most
        at = {r[_POS + "_all"]: r for r in first}
        score = F.lit(1)
        for start in starts:
            if start in at:
                edge, who = F.lit(at[start][metric]).cast(df.schema[metric].dataType), F.lit(at[start][key])
                beyond = (value < edge) if high_first else (value > edge)
                score = score + (beyond | (value.eqNullSafe(edge) & (F.col(key) >= who))).cast("int")
        df = df.withColumn(f"{metric}_score", score.cast("long"))
    return df
