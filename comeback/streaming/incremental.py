"""Daily merge of new orders and payments into a stored customer master.

The stored master keeps mergeable per-person totals (orders, revenue, paid
pairs, first and last purchase time).  An order and all its copies share a
purchase day, and its payment and buyer rows arrive with it, so a day's
totals add onto the stored ones exactly.

All days that wait are merged by one job, however many they are: it writes,
for each person and day with a purchase, the person's totals as of that day.

Layout under ``root``:

* ``runs/run=N``: the rows of run N (an upsert: a person's row replaces the
  rows of earlier days and runs);
* ``snapshot/run=N``: every person's current row as of run N, written every
  ``compact_every`` runs so that a merge reads one snapshot and at most
  ``compact_every`` runs, never the whole history;
* ``days/<day>=<N>``: an empty marker that registers the day as applied by
  run N.  Markers are written in the order of days, after the run's rows.

A row whose day has no marker is not part of the master, so a stop between
two days leaves nothing half applied: the next run starts with the first day
without a marker.  Re-applying a registered day does nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.config import DEFAULT_CONFIG, RetentionConfig
from comeback.operators.customers import MASTER_COLUMNS, finish_master, master_state
from comeback.operators.populations import PERSON, TS, date_literal, paid_orders

STATE_SCHEMA = T.StructType(
    [
        T.StructField(PERSON, T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("pairs", T.LongType()),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
    ]
)
TOTALS = [name for name in STATE_SCHEMA.names if name not in (PERSON, "day")]


class DailyMasterMerge:
    """A customer master stored under ``root`` and kept current by purchase days."""

    def __init__(self, spark: SparkSession, root: str, cfg: RetentionConfig = DEFAULT_CONFIG, compact_every: int = 16):
        self.spark, self.root, self.cfg, self.compact_every = spark, root, cfg, compact_every
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._Path(os.path.join(self.root, folder))
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _folder(self, kind: str, run: int) -> str:
        return os.path.join(self.root, kind, f"run={run}")

    def applied_days(self) -> dict[dt.date, int]:
        """Each applied day with the run that applied it."""
        return {dt.date.fromisoformat(day): int(run) for day, run in (name.split("=") for name in self._names("days"))}

    def _snapshot(self, newest: int) -> int:
        """The latest complete snapshot up to run ``newest``; 0 if there is none."""
        runs = sorted((int(name.split("=")[1]) for name in self._names("snapshot")), reverse=True)
        whole = (r for r in runs if r <= newest and self._fs.exists(self._Path(self._folder("snapshot", r), "_SUCCESS")))
        return next(whole, 0)

    def _current(self, applied: dict[dt.date, int], newest_snapshot: int) -> DataFrame:
        """Every person's totals after the days ``applied``."""
        base = self._snapshot(newest_snapshot)
        found = self.spark.createDataFrame([], STATE_SCHEMA).withColumn("run", F.lit(0))
        if base:
            found = self.spark.read.schema(STATE_SCHEMA).parquet(self._folder("snapshot", base)).withColumn("run", F.lit(base))
        for run in sorted({r for r in applied.values() if r > base}):
            last = max(day for day, r in applied.items() if r == run)
            rows = self.spark.read.schema(STATE_SCHEMA).parquet(self._folder("runs", run))
            found = found.unionByName(rows.where(F.col("day") <= date_literal(last)).withColumn("run", F.lit(run)))
        latest = found.groupBy(PERSON).agg(F.max(F.struct("run", "day", *TOTALS)).alias("latest"))
        return latest.select(PERSON, "latest.day", *(f"latest.{name}" for name in TOTALS))

    def apply(self, orders: DataFrame, buyers: DataFrame, payments: DataFrame) -> list[dt.date]:
        """Merge the orders of all purchase days not applied before; returns those days.

        ``buyers`` and ``payments`` must hold the rows of these orders and may
        hold others.  Orders without a purchase time belong to no day.
        """
        applied = self.applied_days()
        day = F.to_date(TS)
        waiting = orders.where(F.col(TS).isNotNull() & ~day.isin(list(applied)))
        days = sorted(r["day"] for r in waiting.select(day.alias("day")).distinct().collect())
        if not days:
            return []
        # A run without markers is never read, so its number is free again.
        run = max(applied.values(), default=0) + 1
        per_order = paid_orders(waiting, buyers, payments, self.cfg)
        rows = master_state(per_order.withColumn("day", F.to_date("first_ts")), "day")
        if applied:
            before = self._current(applied, run).join(rows.select(PERSON).distinct(), PERSON, "left_semi")
            rows = rows.unionByName(before.withColumn("day", F.lit(None).cast("date")))
        # One row per person and day: a person has at most as many rows as there are days.
        so_far = Window.partitionBy(PERSON).orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        merged = rows.select(
            PERSON,
            "day",
            *(F.sum(c).over(so_far).cast(STATE_SCHEMA[c].dataType).alias(c) for c in ("total_orders", "revenue", "pairs")),
            F.min("first_ts").over(so_far).alias("first_ts"),
            F.max("last_ts").over(so_far).alias("last_ts"),
        ).where(F.col("day").isNotNull())
        merged.write.mode("overwrite").parquet(self._folder("runs", run))
        for d in days:
            self._mark(d, run)
        if run - self._snapshot(run) >= self.compact_every:
            self._current(self.applied_days(), run).write.mode("overwrite").parquet(self._folder("snapshot", run))
        return days

    def _mark(self, day: dt.date, run: int) -> None:
        self._fs.create(self._Path(os.path.join(self.root, "days", f"{day.isoformat()}={run}")), True).close()

    def master(self, after: dt.date | None = None) -> DataFrame:
        """The stored master as it is, or as it was once the day ``after`` had been applied."""
        applied = self.applied_days()
        newest = max(applied.values(), default=0)
        if after is not None:
            newest = applied[after] - 1
            applied = {d: r for d, r in applied.items() if (r, d) <= (applied[after], after)}
        return finish_master(self._current(applied, newest), self.cfg.snapshot_date).select(*MASTER_COLUMNS)
