"""Warehouse storage on plain Parquet.

Tables live under one root on shared storage (HDFS, object store, or a local
folder in tests):

* day tables are partitioned by ``dt``; a job replaces exactly its partitions;
* to-date state (topics, user history) is one snapshot per ``dt``: a day reads
  D-1 and writes D, so rerunning a day never double-counts;
* accumulating facts are partitioned by the date of their first milestone and
  rewritten partition by partition (dynamic overwrite);
* progress markers record which (stage, day) pairs completed, so a stopped
  chain resumes at the first incomplete step.

Nothing here overwrites a path that the same job is reading: merged rows are
staged first, then moved in with a dynamic partition overwrite.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Warehouse:
    """A set of partitioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ paths

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def has_day(self, table: str, day: _dt.date, column: str = "dt") -> bool:
        """Whether the partition was written; an interrupted write leaves its temporary folder behind."""
        path = f"{self.path(table)}/{column}={day.isoformat()}"
        return self.exists(path) and not self.exists(f"{path}/_temporary")

    # ------------------------------------------------------------ day partitions

    def write_day(self, df: DataFrame, table: str, day: _dt.date, column: str = "dt",
                  partition_by: list[str] | None = None) -> None:
        """Replace partition ``column = day`` of ``table`` with ``df`` (static overwrite).

        An empty ``df`` still clears the partition. ``partition_by`` splits the
        day further (for example by event name), so readers of one part prune
        the rest.
        """
        out = f"{self.path(table)}/{column}={day.isoformat()}"
        rows = df.drop(column)
        if partition_by:  # grouped first, or every task would write a file for each part
            rows.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(out)
        else:
            rows.write.mode("overwrite").parquet(out)

    def write_days(self, df: DataFrame, table: str, column: str = "dt") -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite).

        The rebalance hint groups rows by partition value before writing and
        lets adaptive execution split large days and merge small ones, so each
        day gets a few right-sized files instead of one file per task.
        """
        (df.hint("rebalance", column).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(self.path(table)))

    def write_range(self, df: DataFrame, table: str, first: _dt.date, last: _dt.date,
                    partition_by: tuple[str, ...] = ()) -> None:
        """Replace every partition of ``table`` in [first, last] with the rows of ``df``, all in one job.

        Leaves what one ``write_day`` per day would leave: a day without rows gets an empty partition.
        """
        days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
        path = self.path(table)
        stored = [d for d in days if self.exists(f"{path}/dt={d.isoformat()}")]
        # Only when days are written again may old rows outlive a write that has none for them.
        again = {r.dt for r in df.where(F.col("dt").isin(stored)).select("dt").distinct().collect()} if stored else set()
        (df.hint("rebalance", "dt", *partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", *partition_by).parquet(path))
        for day in days:
            if (day in stored and day not in again) or not self.exists(f"{path}/dt={day.isoformat()}"):
                self.write_day(df.where(F.lit(False)).drop(*partition_by), table, day)

    def replace(self, df: DataFrame, table: str, column: str = "dt") -> None:
        """Replace the whole table, partitioned by ``column``; an empty ``df`` leaves it empty."""
        df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(self.path(table))

    def read(self, table: str, schema: T.StructType | None = None, column: str = "dt") -> DataFrame:
        """The whole table with its partition column as a date."""
        reader = self.spark.read.option("basePath", self.path(table))
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(table))
        return df.withColumn(column, F.col(column).cast("date"))

    def read_day(self, table: str, day: _dt.date, column: str = "dt",
                 schema: T.StructType | None = None) -> DataFrame:
        """One partition, read from its own folder (no listing of the other partitions).

        With ``schema`` a partition holding no data files reads as empty.
        """
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(f"{self.path(table)}/{column}={day.isoformat()}")
        return df.withColumn(column, F.lit(day))

    def read_days(self, table: str, first: _dt.date, last: _dt.date, column: str = "dt"
                  ) -> DataFrame:
        """Partitions ``first``..``last`` only, read from their folders.

        Listing stays proportional to the days read, however many days the
        table holds. Days without a partition contribute no rows.
        """
        days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
        return self.read_dates(table, days, column)

    def read_dates(self, table: str, days: list[_dt.date], column: str = "dt",
                   schema: T.StructType | None = None) -> DataFrame:
        """The partitions named by ``days`` (those that exist); with ``schema`` a table without rows reads as empty."""
        paths = [f"{self.path(table)}/{column}={d.isoformat()}" for d in days]
        paths = [p for p in paths if self.exists(p)]
        if not paths:
            return self.read(table, schema, column).where(F.lit(False))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.option("basePath", self.path(table)).parquet(*paths)
        return df.withColumn(column, F.col(column).cast("date"))

    def count_day(self, table: str, day: _dt.date, column: str = "dt") -> int:
        return self.spark.read.parquet(f"{self.path(table)}/{column}={day.isoformat()}").count()

    def row_counts(self, tables: list[tuple[str, str]], day: _dt.date | None = None,
                   column: str = "dt") -> DataFrame:
        """``(table_name, rows)`` for each (name, table), counted in one job.

        With ``day`` the count covers that partition, else the whole table. The
        files are read with a placeholder schema: counting needs no columns, and
        a partition whose write produced no data files (an empty day split by
        event name) counts as 0 instead of failing schema inference.
        """
        parts = []
        for name, table in tables:
            path = self.path(table) if day is None else \
                f"{self.path(table)}/{column}={day.isoformat()}"
            parts.append(self.spark.read.schema("_rows_only string").parquet(path)
                         .agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), "rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------ staged rewrites

    def stage(self, df: DataFrame, name: str, day: _dt.date) -> DataFrame:
        """Write ``df`` to a staging folder and read it back, cutting its lineage.

        The staging folder sits on the same shared storage as the tables, so
        a lost executor or a retried task never recomputes from moved inputs.
        """
        out = f"{self.root}/_staging/{name}/{day.isoformat()}"
        df.write.mode("overwrite").parquet(out)
        return self.spark.read.parquet(out)

    def write_static(self, df: DataFrame, table: str) -> DataFrame:
        """Replace an unpartitioned table (a small dimension loaded once) and read it back.

        The rows are staged first, so ``df`` may itself read the table being replaced.
        """
        staged = self.stage(df, f"static/{table}", _dt.date.min)
        staged.write.mode("overwrite").parquet(self.path(table))
        return self.spark.read.parquet(self.path(table))

    # ------------------------------------------------------------ progress markers

    def mark_done(self, stage: str, day: _dt.date) -> None:
        fs, p = self._fs(f"{self.root}/_progress/{stage}/{day.isoformat()}")
        fs.create(p, True).close()

    def is_done(self, stage: str, day: _dt.date) -> bool:
        return self.exists(f"{self.root}/_progress/{stage}/{day.isoformat()}")

    def done_days(self, stage: str) -> list[_dt.date]:
        """Days for which a stage is marked done, in order."""
        fs, p = self._fs(f"{self.root}/_progress/{stage}")
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(_dt.date.fromisoformat(name) for name in names)
