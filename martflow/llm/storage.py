"""Intermediate tables on storage that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.workspace import shared_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later jobs reuse the rows instead of computing them again, a lost executor costs no
    recomputation of earlier steps, and Spark knows the table's real size when it plans joins.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/martflow/corpus/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Texts that a Python worker gets at once; Spark's default of 10,000 suits short rows.
TEXTS_PER_BATCH = 500


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``TEXTS_PER_BATCH`` rows, so that long texts fit into a worker's memory.

    The setting stays, because results are lazy; a lower one is left as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, TEXTS_PER_BATCH)
