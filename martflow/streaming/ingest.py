"""Continuous ingestion of app-log lines with Structured Streaming.

``start_ingest`` lands validated lines by topic and arrival day; ``start_parse``
keeps launch rows and base event rows current. Both reuse the batch operators
(which are stateless per row, so no watermark or state store is involved) and
write through Spark's file sink, whose checkpointed offsets and commit log
make a stop and restart land every input row exactly once.

The source here is a directory of Parquet files of ``(line, dt)``, where
``dt`` is the arrival day. A Kafka topic works the same way with
``readStream.format("kafka")`` and ``dt = to_date(timestamp)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import logs
from martflow.plans.workspace import new_warehouse
from martflow.schemas import APP_LOG
from martflow.sources.tables import input_path


def stream_path(root: str, name: str) -> str:
    """A glob naming one landed dataset, whether it is a single file or a folder of files
    (a file stream source watches a pattern, never a bare file)."""
    path = input_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(APP_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def read_text_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Plain-text log files as ``(line, dt)``, one row per text line.

    Files land under folders named ``dt=yyyy-MM-dd`` (the arrival day), as the
    collectors write them; the day is read from each file's path.
    """
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.load(path)
    day = F.regexp_extract(F.col("_metadata.file_path"), r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return lines.select(F.col("value").alias("line"), F.to_date(day).alias("dt"))


def read_kafka_lines(spark: SparkSession, servers: str, topic: str,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Lines from a Kafka topic as ``(line, dt)``, ``dt`` being the record's arrival day.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(F.col("value").cast("string").alias("line"),
                                F.to_date("timestamp").alias("dt"))


def start_ingest(lines: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Land kept lines with their topic, partitioned by topic and arrival day."""
    writer = (logs.clean_and_route(lines).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .partitionBy("topic", "dt").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_parse(lines: DataFrame, sink: str, checkpoint: str,
                available_now: bool = True) -> list[StreamingQuery]:
    """Keep the launch table and the base event table current, each partitioned by day."""
    started = []
    for name, frame in (("launches", logs.parse_launches(lines)),
                        ("events", logs.explode_events(lines))):
        writer = (frame.writeStream.format("parquet")
                  .option("path", f"{sink}/{name}")
                  .option("checkpointLocation", f"{checkpoint}/{name}")
                  .partitionBy("dt").outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        started.append(writer.start())
    return started


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until the queries end; raise the failure of one that failed."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def ingest_log_stream(spark: SparkSession, root: str, restarts: int = 1) -> DataFrame:
    """Stream the landed log through validation into a topic/day-partitioned table.

    The stream is stopped after it drains and started again ``restarts``
    times from the same checkpoint; the landed table is then read back.
    """
    wh = new_warehouse(spark, "ingest")
    sink, checkpoint = f"{wh.root}/landed", f"{wh.root}/_checkpoints/landed"
    for _ in range(restarts + 1):
        drain([start_ingest(read_lines(spark, stream_path(root, "app_log")), sink, checkpoint)])
    landed = spark.read.parquet(sink)
    return landed.select("line", "topic", F.col("dt").cast("date").alias("dt"))


def stream_log_tables(spark: SparkSession, root: str, restarts: int = 1) -> DataFrame:
    """Stream the landed log into launch rows and base event rows; read both back as one table."""
    wh = new_warehouse(spark, "stream-parse")
    sink, checkpoint = f"{wh.root}/parsed", f"{wh.root}/_checkpoints/parsed"
    for _ in range(restarts + 1):
        drain(start_parse(read_lines(spark, stream_path(root, "app_log")), sink, checkpoint))
    launches = spark.read.parquet(f"{sink}/launches").select(
        F.lit("launch").alias("kind"), "mid_id", "user_id", "app_time",
        F.lit(None).cast("string").alias("event_name"),
        F.lit(None).cast("string").alias("server_time"), F.col("dt").cast("date").alias("dt"))
    events = spark.read.parquet(f"{sink}/events").select(
        F.lit("event").alias("kind"), "mid_id", "user_id", "app_time", "event_name",
        "server_time", F.col("dt").cast("date").alias("dt"))
    return launches.unionByName(events)
