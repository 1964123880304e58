"""Tab-separated staging files: one line per row, ``\\N`` for NULL, no quoting.

Spark's CSV reader turns an empty field into NULL even with a custom NULL
marker, so reading goes through ``read.text`` + ``split``, which keeps ''
distinct from NULL. Text holding a tab or a newline is outside this format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = r"\N"


def _as_text(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, T.TimestampNTZType):
        col = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.DateType):
        col = F.date_format(col, "yyyy-MM-dd")
    else:
        col = col.cast("string")
    return F.coalesce(col, F.lit(NULL_MARK))


def write_delimited(df: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Replace ``path`` with ``df`` as tab-separated text."""
    line = F.concat_ws("\t", *[_as_text(f.name, f.dataType) for f in df.schema.fields])
    writer = df.select(line.alias("value")).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated text written by ``write_delimited`` back with declared types."""
    parts = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        raw = F.when(raw == F.lit(NULL_MARK), F.lit(None).cast("string")).otherwise(raw)
        if isinstance(f.dataType, T.TimestampNTZType):
            val = F.to_timestamp_ntz(raw, F.lit("yyyy-MM-dd HH:mm:ss"))
        elif isinstance(f.dataType, T.DateType):
            val = F.to_date(raw, "yyyy-MM-dd")
        else:
            val = raw.cast(f.dataType)
        cols.append(val.alias(f.name))
    return spark.read.text(path).select(*cols)
