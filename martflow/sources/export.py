"""Exporting report histories to a report store, keyed by day.

A file target is a Parquet table partitioned by the key: an upsert is a
dynamic partition overwrite, which replaces the target's rows for every key
present in the export and leaves all other keys alone, without ever reading
the target. Exporting the same rows twice leaves the same target.

A database target takes the same rows through ``DataFrameWriter.jdbc`` into a
staging table, after which one statement on the database side updates
matching keys and inserts the rest; rows never pass through the driver.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession


def upsert_by_key(rows: DataFrame, target: str, key: str = "dt") -> None:
    """Replace the target's rows for each ``key`` value in ``rows``; insert new keys."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(target))


@contextlib.contextmanager
def _connection(spark: SparkSession, url: str, properties: dict):
    """A database connection of Spark's driver, for statements that move no rows."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        yield conn
    finally:
        conn.close()


def _execute(spark: SparkSession, url: str, properties: dict, sql: str) -> None:
    with _connection(spark, url, properties) as conn:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()


def _table_exists(spark: SparkSession, url: str, properties: dict, table: str) -> bool:
    with _connection(spark, url, properties) as conn:
        meta = conn.getMetaData()
        return any(meta.getTables(None, None, name, None).next() for name in (table, table.upper(), table.lower()))


def is_mysql(url: str) -> bool:
    return url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def upsert_statement(url: str, table: str, staging: str, columns: list[str], key: str) -> str:
    """The statement that moves the staged rows into ``table``: new keys are inserted, known ones updated.

    MySQL has no MERGE; its form needs a unique key on ``key``.
    """
    if is_mysql(url):
        names = ", ".join(f"`{c}`" for c in columns)
        sets = ", ".join(f"`{c}` = VALUES(`{c}`)" for c in columns if c != key)
        return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    names = ", ".join(f'"{c}"' for c in columns)
    values = ", ".join(f's."{c}"' for c in columns)
    sets = ", ".join(f'"{c}" = s."{c}"' for c in columns if c != key)
    return (f'MERGE INTO {table} t USING {staging} s ON t."{key}" = s."{key}" '
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def upsert_jdbc(rows: DataFrame, url: str, table: str, key: str, properties: dict) -> None:
    """Upsert ``rows`` into a database table by ``key``.

    Spark's JDBC writer loads the rows into ``<table>_staging`` (replacing it,
    in parallel from the executors); one statement then updates matching
    keys and inserts new ones inside the database. A missing target is created
    from the first export, in MySQL with ``key`` as its primary key.
    """
    spark = rows.sparkSession
    if not _table_exists(spark, url, properties, table):
        rows.write.jdbc(url, table, mode="append", properties=properties)
        if is_mysql(url):
            _execute(spark, url, properties, f"ALTER TABLE {table} ADD PRIMARY KEY (`{key}`)")
        return
    staging = f"{table}_staging"
    rows.write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute(spark, url, properties, upsert_statement(url, table, staging, rows.columns, key))
