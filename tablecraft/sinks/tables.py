"""Catalogue tables and views: create-or-append, external tables, partitions, statistics."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def save_managed_table(
    df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Create or replace a table from ``df`` (managed unless a location is given); read it back."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def save_bucketed_table(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Create or replace a table whose rows are dealt into ``buckets`` by a hash of ``key`` and sorted by it; read it back.

    Tables bucketed alike join on the key without a shuffle. Each bucket is one file: choose as many as
    keep a file within a few hundred megabytes.
    """
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def create_database(spark: SparkSession, db: str, comment: str | None = None,
                    properties: dict[str, str] | None = None, location: str | None = None) -> None:
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(db)}"
    if comment:
        sql += f" COMMENT {_sql_text(comment)}"
    if location:
        sql += f" LOCATION {_sql_text(location)}"
    if properties:
        sql += " WITH DBPROPERTIES (" + ", ".join(
            f"{_sql_text(k)} = {_sql_text(v)}" for k, v in properties.items()
        ) + ")"
    spark.sql(sql)


def table_create_or_append(
    df: DataFrame,
    db: str,
    table: str,
    partition_by: list[str],
    comment: str | None = None,
    fmt: str = "parquet",
    db_comment: str | None = None,
    db_location: str | None = None,
) -> None:
    """Create the database and partitioned table on first use; later loads append by name."""
    spark = df.sparkSession
    create_database(spark, db, db_comment, location=db_location)
    full = f"{db}.{table}"
    if not spark.catalog.tableExists(full):
        data_cols = [f for f in df.schema.fields if f.name not in partition_by]
        part_cols = [df.schema[c] for c in partition_by]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
        sql = f"CREATE TABLE IF NOT EXISTS {_quote(full)} ({ddl}) USING {fmt}"
        if partition_by:
            sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        if comment:
            sql += f" COMMENT {_sql_text(comment)}"
        spark.sql(sql)
    # insertInto is positional, so the frame is first put in the table's column order.
    order = spark.table(full).columns
    df.select(*order).write.insertInto(full)


def create_external_table(spark: SparkSession, name: str, location: str, ddl: str, fmt: str = "parquet",
                          partition_by: list[str] | None = None) -> DataFrame:
    """A table over existing files; dropping it leaves the files in place."""
    sql = f"CREATE TABLE {_quote(name)} ({ddl}) USING {fmt}"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(partition_by) + ")"
    sql += f" LOCATION {_sql_text(location)}"
    spark.sql(sql)
    return spark.table(name)


def recover_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Register the partition folders found on disk, then read the table."""
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def load_files_into_table(spark: SparkSession, table: str, folder: str, fmt: str = "parquet") -> None:
    """Append the files of a folder to an existing table (columns matched by name)."""
    order = spark.table(table).columns
    spark.read.format(fmt).load(folder).select(*order).write.insertInto(table)


def partition_report(spark: SparkSession, table: str) -> DataFrame:
    """Per partition value: rows, data files and bytes, from file metadata of one scan."""
    part_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if not part_cols:
        raise ValueError(f"table {table} is not partitioned")
    col = part_cols[0]
    per_file = spark.table(table).select(
        F.col(col).cast("string").alias("value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
    ).groupBy("value", "file").agg(F.count("*").alias("rows"), F.first("size").alias("size"))
    return per_file.groupBy("value").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
    ).select(F.lit(col).alias("partition_column"), "value", "rows", "files", "bytes")


def table_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Compute row count and size statistics, then read them back from the catalogue."""
    spark.sql(f"ANALYZE TABLE {_quote(table)} COMPUTE STATISTICS")
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where(
        F.col("col_name") == "Statistics"
    ).collect()
    text = rows[0]["data_type"] if rows else ""
    size = re.search(r"(\d+) bytes", text)
    count = re.search(r"(\d+) rows", text)
    data = [(int(count.group(1)) if count else None, int(size.group(1)) if size else None)]
    return spark.createDataFrame(data, "rows bigint, bytes bigint")


def create_views(spark: SparkSession, base_name: str, select_sql: str) -> dict[str, str]:
    """Expose one query as a permanent, a session and a global view; returns their names."""
    names = {
        "permanent": f"{base_name}_permanent",
        "session": f"{base_name}_session",
        "global": f"global_temp.{base_name}_global",
    }
    spark.sql(f"CREATE OR REPLACE VIEW {names['permanent']} AS {select_sql}")
    view_df = spark.sql(select_sql)
    view_df.createOrReplaceTempView(names["session"])
    view_df.createOrReplaceGlobalTempView(f"{base_name}_global")
    return names
