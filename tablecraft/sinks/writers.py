"""File writers: partitioned CSV and Parquet with bounded files per folder, old dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_DEFAULTS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def bounded_files_layout(df: DataFrame, partition_cols: list[str], files_per_partition: int = 1) -> DataFrame:
    """Shuffle so each partition value lands in at most ``files_per_partition`` tasks.

    Rows of one value are spread by a hash of the whole row over that many
    buckets, so a hot value is written by several tasks while the number of
    files per folder stays bounded.
    """
    keys = [F.col(c) for c in partition_cols]
    if files_per_partition > 1:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        keys.append(spread)
    return df.repartition(*keys)


def write_csv_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    files_per_partition: int = 1,
    mode: str = "append",
    options: dict[str, str] | None = None,
) -> None:
    """UTF-8 CSV with header, one folder per value of ``partition_col``.

    One task writes all rows of a value unless ``files_per_partition`` is higher: raise it where a value may hold many.
    """
    opts = dict(CSV_WRITE_DEFAULTS, **(options or {}))
    laid = bounded_files_layout(df, [partition_col], files_per_partition)
    laid.write.partitionBy(partition_col).options(**opts).mode(mode).csv(path)


def read_csv_all_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned CSV folder with every column as text (partition values too)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).option("header", "true").csv(path).select(*columns)


def write_parquet_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Partitioned Parquet; nothing is written when the target already exists."""
    df.write.mode("ignore").partitionBy(*partition_cols).parquet(path)


def layout_for_write(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    strategy: str = "columns",
    files_per_partition: int = 1,
    range_partitions: int | None = None,
) -> None:
    """Write partitioned Parquet choosing how rows map to files.

    ``columns``: one task per value (``files_per_partition`` > 1 spreads a
    value over that many tasks, as large tables with a frequent value need); ``range``: range-partitioned on the
    columns, so files hold contiguous value ranges.
    """
    if strategy == "range":
        n = range_partitions or df.sparkSession.sparkContext.defaultParallelism
        laid = df.repartitionByRange(n, *partition_cols)
    elif strategy in ("columns", "spread"):
        laid = bounded_files_layout(df, partition_cols, files_per_partition)
    else:
        raise ValueError(f"unknown layout strategy {strategy!r}")
    laid.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; all others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_to_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Add the rows of ``df`` to the partitions that they belong to; rows already there stay.

    Columns are matched by name with those of the table, and each must be there.
    """
    columns = df.sparkSession.read.parquet(path).columns
    if set(columns) != set(df.columns):
        raise ValueError(f"the batch has columns {sorted(df.columns)}, the table {sorted(columns)}")
    df.select(*columns).write.mode("append").partitionBy(*partition_cols).parquet(path)


def write_ancient_datetimes(df: DataFrame, path: str) -> None:
    """Write dates before 1582-10-15 and timestamps before 1900 without calendar rebasing.

    Only the session can say so for a write; its settings are as before afterwards.
    """
    conf = df.sparkSession.conf
    names = [f"spark.sql.parquet.{kind}RebaseModeInWrite" for kind in ("datetime", "int96")]
    before = [conf.get(n) for n in names]
    try:
        for n in names:
            conf.set(n, "CORRECTED")
        df.write.mode("overwrite").parquet(path)
    finally:
        for n, value in zip(names, before):
            conf.set(n, value)


def read_ancient_datetimes(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("datetimeRebaseMode", "CORRECTED")
        .option("int96RebaseMode", "CORRECTED")
        .parquet(path)
    )
