"""Parquet footer audits over every file of a dataset.

File paths are listed by Spark and spread over tasks; each task opens only
the footers of its files with PyArrow (no data pages are read) and emits one
row per file or per column chunk. The roll-up per column is a Spark
aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOTER_SCHEMA = "path string, num_rows bigint, num_row_groups int, num_columns int, size bigint"
CHUNK_SCHEMA = (
    "table_name string, path string, row_group int, column_name string, num_values bigint, "
    "null_count bigint, compressed_bytes bigint, uncompressed_bytes bigint, "
    "min_text string, max_text string, min_num double, max_num double"
)


def _open(path: str):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pq.ParquetFile(path)
    fs, inner = pafs.FileSystem.from_uri(path)
    return pq.ParquetFile(fs.open_input_file(inner))


def list_parquet_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, path, size) of every Parquet file under each named path."""
    frames = []
    for name, p in paths.items():
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(p)
            .select(F.lit(name).alias("table_name"), "path", F.col("length").alias("size"))
        )
        frames.append(files)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for path, size in zip(b["path"], b["size"]):
            md = _open(path).metadata
            rows.append((path, md.num_rows, md.num_row_groups, md.num_columns, int(size)))
        yield pd.DataFrame(rows, columns=["path", "num_rows", "num_row_groups", "num_columns", "size"])


def footer_audit(files: DataFrame) -> DataFrame:
    """One row per file: rows, row groups and columns recorded in its footer, and its size."""
    spread = files.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism), "path")
    return spread.select("path", "size").mapInPandas(_footers, FOOTER_SCHEMA)


def _num(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    return str(v)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["table_name", "path", "row_group", "column_name", "num_values", "null_count",
            "compressed_bytes", "uncompressed_bytes", "min_text", "max_text", "min_num", "max_num"]
    for b in batches:
        rows = []
        for table, path in zip(b["table_name"], b["path"]):
            md = _open(path).metadata
            for g in range(md.num_row_groups):
                rg = md.row_group(g)
                for c in range(rg.num_columns):
                    ch = rg.column(c)
                    st = ch.statistics
                    has_minmax = st is not None and st.has_min_max
                    lo = st.min if has_minmax else None
                    hi = st.max if has_minmax else None
                    nulls = st.null_count if st is not None and st.has_null_count else None
                    rows.append((table, path, g, ch.path_in_schema, ch.num_values, nulls,
                                 ch.total_compressed_size, ch.total_uncompressed_size,
                                 _text(lo), _text(hi), _num(lo), _num(hi)))
        yield pd.DataFrame(rows, columns=cols)


def column_chunks(files: DataFrame) -> DataFrame:
    spread = files.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism), "path")
    return spread.select("table_name", "path").mapInPandas(_chunks, CHUNK_SCHEMA)


def column_stats(files: DataFrame) -> DataFrame:
    """Per (table, column): values, nulls, bytes summed over row groups; min / max of the stats."""
    chunks = column_chunks(files)
    numeric = F.max(F.col("min_num").isNotNull())
    return chunks.groupBy("table_name", "column_name").agg(
        F.sum("num_values").cast("bigint").alias("num_values"),
        F.sum("null_count").cast("bigint").alias("null_count"),
        F.sum("compressed_bytes").cast("bigint").alias("compressed_bytes"),
        F.sum("uncompressed_bytes").cast("bigint").alias("uncompressed_bytes"),
        F.when(numeric, F.min_by("min_text", "min_num")).otherwise(F.min("min_text")).alias("min_value"),
        F.when(numeric, F.max_by("max_text", "max_num")).otherwise(F.max("max_text")).alias("max_value"),
    )
