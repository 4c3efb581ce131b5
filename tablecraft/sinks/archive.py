"""Archives laid out along several columns at once, so that a search by any of them opens few files."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of each column in the sort key: a column is cut into twice as many ranges with each.
BITS = 6


def curve_place(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """Where a row of ``df`` lies on a space-filling curve through ``columns``.

    Each column is cut into ``2 ** bits`` ranges with about as many rows each, and the bits of its range's number are
    interleaved with those of the others, so rows that are near in every column are mostly near on the curve.
    Only the cuts reach the driver. Null lies in the first range.
    """
    ranges = 1 << bits
    shares = [i / ranges for i in range(1, ranges)]
    order = {c: F.unix_micros(F.col(c).cast("timestamp")) if df.schema[c].dataType.typeName().startswith("timestamp") else F.col(c).cast("double") for c in columns}
    cuts = df.agg(*[F.percentile_approx(order[c], shares, 10 * ranges).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    place = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        number = reduce(lambda a, b: a + b, [F.when(order[c] >= cut, times).otherwise(0) for cut, times in Counter(cuts[i] or []).items()], F.lit(0))
        number = number.cast("long")
        for bit in range(bits):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(columns) + i))
    return place


def write_archive(df: DataFrame, path: str, columns: list[str], files: int) -> None:
    """Write ``df`` in about ``files`` Parquet files along a curve through ``columns``, and beside them what each file spans.

    ``path/rows`` holds the rows and ``path/spans`` the least and greatest value of each column per file. A file holds
    whole cells, pieces of the curve that are narrow in every column; a cell with more rows than
    a file's share is dealt over several files.
    """
    cells = max(files - 1, 1).bit_length()
    bits = max(BITS, -(-cells // len(columns)))
    place = curve_place(df, columns, bits)
    placed = df.withColumn("_place", place).withColumn("_cell", F.shiftright("_place", bits * len(columns) - cells))
    sizes = placed.groupBy("_cell").count()  # at most twice as many rows as files
    share = F.lit(max(1, (sizes.agg(F.sum("count")).first()[0] or 0) // files))
    sizes = sizes.select(F.col("_cell"), F.ceil(F.col("count") / share).alias("_parts"))
    spread = placed.join(F.broadcast(sizes), "_cell").withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.col("_parts")))
    laid = spread.repartitionByRange(files, "_cell", "_part").sortWithinPartitions("_place").select(*df.columns)
    laid.write.parquet(f"{path}/rows")
    ends = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("most", F.max))]
    rows = df.sparkSession.read.parquet(f"{path}/rows")
    rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends).coalesce(1).write.parquet(f"{path}/spans")


def files_for(spark: SparkSession, path: str, within: dict[str, tuple], before: dict[str, tuple] | None = None) -> list[str]:
    """The files of the archive at ``path`` that can hold rows of a search; see :func:`search_archive`."""
    touched = F.lit(True)
    for c, (low, high) in [*within.items(), *(before or {}).items()]:
        touched = touched & (F.col(f"most_{c}") >= F.lit(low)) & (F.col(f"least_{c}") <= F.lit(high))
    return [r["file"] for r in spark.read.parquet(f"{path}/spans").where(touched).select("file").collect()]


def search_archive(spark: SparkSession, path: str, within: dict[str, tuple], before: dict[str, tuple] | None = None) -> DataFrame:
    """The rows of an archive inside all given ranges.

    ``within`` maps columns to a least and a greatest value, both included; ``before`` to a start, included, and an end,
    excluded. Any column of the archive may be left out. Only files whose spans touch all ranges are
    opened; the driver holds their names. Null lies in no range.
    """
    inside = F.lit(True)
    for c, (low, high) in within.items():
        inside = inside & F.col(c).between(F.lit(low), F.lit(high))
    for c, (start, end) in (before or {}).items():
        inside = inside & (F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(end))
    files = files_for(spark, path, within, before)
    if not files:
        return spark.read.parquet(f"{path}/rows").where("false")
    return spark.read.parquet(*files).where(inside)
