"""Commit logs of transactional table folders, read as tables of actions.

Each commit is a JSON-lines file named by its zero-padded version; each line
holds one action: ``add`` (a data file), ``commitInfo``, ``metaData`` or
``protocol``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACTIONS = ("add", "commitInfo", "metaData", "protocol")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Raw commit records with the commit version taken from the file name."""
    df = spark.read.json(f"{log_dir.rstrip('/')}/*.json")
    version = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)\.json$", 1).cast("bigint")
    return df.select(version.alias("version"), *[F.col(a) for a in ACTIONS if a in df.columns])


def action_records(log: DataFrame, action: str) -> DataFrame:
    """The non-null records of one action type, fields flattened, with their version."""
    if action not in log.columns:
        raise ValueError(f"no {action!r} records in the log")
    return log.where(F.col(action).isNotNull()).select("version", f"{action}.*")


def read_actions(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row per action: version, action type, data file path and size (add only), and the record as JSON."""
    log = read_log(spark, log_dir)
    present = [a for a in ACTIONS if a in log.columns]
    parts = []
    for a in present:
        rec = log.where(F.col(a).isNotNull())
        path = F.col(f"{a}.path") if a == "add" else F.lit(None).cast("string")
        size = F.col(f"{a}.size").cast("bigint") if a == "add" else F.lit(None).cast("bigint")
        parts.append(rec.select("version", F.lit(a).alias("action"), path.alias("path"), size.alias("size"),
                                F.to_json(F.col(a)).alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
