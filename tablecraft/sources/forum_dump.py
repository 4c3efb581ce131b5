"""Forum post dump: XML ``<row …/>`` elements read under a declared schema, written typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablecraft.sources.readers import read_xml_rows

POSTS_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("PostTypeId", T.IntegerType()),
    T.StructField("AcceptedAnswerId", T.LongType()),
    T.StructField("ParentId", T.LongType()),
    T.StructField("CreationDate", T.TimestampNTZType()),
    T.StructField("Score", T.IntegerType()),
    T.StructField("ViewCount", T.IntegerType()),
    T.StructField("Body", T.StringType()),
    T.StructField("OwnerUserId", T.LongType()),
    T.StructField("LastActivityDate", T.TimestampNTZType()),
    T.StructField("Title", T.StringType()),
    T.StructField("Tags", T.StringType()),
    T.StructField("AnswerCount", T.IntegerType()),
    T.StructField("CommentCount", T.IntegerType()),
    T.StructField("FavoriteCount", T.IntegerType()),
    T.StructField("ClosedDate", T.TimestampNTZType()),
])


def read_posts_xml(spark: SparkSession, path: str) -> DataFrame:
    return read_xml_rows(spark, path, POSTS_SCHEMA, row_tag="row")


def ingest_posts_xml(spark: SparkSession, xml_path: str, table_path: str) -> DataFrame:
    """Read the dump under the fixed schema (no inference), write typed Parquet, read it back."""
    read_posts_xml(spark, xml_path).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
