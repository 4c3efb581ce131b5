"""Digests of ordered groups, to compare large collections without moving them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType


def joined_digest(df: DataFrame, keys: list[str], order: list[str | Column], value: Column, separator: str, name: str = "sha256") -> DataFrame:
    """The columns ``keys`` and, per group of them, the hexadecimal SHA-256 of all ``value`` texts joined by ``separator`` in ``order``.

    A group is hashed while it is read in order, so a task holds one batch of rows however
    large the group is; one group is one stream, which can't be split. A null value is an empty text.
    """
    rows = df.select(*keys, F.coalesce(value.cast("string"), F.lit("")).alias("_value"), *[F.expr(o) if isinstance(o, str) else o for o in order])
    places = [f"_order{i}" for i in range(len(order))]
    rows = rows.toDF(*keys, "_value", *places).repartition(*keys).sortWithinPartitions(*keys, *places).select(*keys, "_value")
    schema = StructType([*rows.schema.fields[: len(keys)], StructField(name, StringType())])
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        group, digest = None, None
        for batch in batches:
            done = []
            *key_columns, values = [c.to_pylist() for c in batch.columns]
            for key, text in zip(zip(*key_columns), values):
                if key != group:
                    if digest:
                        done.append((*group, digest.hexdigest()))
                    group, digest = key, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip((*group, digest.hexdigest()), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)
