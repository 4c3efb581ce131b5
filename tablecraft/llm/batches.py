"""Derived columns computed by a Python function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

#: Entries a per-task word cache holds before it starts afresh; bounds its memory.
CACHE_ENTRIES = 200_000

#: ASCII letters and digits and every byte of a non-ASCII character stay, all else becomes a space.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


#: Rows that Python handles at a time, whatever the size of the Arrow batches; bounds its memory.
ROWS = 1024


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS))
    pa.default_memory_pool().release_unused()


class WordCache(dict):
    """Memo of ``function(word)`` that starts afresh once it holds ``CACHE_ENTRIES`` words."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, word):
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[word] = self.function(word)
        return value


def letter_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().lower().translate(WORD_BYTES).split()


def derive(df: DataFrame, inputs: list[str], outputs: str, make: Callable, keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns ``outputs`` (a DDL string) computed in Python, ``ROWS`` rows at a time.

    ``make()`` runs once per task and returns a function from the lists of values of
    ``inputs`` to one sequence per output column. ``keep`` names the columns of ``df`` to
    return (all by default); one that has the name of an output is replaced by it.
    """
    new = DataType.fromDDL(outputs)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    read = list(dict.fromkeys([*kept, *inputs]))
    source = df.select(*[F.col(f"`{c}`") for c in read])
    schema = StructType([*source.schema.fields[: len(kept)], *new.fields])
    at = [read.index(c) for c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, types = make(), [to_arrow_type(f.dataType) for f in new.fields]
        for batch in _parts(batches):
            made = work(*[batch.column(i).to_pylist() for i in at])
            arrays = [*batch.columns[: len(kept)], *[pa.array(x, t) for x, t in zip(made, types)]]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def expand(df: DataFrame, inputs: list[str], outputs: str, make: Callable) -> DataFrame:
    """Like :func:`derive`, but the function may return any number of rows, and only the columns ``outputs``."""
    new = DataType.fromDDL(outputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, types = make(), [to_arrow_type(f.dataType) for f in new.fields]
        for batch in _parts(batches):
            made = work(*[batch.column(i).to_pylist() for i in range(len(inputs))])
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(made, types)], names=new.names)

    return df.select(*[F.col(f"`{c}`") for c in inputs]).mapInArrow(run, new)
