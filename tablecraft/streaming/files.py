"""Structured Streaming over folders of JSON-lines files.

* ``json_file_stream``: one file per micro-batch, oldest modification time first.
* ``run_error_counts``: complete count of error readings per device, queryable by name after each batch.
* ``append_to_table``: idempotent file sink; each micro-batch overwrites its own
  ``batch_id=N`` folder, so a batch replayed after a restart adds no duplicates.
* ``read_as_of_batch``: the sink table as it stood after batch n (partition pruning).
* ``contract_quarantine_stream``: valid events to a typed table, failing lines to a
  quarantine, each exactly once across restarts.

Streams here use the ``availableNow`` trigger: everything present is processed
in rate-limited batches, then the query stops; a later run resumes from the
checkpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablecraft.operators.contracts import ASSET_EVENT_CONTRACT, JsonContract, typed_payload, validate_lines
from tablecraft.session import session_settings

DEVICE_SCHEMA = "device string, status string"

#: How much older than the newest file one may be and still be read. The engine remembers every
#: file of that span, so a long one costs the driver memory and a short one loses late files.
MAX_FILE_AGE = "36500d"

#: For streams of small files that keep a state. Each micro-batch writes all parts of the state, whatever it
#: changes, so few parts make it short. A stream takes this number when it first starts and keeps it.
SMALL_STATE = {"spark.sql.shuffle.partitions": "4"}

_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"


def checkpoint_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Session settings with which a stream of many small micro-batches should start.

    On a local or mounted disk, the default way to write checkpoints starts several processes for each file, which can
    take longer than the micro-batch itself. Other file systems, and a session that names a way, keep theirs.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    if spark.conf.get(_FILE_MANAGER, None) or path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() != "file":
        return {}
    return {_FILE_MANAGER: "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"}


def start_with(spark: SparkSession, writer: DataStreamWriter, settings: dict[str, str]) -> StreamingQuery:
    """Start a stream under session ``settings`` and return once its first micro-batch is done.

    A stream opens the log of the files it has read only after it has started, with the settings that the session has then.
    """
    with session_settings(spark, settings):
        query = writer.start()
        while query.isActive and query.lastProgress is None:
            time.sleep(0.02)
    return query


def json_file_stream(spark: SparkSession, folder: str, schema: str = DEVICE_SCHEMA,
                     files_per_batch: int = 1, max_file_age: str = MAX_FILE_AGE, **options: str) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
        .json(folder)
    )


def error_counts(stream: DataFrame, status: str = "error") -> DataFrame:
    """Running count per device of readings whose status equals ``status`` exactly."""
    return (
        stream.where((F.col("status") == status) & F.col("device").isNotNull())
        .groupBy("device")
        .agg(F.count("*").alias("count"))
    )


def run_error_counts(spark: SparkSession, folder: str, view: str, table_path: str, checkpoint: str) -> StreamingQuery:
    """Start the complete count; the temporary view ``view`` shows that of the last micro-batch finished since the start.

    Each micro-batch writes all counts to a folder of its own below ``table_path``, and none pass the driver.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        spark.read.schema(batch.schema).parquet(path).createOrReplaceTempView(view)

    writer = (
        error_counts(json_file_stream(spark, folder))
        .writeStream.outputMode("complete")
        .queryName(view)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return start_with(spark, writer, SMALL_STATE | checkpoint_settings(spark, checkpoint))


def _batch_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        # The checkpoint tells which batches are whole, so none needs a marker file.
        batch.write.mode("overwrite").option(_MARKER, "false").parquet(f"{table_path}/batch_id={batch_id}")

    return write


def append_to_table(stream: DataFrame, table_path: str, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    spark = stream.sparkSession
    writer = (
        stream.writeStream.foreachBatch(_batch_writer(table_path))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return start_with(spark, writer, checkpoint_settings(spark, checkpoint))


def read_stream_table(spark: SparkSession, table_path: str, schema: str = DEVICE_SCHEMA) -> DataFrame:
    df = spark.read.schema(f"{schema}, batch_id bigint").parquet(table_path)
    return df


def read_as_of_batch(spark: SparkSession, table_path: str, n: int, schema: str = DEVICE_SCHEMA) -> DataFrame:
    """Rows written by micro-batches 0..n only; other batch folders are pruned."""
    return read_stream_table(spark, table_path, schema).where(F.col("batch_id") <= n)


def whole_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """One row per file, so that its lines can be numbered."""
    return (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .load(folder)
    )


def file_lines(stream_of_files: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Whole-file text rows -> (path, line_no, line) and ``keep``; the piece after a final line feed is dropped."""
    pieces = F.split(F.col("value"), "\n", -1)
    n = F.size(pieces)
    trimmed = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)
    return stream_of_files.select(
        F.col("_metadata.file_path").alias("path"),
        *keep,
        F.posexplode(trimmed).alias("pos", "line"),
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", *keep)


def contract_quarantine_stream(
    spark: SparkSession,
    folder: str,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    contract: JsonContract = ASSET_EVENT_CONTRACT,
    files_per_batch: int = 10_000,
    path_transform=None,
    max_file_age: str = MAX_FILE_AGE,
) -> StreamingQuery:
    lines = file_lines(whole_file_stream(spark, folder, files_per_batch, max_file_age))

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch if path_transform is None else batch.withColumn("path", path_transform(F.col("path")))
        checked = validate_lines(b, contract).cache()
        (checked.where("is_valid").select("path", *typed_payload(checked, contract))
         .write.mode("overwrite").parquet(f"{valid_path}/batch_id={batch_id}"))
        (checked.where("not is_valid").select("path", "line_no", "line", "errors")
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        checked.unpersist()

    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
