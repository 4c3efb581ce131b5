"""Event-time counts and visits from streams whose rows may come late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def count_event_windows(
    stream: DataFrame, path: str, checkpoint: str, time: str = "ts", key: str = "event_type", length: str = "10 minutes", lateness: str = "1 hour"
) -> StreamingQuery:
    """Count the rows of each micro-batch per ``key`` and window of event time, and set late rows aside.

    A row is late if its window ended ``lateness`` or more before the newest time of all earlier micro-batches. The
    engine's own watermark would drop such rows unseen, so the newest time is written with each micro-batch and read by the next.
    Below ``path``, ``counts`` holds each micro-batch's numbers, ``late`` the late rows as they came and ``newest`` the newest
    time so far. A micro-batch that is repeated after a restart replaces what it wrote. No state is kept in
    memory; :func:`read_event_windows` adds the numbers up. Rows without a time are ignored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{path}/newest/batch_id={batch_id - 1}").first()[0] if batch_id else None
        rows = batch.where(F.col(time).isNotNull()).withColumn("_window", F.window(time, length))
        mark = F.lit(before).cast(batch.schema[time].dataType) - F.expr(f"interval {lateness}")
        rows = rows.withColumn("_late", F.coalesce(F.col("_window.end") <= mark, F.lit(False))).persist()
        counts = rows.groupBy(F.col("_window.start").alias("window_start"), key).agg(F.count_if(~F.col("_late")).alias("events"), F.count_if("_late").alias("late"))
        counts.write.mode("overwrite").parquet(f"{path}/counts/batch_id={batch_id}")
        rows.where("_late").select(*batch.columns).write.mode("overwrite").parquet(f"{path}/late/batch_id={batch_id}")
        newest = F.greatest(F.max(time), F.lit(before).cast(batch.schema[time].dataType))
        rows.agg(newest.alias("newest")).coalesce(1).write.mode("overwrite").parquet(f"{path}/newest/batch_id={batch_id}")
        rows.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_event_windows(spark: SparkSession, path: str, key: str = "event_type") -> DataFrame:
    """``events`` in time and ``late`` ones per window and ``key``, over all micro-batches so far."""
    return spark.read.parquet(f"{path}/counts").groupBy("window_start", key).agg(F.sum("events").alias("events"), F.sum("late").alias("late"))


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 1_000_000


def merge_visits(parts: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Visits from their ``parts`` (``keys``, started_at, ended_at, events) in any order.

    Parts belong to one visit if the next starts at most ``pause`` seconds after the end of all before.
    """
    gap = F.make_interval(secs=(_seconds(F.col("started_at"), F.col("ended_at")) + pause).cast("decimal(18,6)"))
    visits = parts.groupBy(*keys, F.session_window("started_at", gap))
    return visits.agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events")).drop("session_window")


def follow_visits(stream: DataFrame, path: str, checkpoint: str, pause: int = 4 * 3600, time: str = "ts", user: str = "user_id") -> StreamingQuery:
    """Write what each micro-batch adds to the users' visits; :func:`read_visits` joins the parts.

    A visit is a longest run of one user's events without more than ``pause`` seconds between them. Parts end with
    the hour, so a very active user's events are dealt over several tasks, and no state is kept in memory.
    Late events extend or join visits like others. Rows without a time or a user are ignored.
    """
    rows = stream.where(F.col(time).isNotNull() & F.col(user).isNotNull())
    points = rows.select(user, F.date_trunc("hour", time).alias("hour"), F.col(time).alias("started_at"), F.col(time).alias("ended_at"), F.lit(1).cast("long").alias("events"))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_visits(batch, [user, "hour"], pause).drop("hour").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return points.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_visits(spark: SparkSession, path: str, pause: int = 4 * 3600, user: str = "user_id") -> DataFrame:
    """All visits so far, those still open included, with their length in ``seconds``."""
    visits = merge_visits(spark.read.parquet(path), [user], pause)
    return visits.select(user, "started_at", "ended_at", _seconds(F.col("started_at"), F.col("ended_at")).alias("seconds"), "events")
