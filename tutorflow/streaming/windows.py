"""Windowed event counts over the click stream.

An event counts in a window only if it arrived at most ``grace`` after
the window closed.  Arrival times rise along the stream, so a window is
final once the newest arrival lies more than ``grace`` past its end; the
clocks of devices play no part in that.

Each micro-batch adds its own counts per window to ``partial`` and writes
the windows that became final with it to ``final``, each window once.
``clock`` holds the newest arrival after each batch.  All three are kept
by batch id, so a replayed batch rewrites its own output.  Copies of an
event are dropped before that by state that never expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorflow.streaming.common import plus_seconds, read_landing, run

WINDOW_COLUMNS = ["window_start", "window_end", "event_name", "n_events"]
WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, event_name STRING, n_events BIGINT"


def window_counts(events: DataFrame, size_s: int, slide_s: int, grace_s: int) -> DataFrame:
    """On-time events per (window, event_name); ``events`` holds each event once."""
    w = F.window("event_ts", f"{size_s} seconds", f"{slide_s} seconds")
    per_window = (events.select("event_name", "received_ts", w.alias("window"))
                  .filter(F.col("received_ts") <= plus_seconds(F.col("window.end"), grace_s)))
    counts = per_window.groupBy("window", "event_name").agg(F.count(F.lit(1)).alias("n_events"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "event_name", "n_events")


def count_batch(spark: SparkSession, events: DataFrame, batch_id: int, out: str, size_s: int,
                slide_s: int, grace_s: int) -> None:
    """Add one micro-batch of distinct events and write the windows it makes final."""
    events = events.persist()
    (window_counts(events, size_s, slide_s, grace_s)
     .write.mode("overwrite").parquet(f"{out}/partial/batch_id={batch_id}"))
    newest = events.agg(F.max("received_ts").alias("newest"))
    newest.write.mode("overwrite").parquet(f"{out}/clock/batch_id={batch_id}")
    events.unpersist()

    clock = spark.read.schema("newest TIMESTAMP, batch_id BIGINT").parquet(f"{out}/clock")
    before, now = clock.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("newest"))),
                            F.max(F.when(F.col("batch_id") <= batch_id, F.col("newest")))).first()
    partial = spark.read.schema(WINDOW_SCHEMA + ", batch_id BIGINT").parquet(f"{out}/partial")
    closing = partial.filter((F.col("batch_id") <= batch_id)
                             & (F.col("window_end") < plus_seconds(F.lit(now), -grace_s)))
    if before is not None:
        closing = closing.filter(F.col("window_end") >= plus_seconds(F.lit(before), -grace_s))
    (closing.groupBy("window_start", "window_end", "event_name").agg(F.sum("n_events").alias("n_events"))
     .write.mode("overwrite").parquet(f"{out}/final/batch_id={batch_id}"))


def start_window_counts(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                        size_s: int = 3600, slide_s: int = 3600, grace_s: int = 7200,
                        available_now: bool = True) -> StreamingQuery:
    once = (read_landing(spark, landing, "app_events")
            .select("event_id", "event_name", "event_ts", "received_ts").dropDuplicates(["event_id"]))
    writer = once.writeStream.foreachBatch(
        lambda df, bid: count_batch(spark, df, bid, out, size_s, slide_s, grace_s))
    return run(writer, checkpoint, available_now)


def start_hourly_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Events per UTC hour and name, dropping arrivals over two hours after the hour."""
    return start_window_counts(spark, landing, out, checkpoint, available_now=available_now)


def start_sliding_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """One-hour counts every fifteen minutes per event name."""
    return start_window_counts(spark, landing, out, checkpoint, slide_s=900,
                               available_now=available_now)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """The windows that are final so far."""
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{out}/final").select(*WINDOW_COLUMNS)
