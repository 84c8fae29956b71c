"""Bounded-memory de-duplication of redelivered events.

Rows are taken in arrival order.  A row is dropped when a kept row of
the same event id arrived at most ``window`` before it; otherwise it is
kept and becomes the reference for later copies.

Each micro-batch is handled by ``foreachBatch`` against the open keys
left by the previous batch: (event_id, arrival of its last kept copy)
for copies kept less than ``window`` before the newest arrival.  Keys
seen once in the batch are decided by a comparison; only the copies of
keys with several are collected, to apply the rule in arrival order.
So the files of a batch may be read in any order.  The open keys after
the batch are written under the batch id next to the kept rows, so a
replayed batch reads the same input state and rewrites the same output.
A key's state is released once the newest arrival is more than
``window`` past its last kept copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorflow.operators.dedup import EVENT_COLUMNS
from tutorflow.sources.tables import SCHEMAS
from tutorflow.streaming.common import read_landing, run

STATE_SCHEMA = "event_id BIGINT, last_us BIGINT"
TIEBREAK = ["event_ts", "learner_id", "session_key", "event_name", "page_url", "device", "app_version",
            "props"]


def _is_kept(arrival: Column, last_us: Column, window_us: int) -> Column:
    return last_us.isNull() | (F.unix_micros(arrival) - last_us > window_us)


def _kept_copies(copies: Column, last_us: Column, window_us: int) -> Column:
    """Of one event's ``copies`` in arrival order, those to keep."""
    def step(seen: Column, copy: Column) -> Column:
        more = F.struct(F.unix_micros(copy["received_ts"]).alias("last_us"),
                        F.array_append(seen["kept"], copy).alias("kept"))
        return F.when(_is_kept(copy["received_ts"], seen["last_us"], window_us), more).otherwise(seen)

    none = F.filter(copies, lambda _: F.lit(False))
    return F.aggregate(copies, F.struct(last_us.alias("last_us"), none.alias("kept")), step)["kept"]


def _state(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0:
        return None
    try:
        return spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/batch_id={batch_id - 1}")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, state_path: str,
                window_us: int) -> None:
    prev = _state(spark, state_path, batch_id)
    if prev is None:
        prev = spark.createDataFrame([], STATE_SCHEMA)
    copies = F.count(F.lit(1)).over(Window.partitionBy("event_id"))
    tagged = (batch.select(*EVENT_COLUMNS).filter(F.col("event_id").isNotNull()).withColumn("_n", copies)
              .join(prev, "event_id", "left").persist())
    single = tagged.filter((F.col("_n") == 1) & _is_kept(F.col("received_ts"), F.col("last_us"), window_us))
    # Copies arriving together are ordered by payload.
    several = (tagged.filter(F.col("_n") > 1).groupBy("event_id")
               .agg(F.sort_array(F.collect_list(F.struct("received_ts", *TIEBREAK))).alias("copies"),
                    F.max("last_us").alias("last_us"))
               .select("event_id", F.inline(_kept_copies(F.col("copies"), F.col("last_us"), window_us))))
    kept_path = f"{out}/batch_id={batch_id}"
    single.select(*EVENT_COLUMNS).unionByName(several).write.mode("overwrite").parquet(kept_path)

    newest = tagged.agg(F.max(F.unix_micros("received_ts"))).first()[0]
    tagged.unpersist()
    kept = spark.read.schema(SCHEMAS["app_events"]).parquet(kept_path)
    refs = prev.unionByName(kept.select("event_id", F.unix_micros("received_ts").alias("last_us")))
    if newest is not None:
        refs = refs.filter(F.col("last_us") >= F.lit(newest - window_us))
    (refs.groupBy("event_id").agg(F.max("last_us").alias("last_us"))
     .write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}"))


def start_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str, window_s: int = 7200,
                available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    window_us = window_s * 1_000_000
    events = read_landing(spark, landing, "app_events", files_per_batch)
    writer = events.writeStream.foreachBatch(
        lambda df, bid: dedup_batch(spark, df, bid, f"{out}/kept", f"{out}/open_keys", window_us))
    return run(writer, checkpoint, available_now)


def read_kept(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["app_events"]).parquet(f"{out}/kept").select(*EVENT_COLUMNS)
