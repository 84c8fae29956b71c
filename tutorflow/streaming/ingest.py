"""Continuous click-stream ingest.

Every micro-batch is validated like the batch ingest: rejected rows are
appended to the quarantine sink with their reason, and accepted rows
are reduced to the earliest copy per event id and appended to the clean
table (partitioned by event date) unless that event id is already there.
Files land in arrival order, so a copy kept earlier is also the earliest
received.  The check reads the event ids of all dates, as a redelivery can
carry another event time; a replayed batch finds its rows already written
and adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from tutorflow.plans.events import CLEAN_COLUMNS, CLEAN_SCHEMA, by_verdict, clean_events, with_reason
from tutorflow.streaming.common import read_landing, run


def _existing_ids(spark: SparkSession, clean_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).select("event_id")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, clean_path: str,
                 quarantine_path: str) -> None:
    checked = with_reason(batch).persist()
    accepted, rejected = by_verdict(checked)
    (rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
    fresh = clean_events(accepted)
    existing = _existing_ids(spark, clean_path)
    if existing is not None:
        fresh = fresh.join(existing, "event_id", "left_anti")
    (fresh.select(*CLEAN_COLUMNS).hint("rebalance", "event_date")
     .write.mode("append").partitionBy("event_date").parquet(clean_path))
    checked.unpersist()


def start_stream_ingest(spark: SparkSession, landing: str, clean_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    events = read_landing(spark, landing, "app_events", files_per_batch)
    writer = events.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(spark, df, bid, clean_path, quarantine_path))
    return run(writer, checkpoint, available_now)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).select(*CLEAN_COLUMNS)
