"""Stream-to-stream join: purchase clicks followed within an hour by a
succeeded payment of the same learner.

Both sides carry watermarks and the join has a time-range condition, so
Spark drops join state once no later row can match.  All repeats of a
payment (same provider_ref) match, whatever their status; a follow-up
aggregation keyed by the click time finds the smallest payment_id of each
reference, and only its status decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorflow.streaming.common import hours, plus_seconds, read_landing, run

OUT_COLUMNS = ["event_id", "payment_id", "learner_id", "click_ts", "paid_ts"]


def clicks_then_payments(events: DataFrame, payments: DataFrame, within_s: int = 3600,
                         lateness_h: float = 14 * 24) -> DataFrame:
    clicks = (events.select("event_id", "event_name", F.col("learner_id").alias("c_learner"),
                            F.col("event_ts").alias("click_ts"))
              .withWatermark("click_ts", hours(lateness_h))
              .dropDuplicatesWithinWatermark(["event_id"])
              .filter((F.col("event_name") == "purchase_click") & F.col("c_learner").isNotNull())
              .drop("event_name"))
    paid = (payments.select("payment_id", "provider_ref", "learner_id", "paid_ts", "status")
            .withWatermark("paid_ts", hours(lateness_h)))
    cond = ((F.col("c_learner") == F.col("learner_id")) & (F.col("paid_ts") >= F.col("click_ts"))
            & (F.col("paid_ts") <= plus_seconds("click_ts", within_s)))
    pairs = clicks.join(paid, cond, "inner")
    once = (pairs.groupBy("event_id", "provider_ref", "learner_id", "click_ts")
            .agg(F.min(F.struct("payment_id", "paid_ts", "status")).alias("p"))
            .select("event_id", "learner_id", "click_ts", "p.*"))
    return once.filter(F.col("status") == "succeeded").select(*OUT_COLUMNS)


def start_click_payment_join(spark: SparkSession, event_landing: str, payment_landing: str, out: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    j = clicks_then_payments(read_landing(spark, event_landing, "app_events"),
                             read_landing(spark, payment_landing, "payments"))
    writer = j.writeStream.outputMode("append").format("parquet").option("path", out)
    return run(writer, checkpoint, available_now)


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*OUT_COLUMNS)
