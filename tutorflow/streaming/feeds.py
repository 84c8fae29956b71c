"""Change-feed and payment streams: the enrollment upsert and running
revenue per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorflow.functions.common import currency_code
from tutorflow.operators import changefeed as cf
from tutorflow.plans.enrollments import CURRENT_COLUMNS, ENROLLMENT_PAYLOAD, shape_changes
from tutorflow.streaming.common import changelog_writer, read_landing, run


def start_enrollment_upsert(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            n_buckets: int = 64, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of the feed into the current enrollments table.

    The merge keeps every distinct change and recomputes the winners of
    the buckets a batch touches, so late-landing older changes never win
    and a replayed batch leaves the table as it was."""
    feed = read_landing(spark, landing, "enrollment_log")

    def merge(batch: DataFrame, batch_id: int) -> None:
        cf.merge_changes(spark, batch, target, "enrollment_id", ENROLLMENT_PAYLOAD,
                         n_buckets=n_buckets, shape=shape_changes)

    return run(feed.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_enrollments(spark: SparkSession, target: str) -> DataFrame:
    return cf.read_current(spark, target).select(*CURRENT_COLUMNS)


REVENUE_COLUMNS = ["currency", "n_settled", "gross", "refunds", "net"]


PAYMENT_SCHEMA = "provider_ref STRING, payment_id BIGINT, currency STRING, status STRING, amount DECIMAL(14,2)"


def payments_once(payments: DataFrame) -> DataFrame:
    """The payment with the smallest id per provider reference; webhook repeats share it.

    On a stream the state holds one row per reference and never expires, so a
    repeat is told apart however late it arrives."""
    row = F.struct("payment_id", "currency", "status", "amount")
    once = payments.groupBy("provider_ref").agg(F.min_by(row, "payment_id").alias("p"))
    return once.select("provider_ref", "p.*")


def revenue_by_currency(once: DataFrame) -> DataFrame:
    """Settled totals per currency of payments that are there once."""
    settled = once.filter(F.col("status").isin("succeeded", "refunded"))
    amount = F.col("amount")
    g = settled.groupBy(currency_code("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n_settled"),
        F.sum(F.when(amount > 0, amount).otherwise(F.lit(0))).cast("decimal(24,2)").alias("gross"),
        F.sum(F.when(amount < 0, amount).otherwise(F.lit(0))).cast("decimal(24,2)").alias("refunds"))
    return g.withColumn("net", (F.col("gross") + F.col("refunds")).cast("decimal(24,2)"))


def start_revenue(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Log the payments that count after each micro-batch."""
    once = payments_once(read_landing(spark, landing, "payments"))
    writer = once.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
    return run(writer, checkpoint, available_now)


def read_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Totals after the latest micro-batch."""
    log = spark.read.schema(PAYMENT_SCHEMA).parquet(out)
    return revenue_by_currency(payments_once(log)).select(*REVENUE_COLUMNS)
