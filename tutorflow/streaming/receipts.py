"""Payment receipts: a stream joined with tables that change while it runs.

Each micro-batch reads the learner and rate tables anew, so an email or a
rate stored after one batch is used by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorflow.functions.common import currency_code, empty_to_null, strip_space
from tutorflow.functions.fx import amount_usd, with_usd_rate
from tutorflow.sources.tables import SCHEMAS
from tutorflow.streaming.common import changelog_writer, read_landing, run

RECEIPT_SCHEMA = ("payment_id BIGINT, provider_ref STRING, learner_id BIGINT, email STRING, status STRING, "
                  "amount DECIMAL(14,2), currency STRING, amount_usd DOUBLE, paid_ts TIMESTAMP")
RECEIPT_COLUMNS = [c.split()[0] for c in RECEIPT_SCHEMA.replace("(14,2)", "").split(", ")]


def first_settled(payments: DataFrame) -> DataFrame:
    """The first settled payment of each provider reference, and whether it came with this batch.

    The state keeps one row per reference and never expires.  All rows of a
    micro-batch carry the same arrival time, which also holds when the batch
    is run again after a failure; a payment from a later batch never takes
    the place of one that has its receipt."""
    row = F.struct("payment_id", "learner_id", "status", "amount", "currency", "paid_ts")
    settled = (payments.filter(F.col("status").isin("succeeded", "refunded"))
               .withColumn("arrived", F.current_timestamp()))
    return (settled.groupBy("provider_ref")
            .agg(F.min_by(row, F.struct("arrived", "paid_ts", "payment_id")).alias("first"),
                 (F.min("arrived") == F.max("arrived")).alias("is_new"))
            .select("provider_ref", "first.*", "is_new"))


def receipts(payments: DataFrame, learners: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Payments with the learner's email and the dollar value at the rate in force when they were paid."""
    payers = learners.join(payments.select("learner_id").distinct(), "learner_id", "left_semi")
    emails = payers.select("learner_id", empty_to_null(strip_space("email")).alias("email"))
    priced = with_usd_rate(payments.withColumn("currency", currency_code("currency")), fx_rates)
    return (priced.withColumn("amount_usd", amount_usd()).join(emails, "learner_id", "left").select(*RECEIPT_COLUMNS))


def start_receipts(spark: SparkSession, landing: str, learners: str, fx_rates: str, out: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Issue a receipt for each settled payment that lands; ``learners`` and ``fx_rates`` are paths of tables.

    A micro-batch takes all files that have landed and replaces its own
    folder when it is run again, so no receipt is lost or issued twice."""
    write = changelog_writer(out)

    def issue(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("is_new").drop("is_new").persist()
        tables = [spark.read.schema(SCHEMAS[name]).parquet(path) for name, path in (("learners", learners), ("fx_rates", fx_rates))]
        write(receipts(new, *tables), batch_id)
        new.unpersist()

    once = first_settled(read_landing(spark, landing, "payments", files_per_batch=None))
    return run(once.writeStream.outputMode("update").foreachBatch(issue), checkpoint, available_now)


def read_receipts(spark: SparkSession, out: str) -> DataFrame:
    """All receipts issued so far."""
    return spark.read.schema(RECEIPT_SCHEMA).parquet(out).select(*RECEIPT_COLUMNS)
