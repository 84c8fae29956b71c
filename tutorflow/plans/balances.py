"""What enrollments cost against what was paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.functions.common import currency_code
from tutorflow.plans.enrollments import CURRENT_ENROLLMENTS_SQL, current_enrollments
from tutorflow.plans.payments import PAYMENTS_ONCE_SQL, payments_once
from tutorflow.sources.tables import read_table

ENROLLMENT_BALANCES_SQL = f"""
WITH {CURRENT_ENROLLMENTS_SQL},
{PAYMENTS_ONCE_SQL},
e AS (SELECT enrollment_id, upper(trim(currency)) AS currency, status, price FROM current_enrollments),
p AS (SELECT enrollment_id, upper(trim(currency)) AS currency, count(*) AS n_payments, sum(amount) AS paid
      FROM payments_once WHERE status IN ('succeeded', 'refunded') AND enrollment_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(e.enrollment_id, p.enrollment_id) AS enrollment_id, coalesce(e.currency, p.currency) AS currency,
       e.enrollment_id IS NOT NULL AS registered, e.status,
       CASE WHEN e.enrollment_id IS NULL THEN 0 ELSE e.price END::DECIMAL(14,2) AS due,
       coalesce(p.n_payments, 0) AS n_payments, coalesce(p.paid, 0)::DECIMAL(24,2) AS paid,
       (CASE WHEN e.enrollment_id IS NULL THEN 0 ELSE e.price END - coalesce(p.paid, 0))::DECIMAL(24,2) AS balance
FROM e FULL JOIN p ON e.enrollment_id = p.enrollment_id AND e.currency = p.currency
"""


def balances(log: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per enrollment and currency that a current enrollment or a settled payment names.

    An enrollment without a currency matches no payment; one without a
    price has no balance.  Sums are exact decimals."""
    costs = current_enrollments(log).select("enrollment_id", "currency", "status", "price", F.lit(True).alias("registered"))
    settled = payments_once(payments).filter(F.col("status").isin("succeeded", "refunded") & F.col("enrollment_id").isNotNull())
    sums = (settled.groupBy("enrollment_id", currency_code("currency").alias("currency"))
            .agg(F.count("*").alias("n_payments"), F.sum("amount").cast("decimal(24,2)").alias("paid")))
    nothing = F.lit(0).cast("decimal(24,2)")
    registered = F.coalesce("registered", F.lit(False))
    return (costs.join(sums, ["enrollment_id", "currency"], "full")
            .withColumns({"registered": registered, "n_payments": F.coalesce("n_payments", F.lit(0)), "paid": F.coalesce("paid", nothing),
                          "due": F.when(registered, F.col("price")).otherwise(F.lit(0)).cast("decimal(14,2)")})
            .select("enrollment_id", "currency", "registered", "status", "due", "n_payments", "paid",
                    (F.col("due") - F.col("paid")).cast("decimal(24,2)").alias("balance")))


def enrollment_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debts, overpayments and payments without an enrollment."""
    return balances(read_table(spark, base_dir, "enrollment_log"), read_table(spark, base_dir, "payments"))
