"""Payment jobs: per-row money fields, summaries, rankings, the dollar
ledger and partitioned writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorflow.functions.common import currency_code, exact_avg, is_settled, utc_date, utc_month
from tutorflow.functions.fx import amount_usd, with_usd_rate
from tutorflow.operators.dedup import asc, pick_per_key
from tutorflow.operators.windows import running_totals
from tutorflow.session import ensure_context_checkpoint, run_folder
from tutorflow.sources.tables import SCHEMAS, read_table

# --- shared pieces -------------------------------------------------------

# Exact half-up average of a DECIMAL(_,2) column, as DuckDB SQL: sum in
# cents, integer division rounded half away from zero, back to cents.
def _half_up_avg_sql(amount: str, count: str = "count(*)", over: str = "") -> str:
    s = f"sum(CAST({amount} * 100 AS HUGEINT)){over}"
    n = f"{count}{over}"
    q = (f"CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) "
         f"ELSE -((-2 * {s} + {n}) // (2 * {n})) END")
    return f"CAST(CAST({q} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2))"


FX_SQL = """fx AS (
    SELECT upper(trim(currency)) AS fx_currency, rate_ts, max(usd_per_unit) AS usd_per_unit
    FROM fx_rates WHERE usd_per_unit IS NOT NULL GROUP BY 1, 2)"""

PAYMENTS_ONCE_SQL = """payments_once AS (
    SELECT * FROM payments
    WHERE payment_id IN (SELECT min(payment_id) FROM payments GROUP BY provider_ref))"""


def payments_once(payments: DataFrame) -> DataFrame:
    """Webhook repeats removed: one row per provider_ref, the smallest payment_id."""
    return pick_per_key(payments, ["provider_ref"], asc("payment_id")).select(*payments.columns)


def priced(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Payments with an upper-case currency code, the as-of rate and amount_usd."""
    p = payments.withColumn("currency", currency_code("currency"))
    return with_usd_rate(p, fx_rates).withColumn("amount_usd", amount_usd())


# --- per-row money fields ------------------------------------------------

PAYMENT_NET_AMOUNT_SQL = """
SELECT payment_id,
       upper(trim(currency)) AS currency,
       CASE WHEN amount < 0 THEN 'refund' WHEN amount > 0 THEN 'charge' ELSE 'zero' END AS direction,
       CAST(amount * 100 AS BIGINT) AS amount_cents,
       lower(status) IN ('succeeded', 'refunded') AS is_settled,
       CAST(CASE WHEN lower(status) IN ('succeeded', 'refunded') THEN amount ELSE 0 END
            AS DECIMAL(14,2)) AS settled_amount,
       CAST(timezone('UTC', paid_ts) AS DATE) AS paid_date
FROM payments
"""


def net_amount_fields(payments: DataFrame) -> DataFrame:
    amount = F.col("amount")
    settled = is_settled("status")
    return payments.select(
        "payment_id",
        currency_code("currency").alias("currency"),
        F.when(amount < 0, "refund").when(amount > 0, "charge").otherwise("zero").alias("direction"),
        (amount * F.lit(100)).cast("bigint").alias("amount_cents"),
        settled.alias("is_settled"),
        F.when(settled, amount).otherwise(F.lit(0)).cast("decimal(14,2)").alias("settled_amount"),
        utc_date("paid_ts").alias("paid_date"))


def payment_net_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed money fields, direction, cents and settlement flag per payment."""
    return net_amount_fields(read_table(spark, base_dir, "payments"))


# --- grouped summaries ---------------------------------------------------

PAYMENT_SUMMARY_BY_STATUS_SQL = f"""
SELECT upper(trim(currency)) AS currency, status,
       count(*) AS n_payments,
       CAST(sum(amount) AS DECIMAL(24,2)) AS total,
       {_half_up_avg_sql("amount")} AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM payments
GROUP BY 1, 2
HAVING count(*) >= 5
"""


def summary_by_status(payments: DataFrame, min_rows: int = 5) -> DataFrame:
    g = (payments.withColumn("currency", currency_code("currency"))
         .groupBy("currency", "status")
         .agg(F.count(F.lit(1)).alias("n_payments"),
              F.sum("amount").alias("_sum"),
              F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount")))
    return (g.filter(F.col("n_payments") >= min_rows)
            .select("currency", "status", "n_payments",
                    F.col("_sum").cast("decimal(24,2)").alias("total"),
                    exact_avg(F.col("_sum"), F.col("n_payments")).alias("avg_amount"),
                    "min_amount", "max_amount"))


def payment_summary_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and exact amounts per currency and status, groups of five or more."""
    return summary_by_status(read_table(spark, base_dir, "payments",
                                        ["currency", "status", "amount"]))


PAYMENTS_ABOVE_LEARNER_AVERAGE_SQL = f"""
WITH s AS (SELECT payment_id, learner_id, upper(trim(currency)) AS currency, amount
           FROM payments WHERE status = 'succeeded'),
g AS (SELECT learner_id, currency, sum(amount) AS total, count(*) AS n,
             {_half_up_avg_sql("amount")} AS avg_amount
      FROM s GROUP BY 1, 2)
SELECT s.payment_id, s.learner_id, s.currency, s.amount, g.avg_amount
FROM s JOIN g USING (learner_id, currency)
WHERE s.amount * g.n > g.total
"""


def above_learner_average(payments: DataFrame) -> DataFrame:
    """Succeeded payments above their learner's exact average in the same
    currency.  The averages are an aggregate joined back (not a window),
    so a learner with very many payments is combined map-side first."""
    s = (payments.filter(F.col("status") == "succeeded")
         .select("payment_id", "learner_id", currency_code("currency").alias("currency"), "amount"))
    g = s.groupBy("learner_id", "currency").agg(F.sum("amount").alias("_total"),
                                                F.count(F.lit(1)).alias("_n"))
    return (s.join(g, ["learner_id", "currency"])
            .filter(F.col("amount") * F.col("_n").cast("decimal(20,0)") > F.col("_total"))
            .select("payment_id", "learner_id", "currency", "amount",
                    exact_avg(F.col("_total"), F.col("_n")).alias("avg_amount")))


def payments_above_learner_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Succeeded payments larger than the learner's average in that currency."""
    return above_learner_average(read_table(spark, base_dir, "payments"))


# --- ordering and top-k ---------------------------------------------------

SORTED_PAYMENTS_SQL = """
SELECT row_number() OVER (ORDER BY enrollment_id ASC NULLS LAST, amount DESC,
                                   paid_ts ASC, payment_id ASC) AS row_no,
       payment_id, enrollment_id, amount, paid_ts
FROM payments
ORDER BY row_no
"""


def sorted_by_enrollment(payments: DataFrame) -> DataFrame:
    """Total order with explicit null placement and a 1-based row number.

    The sort is a range-partitioned global sort; the row number is the
    position within the sorted partition plus the sizes of the partitions
    before it, from one count per partition (a table with one row per
    partition, broadcast back)."""
    ensure_context_checkpoint(payments.sparkSession)
    ordered = payments.select("payment_id", "enrollment_id", "amount", "paid_ts").orderBy(
        F.col("enrollment_id").asc_nulls_last(), F.col("amount").desc(),
        F.col("paid_ts").asc(), F.col("payment_id").asc())
    # Ids from monotonically_increasing_id follow the sorted order: the
    # partition index in the upper bits, the row's place in it below.
    local = (ordered.withColumn("_mid", F.monotonically_increasing_id())
             .withColumn("_part", F.shiftright("_mid", 33))
             .withColumn("_pos", F.col("_mid") - F.shiftleft("_part", 33) + 1)
             .checkpoint())
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")
                                                          .rowsBetween(Window.unboundedPreceding, -1)))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .select((F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("bigint").alias("row_no"),
                    "payment_id", "enrollment_id", "amount", "paid_ts")
            .orderBy("row_no"))


def sorted_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """All payments in (enrollment nulls last, amount desc, time, id) order."""
    return sorted_by_enrollment(read_table(spark, base_dir, "payments",
                                           ["payment_id", "enrollment_id", "amount", "paid_ts"]))


TOP10_PAYMENTS_USD_SQL = f"""
WITH {FX_SQL},
{PAYMENTS_ONCE_SQL},
p AS (SELECT payment_id, learner_id, amount, paid_ts, upper(trim(currency)) AS currency
      FROM payments_once WHERE status = 'succeeded'),
r AS (SELECT p.payment_id, p.learner_id,
             CAST(p.amount AS DOUBLE) * CASE WHEN p.currency = 'USD' THEN 1.0 ELSE fx.usd_per_unit END
               AS amount_usd
      FROM p ASOF LEFT JOIN fx ON p.currency = fx.fx_currency AND p.paid_ts >= fx.rate_ts)
SELECT CAST(row_number() OVER (ORDER BY amount_usd DESC, payment_id ASC) AS INTEGER) AS position,
       payment_id, learner_id, amount_usd
FROM r WHERE amount_usd IS NOT NULL
QUALIFY position <= 20
ORDER BY position
"""


def top_payments_usd(payments: DataFrame, fx_rates: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest succeeded payments in dollars (pages of ten).

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject):
    each task keeps its own n best rows, so nothing is fully sorted."""
    p = payments_once(payments).filter(F.col("status") == "succeeded")
    r = priced(p, fx_rates).filter(F.col("amount_usd").isNotNull())
    top = (r.select("payment_id", "learner_id", "amount_usd")
           .orderBy(F.col("amount_usd").desc(), F.col("payment_id").asc()).limit(n))
    w = Window.orderBy(F.col("amount_usd").desc(), F.col("payment_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "payment_id", "learner_id", "amount_usd")


def top10_payments_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions 1-20 of succeeded payments by dollar amount."""
    return top_payments_usd(read_table(spark, base_dir, "payments"),
                            read_table(spark, base_dir, "fx_rates"))


# --- as-of rates and the dollar ledger ------------------------------------

PAYMENT_FX_ASOF_SQL = f"""
WITH {FX_SQL},
p AS (SELECT payment_id, upper(trim(currency)) AS currency, paid_ts FROM payments)
SELECT p.payment_id, p.currency, p.paid_ts,
       CASE WHEN p.currency = 'USD' THEN NULL ELSE fx.rate_ts END AS rate_ts,
       CASE WHEN p.currency = 'USD' THEN 1.0 ELSE fx.usd_per_unit END AS usd_per_unit
FROM p ASOF LEFT JOIN fx ON p.currency = fx.fx_currency AND p.paid_ts >= fx.rate_ts
"""


def payment_fx_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exchange rate in force at each payment's time."""
    p = read_table(spark, base_dir, "payments", ["payment_id", "currency", "paid_ts"])
    fx = read_table(spark, base_dir, "fx_rates")
    p = p.withColumn("currency", currency_code("currency"))
    return with_usd_rate(p, fx).select("payment_id", "currency", "paid_ts", "rate_ts", "usd_per_unit")


PAYMENTS_USD_LEDGER_SQL = f"""
WITH {FX_SQL},
{PAYMENTS_ONCE_SQL},
p AS (SELECT *, upper(trim(currency)) AS cur FROM payments_once)
SELECT p.payment_id, p.learner_id, p.enrollment_id, p.status, p.method, p.cur AS currency, p.amount,
       CASE WHEN p.cur = 'USD' THEN 1.0 ELSE fx.usd_per_unit END AS usd_per_unit,
       CAST(p.amount AS DOUBLE) * CASE WHEN p.cur = 'USD' THEN 1.0 ELSE fx.usd_per_unit END AS amount_usd,
       p.paid_ts, strftime(timezone('UTC', p.paid_ts), '%Y-%m') AS paid_month, p.refund_of
FROM p ASOF LEFT JOIN fx ON p.cur = fx.fx_currency AND p.paid_ts >= fx.rate_ts
"""

LEDGER_COLUMNS = ["payment_id", "learner_id", "enrollment_id", "status", "method", "currency",
                  "amount", "usd_per_unit", "amount_usd", "paid_ts", "paid_month", "refund_of"]
LEDGER_SCHEMA = (
    "payment_id BIGINT, learner_id BIGINT, enrollment_id BIGINT, status STRING, method STRING, "
    "currency STRING, amount DECIMAL(14,2), usd_per_unit DOUBLE, amount_usd DOUBLE, "
    "paid_ts TIMESTAMP, refund_of BIGINT, paid_month STRING")


def usd_ledger(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    p = priced(payments_once(payments), fx_rates)
    return p.withColumn("paid_month", utc_month("paid_ts")).select(*LEDGER_COLUMNS)


def write_usd_ledger(spark: SparkSession, payments: DataFrame, fx_rates: DataFrame,
                     path: str) -> DataFrame:
    """Write the ledger partitioned by paid_month (rerun replaces the
    months it writes) and return a scan of it."""
    (usd_ledger(payments, fx_rates).hint("rebalance", "paid_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("paid_month").parquet(path))
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)


def payments_usd_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Webhook repeats removed, currency normalized, dollar amounts, by month."""
    return write_usd_ledger(spark, read_table(spark, base_dir, "payments"),
                            read_table(spark, base_dir, "fx_rates"),
                            run_folder(spark, "payments_usd_ledger") + "/ledger")


# --- partitioned write ----------------------------------------------------

PARTITIONED_PAYMENTS_WRITE_SQL = """
SELECT payment_id, learner_id, enrollment_id, amount, currency, status, method, provider_ref,
       paid_ts, refund_of
FROM payments WHERE status = 'refunded'
"""

PAYMENT_COLUMNS = ["payment_id", "learner_id", "enrollment_id", "amount", "currency", "status",
                   "method", "provider_ref", "paid_ts", "refund_of"]


def write_by_status(spark: SparkSession, payments: DataFrame, path: str, status: str) -> DataFrame:
    """Write payments partitioned by status; read back one partition only.

    The read declares the schema, so the partition value stays the
    stored text, and the status filter prunes to that one folder."""
    payments.hint("rebalance", "status").write.mode("overwrite").partitionBy("status").parquet(path)
    return (spark.read.schema(SCHEMAS["payments"]).parquet(path)
            .filter(F.col("status") == F.lit(status)).select(*PAYMENT_COLUMNS))


def partitioned_payments_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments written by status; the refunded partition read back."""
    return write_by_status(spark, read_table(spark, base_dir, "payments"),
                           run_folder(spark, "partitioned_payments_write") + "/payments",
                           "refunded")


# --- set operations over payers -------------------------------------------

LEARNERS_PAID_BOTH_YEARS_SQL = """
SELECT learner_id FROM payments
WHERE status = 'succeeded' AND year(timezone('UTC', paid_ts)) = 2025
INTERSECT
SELECT learner_id FROM payments
WHERE status = 'succeeded' AND year(timezone('UTC', paid_ts)) = 2026
"""

LEARNERS_PAID_2025_NOT_2026_SQL = """
SELECT learner_id FROM payments
WHERE status = 'succeeded' AND year(timezone('UTC', paid_ts)) = 2025
EXCEPT
SELECT learner_id FROM payments
WHERE status = 'succeeded' AND year(timezone('UTC', paid_ts)) = 2026
"""


def payers_in_year(payments: DataFrame, year: int) -> DataFrame:
    """Learners with a succeeded payment in a UTC year; the year's bounds reach the reader."""
    start, end = (F.lit(dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc)) for y in (year, year + 1))
    return (payments.filter((F.col("status") == "succeeded") & (F.col("paid_ts") >= start) & (F.col("paid_ts") < end))
            .select("learner_id"))


def learners_paid_both_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners with a succeeded payment in 2025 and another in 2026 (INTERSECT)."""
    p = read_table(spark, base_dir, "payments", ["learner_id", "status", "paid_ts"])
    return payers_in_year(p, 2025).intersect(payers_in_year(p, 2026))


def learners_paid_2025_not_2026(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners with a succeeded payment in 2025 and none in 2026 (EXCEPT)."""
    p = read_table(spark, base_dir, "payments", ["learner_id", "status", "paid_ts"])
    return payers_in_year(p, 2025).subtract(payers_in_year(p, 2026))


# --- running totals -------------------------------------------------------

RUNNING_PAID_PER_LEARNER_SQL = f"""
WITH {PAYMENTS_ONCE_SQL},
p AS (SELECT payment_id, learner_id, upper(trim(currency)) AS currency, paid_ts, amount
      FROM payments_once WHERE status IN ('succeeded', 'refunded'))
SELECT payment_id, learner_id, currency, paid_ts,
       CAST(sum(amount) OVER w AS DECIMAL(24,2)) AS running_total,
       count(*) OVER w AS n_so_far,
       {_half_up_avg_sql("amount", "count(*)", " OVER w3")} AS prev3_avg
FROM p
WINDOW w AS (PARTITION BY learner_id, currency ORDER BY paid_ts, payment_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w3 AS (PARTITION BY learner_id, currency ORDER BY paid_ts, payment_id
              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def running_paid(payments: DataFrame) -> DataFrame:
    """Running settled totals per learner and currency.

    Uses the bucketed running-total operator (weekly buckets), so one
    learner with a large share of payments does not sort in one task."""
    p = (payments_once(payments).filter(F.col("status").isin("succeeded", "refunded"))
         .select("payment_id", "learner_id", currency_code("currency").alias("currency"),
                 "paid_ts", "amount"))
    r = running_totals(p, ["learner_id", "currency"], "paid_ts", "payment_id", "amount")
    last3 = F.concat(F.col("prev_values"), F.array(F.col("amount")))
    last3_sum = F.aggregate(last3, F.lit(0).cast("decimal(24,2)"), lambda acc, x: (acc + x).cast("decimal(24,2)"))
    return r.select("payment_id", "learner_id", "currency", "paid_ts",
                    F.col("run_sum").cast("decimal(24,2)").alias("running_total"),
                    F.col("run_count").cast("bigint").alias("n_so_far"),
                    exact_avg(last3_sum, F.size(last3)).alias("prev3_avg"))


def running_paid_per_learner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running settled total and trailing three-payment average per learner and currency."""
    return running_paid(read_table(spark, base_dir, "payments"))


# --- parameterized SQL ------------------------------------------------------

COURSE_REVENUE_SQL = """
WITH enrollment_cohort AS (
    SELECT enrollment_id, min(cohort_id) AS cohort_id
    FROM enrollment_log WHERE op <> 'delete' AND cohort_id IS NOT NULL
    GROUP BY enrollment_id)
SELECT c.course_id, upper(trim(p.currency)) AS currency,
       count(*) AS n_payments, CAST(sum(p.amount) AS DECIMAL(24,2)) AS amount
FROM payments p
JOIN enrollment_cohort e ON p.enrollment_id = e.enrollment_id
JOIN cohorts h ON e.cohort_id = h.cohort_id
JOIN courses c ON h.course_id = c.course_id
WHERE p.status = 'succeeded' AND p.paid_ts >= :from_ts AND p.paid_ts < :to_ts
  AND c.track = :track
GROUP BY c.course_id, upper(trim(p.currency))
"""

SQL_PARAMETERIZED_COURSE_REVENUE_SQL = (
    COURSE_REVENUE_SQL.replace(":from_ts", "TIMESTAMPTZ '2025-01-01 00:00:00+00'")
    .replace(":to_ts", "TIMESTAMPTZ '2026-01-01 00:00:00+00'").replace(":track", "'sql'"))


def course_revenue_sql(spark: SparkSession, tables: dict[str, DataFrame], track: str = "sql",
                       from_ts: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                       to_ts: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Run the course revenue statement with bound parameters over named views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(COURSE_REVENUE_SQL, args={"track": track, "from_ts": from_ts, "to_ts": to_ts})


def sql_parameterized_course_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Succeeded payment amount per course and currency for one track and period."""
    tables = {n: read_table(spark, base_dir, n)
              for n in ("payments", "enrollment_log", "cohorts", "courses")}
    return course_revenue_sql(spark, tables)
