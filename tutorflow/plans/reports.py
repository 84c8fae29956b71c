"""Business reports combining several tables: the daily KPI report,
course funnels, refund rates and dollar revenue by course and learner."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tutorflow.functions.common import utc_date, utc_month
from tutorflow.plans.attendance import REGISTER_SQL, is_present, register_lines
from tutorflow.plans.enrollments import CURRENT_ENROLLMENTS_SQL, current_enrollments
from tutorflow.plans.payments import FX_SQL, PAYMENTS_ONCE_SQL, payments_once, priced
from tutorflow.session import ensure_context_checkpoint, run_folder
from tutorflow.sources.tables import read_table

# Payments once per provider_ref with their as-of dollar amount (DuckDB SQL).
PRICED_SQL = f"""{FX_SQL},
{PAYMENTS_ONCE_SQL},
priced AS (
    SELECT p.*, upper(trim(p.currency)) AS cur,
           CAST(p.amount AS DOUBLE) * CASE WHEN upper(trim(p.currency)) = 'USD' THEN 1.0
                                           ELSE fx.usd_per_unit END AS amount_usd
    FROM payments_once p ASOF LEFT JOIN fx
      ON upper(trim(p.currency)) = fx.fx_currency AND p.paid_ts >= fx.rate_ts)"""

ENROLLMENT_COURSE_SQL = """enrollment_course AS (
    SELECT e.enrollment_id, h.course_id
    FROM (SELECT enrollment_id, min(cohort_id) AS cohort_id FROM enrollment_log
          WHERE cohort_id IS NOT NULL GROUP BY enrollment_id) e
    JOIN cohorts h ON e.cohort_id = h.cohort_id)"""


def enrollment_course(log: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Course of each enrollment via any feed row naming its cohort."""
    e = (log.filter(F.col("cohort_id").isNotNull()).groupBy("enrollment_id")
         .agg(F.min("cohort_id").alias("cohort_id")))
    return e.join(cohorts.select("cohort_id", "course_id"), "cohort_id").select("enrollment_id", "course_id")


def settled_priced(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    once = payments_once(payments)
    return priced(once.filter(F.col("status").isin("succeeded", "refunded")), fx_rates)


# --- refunds and dollar revenue --------------------------------------------------------

REFUND_RATE_PER_COURSE_SQL = f"""
WITH {PAYMENTS_ONCE_SQL},
{ENROLLMENT_COURSE_SQL},
c AS (SELECT ec.course_id,
             count(*) FILTER (WHERE p.status = 'succeeded' AND p.amount > 0) AS n_charges,
             count(*) FILTER (WHERE p.status = 'refunded') AS n_refunds
      FROM payments_once p JOIN enrollment_course ec ON p.enrollment_id = ec.enrollment_id
      GROUP BY ec.course_id)
SELECT course_id, n_charges, n_refunds, n_refunds / n_charges AS refund_rate
FROM c WHERE n_charges > 0
"""


def refund_rates(payments: DataFrame, log: DataFrame, cohorts: DataFrame) -> DataFrame:
    p = payments_once(payments).join(enrollment_course(log, cohorts), "enrollment_id")
    charge = (F.col("status") == "succeeded") & (F.col("amount") > 0)
    g = p.groupBy("course_id").agg(F.count(F.when(charge, 1)).alias("n_charges"),
                                   F.count(F.when(F.col("status") == "refunded", 1)).alias("n_refunds"))
    return (g.filter(F.col("n_charges") > 0)
            .withColumn("refund_rate", F.col("n_refunds") / F.col("n_charges")))


def refund_rate_per_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds relative to paid charges per course."""
    return refund_rates(read_table(spark, base_dir, "payments"),
                        read_table(spark, base_dir, "enrollment_log", ["enrollment_id", "cohort_id"]),
                        read_table(spark, base_dir, "cohorts", ["cohort_id", "course_id"]))


REVENUE_BY_COURSE_MONTH_USD_SQL = f"""
WITH {PRICED_SQL},
{ENROLLMENT_COURSE_SQL}
SELECT ec.course_id, strftime(timezone('UTC', p.paid_ts), '%Y-%m') AS month,
       sum(p.amount_usd) AS net_usd, count(*) FILTER (WHERE p.amount_usd IS NULL) AS n_unpriced
FROM priced p JOIN enrollment_course ec ON p.enrollment_id = ec.enrollment_id
WHERE p.status IN ('succeeded', 'refunded')
GROUP BY 1, 2
"""


def revenue_by_course_month(payments: DataFrame, fx_rates: DataFrame, log: DataFrame,
                            cohorts: DataFrame) -> DataFrame:
    p = settled_priced(payments, fx_rates).join(enrollment_course(log, cohorts), "enrollment_id")
    return (p.groupBy("course_id", utc_month("paid_ts").alias("month"))
            .agg(F.sum("amount_usd").alias("net_usd"),
                 F.count(F.when(F.col("amount_usd").isNull(), 1)).alias("n_unpriced")))


def revenue_by_course_month_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net settled dollar revenue per course and payment month."""
    return revenue_by_course_month(
        read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "fx_rates"),
        read_table(spark, base_dir, "enrollment_log", ["enrollment_id", "cohort_id"]),
        read_table(spark, base_dir, "cohorts", ["cohort_id", "course_id"]))


LEARNER_LIFETIME_VALUE_USD_SQL = f"""
WITH {PRICED_SQL}
SELECT learner_id, sum(amount_usd) AS net_usd, count(DISTINCT enrollment_id) AS n_enrollments,
       min(paid_ts) FILTER (WHERE amount > 0) AS first_paid_ts,
       count(*) FILTER (WHERE amount_usd IS NULL) AS n_unpriced
FROM priced WHERE status IN ('succeeded', 'refunded')
GROUP BY learner_id
"""


def lifetime_value(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    p = settled_priced(payments, fx_rates)
    return p.groupBy("learner_id").agg(
        F.sum("amount_usd").alias("net_usd"),
        F.count_distinct("enrollment_id").alias("n_enrollments"),
        F.min(F.when(F.col("amount") > 0, F.col("paid_ts"))).alias("first_paid_ts"),
        F.count(F.when(F.col("amount_usd").isNull(), 1)).alias("n_unpriced"))


def learner_lifetime_value_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net dollar value paid by each learner over the whole span."""
    return lifetime_value(read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "fx_rates"))


# --- course funnel -------------------------------------------------------------------------

COURSE_FUNNEL_SQL = f"""
WITH {CURRENT_ENROLLMENTS_SQL},
{REGISTER_SQL},
enr AS (SELECT DISTINCT h.course_id, e.learner_id FROM current_enrollments e
        JOIN cohorts h ON e.cohort_id = h.cohort_id),
att AS (SELECT DISTINCT h.course_id, r.learner_id FROM register r JOIN cohorts h ON r.cohort_id = h.cohort_id
        WHERE r.status IN ('present', 'late')),
sub AS (SELECT DISTINCT h.course_id, s.learner_id FROM submissions s JOIN cohorts h ON s.cohort_id = h.cohort_id),
acc AS (SELECT DISTINCT h.course_id, s.learner_id FROM submissions s JOIN cohorts h ON s.cohort_id = h.cohort_id
        WHERE s.verdict = 'accepted'),
fin AS (SELECT DISTINCT h.course_id, e.learner_id FROM current_enrollments e
        JOIN cohorts h ON e.cohort_id = h.cohort_id WHERE e.status = 'finished')
SELECT enr.course_id, count(*) AS enrolled,
       count(att.learner_id) AS attended, count(sub.learner_id) AS submitted,
       count(acc.learner_id) AS accepted, count(fin.learner_id) AS finished
FROM enr
LEFT JOIN att USING (course_id, learner_id)
LEFT JOIN sub USING (course_id, learner_id)
LEFT JOIN acc USING (course_id, learner_id)
LEFT JOIN fin USING (course_id, learner_id)
GROUP BY enr.course_id
"""


def funnel(log: DataFrame, cohorts: DataFrame, attendance: DataFrame, submissions: DataFrame) -> DataFrame:
    """Enrolled learners per course and how many of them reached each step.

    Each step is a distinct (course, learner) set; the steps are joined
    to the enrolled set on both keys and counted in one aggregation."""
    course_of = cohorts.select("cohort_id", "course_id")
    cur = current_enrollments(log).join(course_of, "cohort_id")
    key = ["course_id", "learner_id"]

    def step(df: DataFrame, name: str) -> DataFrame:
        return df.join(course_of, "cohort_id").select(*key).distinct().withColumn(name, F.lit(1))

    enrolled = cur.select(*key).distinct()
    steps = [
        step(register_lines(attendance).filter(is_present()), "attended"),
        step(submissions, "submitted"),
        step(submissions.filter(F.col("verdict") == "accepted"), "accepted"),
        cur.filter(F.col("status") == "finished").select(*key).distinct().withColumn("finished", F.lit(1)),
    ]
    out = enrolled
    for s in steps:
        out = out.join(s, key, "left")
    names = ["attended", "submitted", "accepted", "finished"]
    return out.groupBy("course_id").agg(F.count(F.lit(1)).alias("enrolled"),
                                        *[F.count(n).alias(n) for n in names])


def course_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course: enrolled learners and how many attended, submitted, got accepted and finished."""
    return funnel(read_table(spark, base_dir, "enrollment_log"),
                  read_table(spark, base_dir, "cohorts", ["cohort_id", "course_id"]),
                  read_table(spark, base_dir, "attendance"),
                  read_table(spark, base_dir, "submissions", ["cohort_id", "learner_id", "verdict"]))


# --- daily KPI report -----------------------------------------------------------------------

REPORT_START = dt.date(2025, 1, 1)
REPORT_END = dt.date(2026, 6, 30)

DAILY_KPI_REPORT_SQL = f"""
WITH {PRICED_SQL},
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2026-06-30',
                                                            INTERVAL 1 DAY) t(d)),
act AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(DISTINCT learner_id) AS n
        FROM app_events WHERE learner_id IS NOT NULL GROUP BY 1),
sig AS (SELECT CAST(timezone('UTC', created_ts) AS DATE) AS day, count(*) AS n FROM learners GROUP BY 1),
enr AS (SELECT CAST(timezone('UTC', first_ts) AS DATE) AS day, count(*) AS n
        FROM (SELECT enrollment_id, min(changed_ts) AS first_ts FROM enrollment_log GROUP BY 1) GROUP BY 1),
sub AS (SELECT CAST(timezone('UTC', submitted_ts) AS DATE) AS day, count(*) AS n,
               count(*) FILTER (WHERE verdict = 'accepted') AS acc FROM submissions GROUP BY 1),
rev AS (SELECT CAST(timezone('UTC', paid_ts) AS DATE) AS day, sum(amount_usd) AS usd FROM priced
        WHERE status IN ('succeeded', 'refunded') AND amount_usd IS NOT NULL GROUP BY 1)
SELECT days.day, coalesce(act.n, 0) AS active_learners, coalesce(sig.n, 0) AS new_learners,
       coalesce(enr.n, 0) AS new_enrollments, coalesce(sub.n, 0) AS submissions,
       coalesce(sub.acc, 0) AS accepted, coalesce(rev.usd, 0.0) AS net_usd
FROM days LEFT JOIN act USING (day) LEFT JOIN sig USING (day) LEFT JOIN enr USING (day)
LEFT JOIN sub USING (day) LEFT JOIN rev USING (day)
"""

KPI_COLUMNS = ["day", "active_learners", "new_learners", "new_enrollments", "submissions", "accepted",
               "net_usd"]
KPI_SCHEMA = ("day DATE, active_learners BIGINT, new_learners BIGINT, new_enrollments BIGINT, "
              "submissions BIGINT, accepted BIGINT, net_usd DOUBLE, month STRING")


def daily_kpis(tables: dict[str, DataFrame], start: dt.date = REPORT_START,
               end: dt.date = REPORT_END) -> DataFrame:
    """One row per UTC day in [start, end]; zeros where nothing happened.

    Every measure is a per-day aggregate (a few hundred rows), joined to a
    calendar built by ``sequence`` over the requested range."""
    def in_range(day_col):
        return day_col.between(F.lit(start), F.lit(end))

    days = tables["learners"].sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    ev = tables["app_events"].filter(F.col("learner_id").isNotNull())
    act = (ev.withColumn("day", utc_date("event_ts")).filter(in_range(F.col("day")))
           .groupBy("day").agg(F.count_distinct("learner_id").alias("active_learners")))
    sig = (tables["learners"].withColumn("day", utc_date("created_ts")).filter(in_range(F.col("day")))
           .groupBy("day").agg(F.count(F.lit(1)).alias("new_learners")))
    first = tables["enrollment_log"].groupBy("enrollment_id").agg(F.min("changed_ts").alias("first_ts"))
    enr = (first.withColumn("day", utc_date("first_ts")).filter(in_range(F.col("day")))
           .groupBy("day").agg(F.count(F.lit(1)).alias("new_enrollments")))
    sub = (tables["submissions"].withColumn("day", utc_date("submitted_ts")).filter(in_range(F.col("day")))
           .groupBy("day").agg(F.count(F.lit(1)).alias("submissions"),
                               F.count(F.when(F.col("verdict") == "accepted", 1)).alias("accepted")))
    pay = settled_priced(tables["payments"], tables["fx_rates"]).filter(F.col("amount_usd").isNotNull())
    rev = (pay.withColumn("day", utc_date("paid_ts")).filter(in_range(F.col("day")))
           .groupBy("day").agg(F.sum("amount_usd").alias("net_usd")))
    out = days
    for part in (act, sig, enr, sub, rev):
        out = out.join(part, "day", "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in KPI_COLUMNS[1:-1]}
    return out.select("day", *[zeros[c].alias(c) for c in KPI_COLUMNS[1:-1]],
                      F.coalesce("net_usd", F.lit(0.0)).alias("net_usd"))


def write_daily_kpis(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write the report partitioned by month.  A rerun for a day range
    replaces exactly those days: the months it touches are rebuilt from
    their other days plus the new rows (cut from the plan's lineage by a
    checkpoint before the overwrite), and only those months are
    rewritten."""
    ensure_context_checkpoint(spark)
    rows = report.withColumn("month", F.date_format("day", "yyyy-MM"))
    existing = _read_report(spark, path)
    if existing is not None:
        lo, hi = report.agg(F.min("day"), F.max("day")).first()
        months = rows.select("month").distinct()
        kept = (existing.join(months, "month", "left_semi")
                .filter(~F.col("day").between(F.lit(lo), F.lit(hi))))
        rows = kept.unionByName(rows).checkpoint()
    (rows.hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    return spark.read.schema(KPI_SCHEMA).parquet(path).select(*KPI_COLUMNS)


def _read_report(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(KPI_SCHEMA).parquet(path).select(*KPI_COLUMNS, "month")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


KPI_TABLES = {
    "app_events": ["learner_id", "event_ts"],
    "learners": ["created_ts"],
    "enrollment_log": ["enrollment_id", "changed_ts"],
    "submissions": ["submitted_ts", "verdict"],
    "payments": None,
    "fx_rates": None,
}


def daily_kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily platform report for 2025-01-01 .. 2026-06-30, written by month."""
    tables = {n: read_table(spark, base_dir, n, cols) for n, cols in KPI_TABLES.items()}
    return write_daily_kpis(spark, daily_kpis(tables), run_folder(spark, "daily_kpi_report") + "/report")


# --- promo codes ------------------------------------------------------------------------

PROMO_CODE_PERFORMANCE_SQL = f"""
WITH {CURRENT_ENROLLMENTS_SQL},
{PRICED_SQL},
e AS (SELECT enrollment_id, upper(trim(promo_code)) AS promo_code, status FROM current_enrollments
      WHERE promo_code IS NOT NULL),
paid AS (SELECT enrollment_id, sum(amount_usd) AS usd FROM priced
         WHERE status = 'succeeded' AND amount_usd IS NOT NULL GROUP BY 1)
SELECT e.promo_code, count(*) AS n_enrollments,
       count(*) FILTER (WHERE e.status = 'finished') AS n_finished,
       count(*) FILTER (WHERE e.status = 'dropped') AS n_dropped,
       coalesce(sum(paid.usd), 0.0) AS paid_usd
FROM e LEFT JOIN paid USING (enrollment_id)
GROUP BY e.promo_code
"""


def promo_performance(log: DataFrame, payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per promo code: live enrollments, finished and dropped ones, and the
    succeeded dollar payments made for them."""
    e = current_enrollments(log).filter(F.col("promo_code").isNotNull()).select(
        "enrollment_id", "promo_code", "status")
    pay = priced(payments_once(payments).filter(F.col("status") == "succeeded"), fx_rates)
    paid = (pay.filter(F.col("amount_usd").isNotNull() & F.col("enrollment_id").isNotNull())
            .groupBy("enrollment_id").agg(F.sum("amount_usd").alias("usd")))
    return (e.join(paid, "enrollment_id", "left").groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("n_enrollments"),
        F.count(F.when(F.col("status") == "finished", 1)).alias("n_finished"),
        F.count(F.when(F.col("status") == "dropped", 1)).alias("n_dropped"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("paid_usd")))


def promo_code_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments, outcomes and dollar payments per promo code."""
    return promo_performance(read_table(spark, base_dir, "enrollment_log"),
                             read_table(spark, base_dir, "payments"),
                             read_table(spark, base_dir, "fx_rates"))
