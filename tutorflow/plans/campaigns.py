"""What the campaigns that bring learners to the platform earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.operators.joins import latest_before
from tutorflow.plans.payments import FX_SQL, PAYMENTS_ONCE_SQL, payments_once, priced
from tutorflow.sources.tables import read_table

# The first utm_source parameter of a URL's query, as written.
SOURCE_PATTERN = r"^[^?#]*\?(?:[^#]*?&)??utm_source=([^&#]*)"

CAMPAIGN_REVENUE_ATTRIBUTION_SQL = f"""
WITH {FX_SQL},
{PAYMENTS_ONCE_SQL},
v AS (SELECT learner_id, event_ts, event_id, regexp_extract(page_url, '{SOURCE_PATTERN}', 1) AS utm_source
      FROM app_events WHERE learner_id IS NOT NULL),
visits AS (SELECT learner_id, event_ts, utm_source FROM v WHERE utm_source <> ''
           QUALIFY row_number() OVER (PARTITION BY learner_id, event_ts ORDER BY event_id DESC, utm_source) = 1),
charges AS (
    SELECT p.learner_id, p.paid_ts, p.payment_id, CAST(p.amount AS DOUBLE)
           * CASE WHEN upper(trim(p.currency)) = 'USD' THEN 1.0 ELSE fx.usd_per_unit END AS amount_usd
    FROM (SELECT *, upper(trim(currency)) AS cur FROM payments_once WHERE status = 'succeeded') p
    ASOF LEFT JOIN fx ON p.cur = fx.fx_currency AND p.paid_ts >= fx.rate_ts)
SELECT v.utm_source, count(*) AS n_charges, count(DISTINCT c.learner_id) AS n_learners,
       coalesce(sum(c.amount_usd), 0) AS gross_usd, count(*) FILTER (c.amount_usd IS NULL) AS n_unpriced
FROM charges c ASOF LEFT JOIN visits v ON c.learner_id = v.learner_id AND c.paid_ts >= v.event_ts
GROUP BY 1
"""


def campaign_visits(events: DataFrame) -> DataFrame:
    """learner_id, event_ts and utm_source of visits that a campaign brought, one per learner and instant."""
    found = events.filter(F.col("learner_id").isNotNull()).withColumn(
        "utm_source", F.regexp_extract("page_url", SOURCE_PATTERN, 1))
    return (found.filter(F.col("utm_source") != "").groupBy("learner_id", "event_ts")
            .agg(F.min_by("utm_source", F.struct(-F.col("event_id"), F.col("utm_source"))).alias("utm_source")))


def revenue_by_campaign(events: DataFrame, payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Charges credited to the source of the learner's last campaign visit before them, however old."""
    charges = priced(payments_once(payments).filter(F.col("status") == "succeeded"), fx_rates).select(
        "learner_id", "paid_ts", "amount_usd")
    credited = latest_before(charges, campaign_visits(events), "learner_id", "paid_ts", "event_ts", "utm_source")
    return credited.groupBy("utm_source").agg(
        F.count("*").alias("n_charges"), F.count_distinct("learner_id").alias("n_learners"),
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("gross_usd"), F.count_if(F.col("amount_usd").isNull()).alias("n_unpriced"))


def campaign_revenue_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charges, learners and dollars per campaign source; null for learners whom no campaign brought."""
    return revenue_by_campaign(read_table(spark, base_dir, "app_events", ["event_id", "event_ts", "learner_id", "page_url"]),
                               read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "fx_rates"))
