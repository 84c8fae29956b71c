"""US-dollar conversion of payments at the rate in force when they were paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorflow.functions.common import currency_code
from tutorflow.operators.joins import asof_lookup, validity_intervals


def rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """Rate intervals per currency: one rate per (currency, rate_ts) —
    the largest non-null one — in force until the next publication."""
    published = (fx_rates.filter(F.col("usd_per_unit").isNotNull())
                 .select(currency_code("currency").alias("fx_currency"), "rate_ts", "usd_per_unit")
                 .groupBy("fx_currency", "rate_ts").agg(F.max("usd_per_unit").alias("usd_per_unit")))
    return validity_intervals(published, "fx_currency", "rate_ts", ["usd_per_unit"])


def with_usd_rate(payments: DataFrame, fx_rates: DataFrame, currency: str = "currency",
                  ts: str = "paid_ts") -> DataFrame:
    """Add rate_ts and usd_per_unit; ``currency`` must already be an
    upper-case code.  USD converts at 1 with no rate time.

    The rate calendar has a fixed size (currencies times publication
    days), so it is broadcast; the payments side is never shuffled.
    """
    looked = asof_lookup(payments, rate_calendar(fx_rates), currency, ts, "fx_currency",
                         ["usd_per_unit"], bin_seconds=86_400, broadcast_right=True)
    is_usd = F.col(currency) == F.lit("USD")
    return (looked
            .withColumn("rate_ts", F.when(is_usd, F.lit(None).cast("timestamp")).otherwise(F.col("valid_from")))
            .withColumn("usd_per_unit", F.when(is_usd, F.lit(1.0)).otherwise(F.col("usd_per_unit")))
            .drop("valid_from"))


def amount_usd(amount: str = "amount", rate: str = "usd_per_unit"):
    return F.col(amount).cast("double") * F.col(rate)
