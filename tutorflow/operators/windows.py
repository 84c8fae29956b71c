"""Neighbour rows in time order that stay balanced under a hot key.

A plain ``lag``/``lead`` window partitioned by, say, learner sends all of
one learner's rows to one task; a demo account holding a large share of
the click stream would then dominate the job.  ``neighbours`` runs the
window per (key, time bucket) instead and repairs the first and last
row of each bucket from a small per-bucket summary: one row per key and
bucket, ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorflow.operators.joins import time_bin


def neighbours(df: DataFrame, key: str, ts: str, tiebreak: str, carry: Sequence[str],
               bucket_seconds: int = 3_600) -> DataFrame:
    """Add prev_<c>/next_<c> for every ``c`` in ``carry`` (plus ``ts``),
    following the order (ts, tiebreak) within each ``key``.

    ``(key, ts, tiebreak)`` must identify a row.  Rows whose key is null
    are returned with null neighbours.
    """
    carried = list(dict.fromkeys([ts, tiebreak, *carry]))
    b = df.withColumn("_b", time_bin(ts, bucket_seconds))
    w = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    for c in carried:
        b = b.withColumn(f"_lag_{c}", F.lag(c).over(w)).withColumn(f"_lead_{c}", F.lead(c).over(w))
    row_key = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))
    summary = df.withColumn("_b", time_bin(ts, bucket_seconds)).groupBy(key, "_b").agg(
        F.min_by(F.struct(*carried), row_key).alias("_first"),
        F.max_by(F.struct(*carried), row_key).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    edges = summary.select(key, "_b",
                           F.lag("_last").over(wb).alias("_prev_bucket_last"),
                           F.lead("_first").over(wb).alias("_next_bucket_first"))
    joined = b.join(edges, [key, "_b"], "left")
    out = joined
    for c in carried:
        out = (out.withColumn(f"prev_{c}", F.when(F.col(f"_lag_{c}").isNotNull() | F.col(f"_lag_{tiebreak}").isNotNull(),
                                                  F.col(f"_lag_{c}"))
                              .otherwise(F.col(f"_prev_bucket_last.{c}")))
               .withColumn(f"next_{c}", F.when(F.col(f"_lead_{c}").isNotNull() | F.col(f"_lead_{tiebreak}").isNotNull(),
                                               F.col(f"_lead_{c}"))
                           .otherwise(F.col(f"_next_bucket_first.{c}"))))
    drop = ["_b", "_prev_bucket_last", "_next_bucket_first"] + \
        [f"_{d}_{c}" for c in carried for d in ("lag", "lead")]
    return out.drop(*drop)


def _last_two(arr):
    return F.when(F.size(arr) > 2, F.slice(arr, -2, 2)).otherwise(arr)


def running_totals(df: DataFrame, key: Sequence[str], ts: str, tiebreak: str, value: str,
                   bucket_seconds: int = 7 * 86_400) -> DataFrame:
    """Add, in (ts, tiebreak) order within ``key``: ``run_sum`` and
    ``run_count`` (this row included) and ``prev_values``, the ``value``
    of up to two preceding rows (oldest first).

    The window runs per (key, time bucket).  The last row of each bucket
    carries the bucket's sum, count and last two values; ordered per key,
    those summaries (one row per key and bucket) supply what came before
    each bucket.  A key holding a large share of rows is so spread over
    its buckets instead of being sorted in one task.  Sums stay exact for
    DECIMAL values.
    """
    key = list(key)
    b = df.withColumn("_b", time_bin(ts, bucket_seconds))
    w = Window.partitionBy(*key, "_b").orderBy(ts, tiebreak)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = (b.withColumn("_in_sum", F.sum(value).over(upto))
         .withColumn("_in_cnt", F.count(F.lit(1)).over(upto))
         .withColumn("_lag1", F.lag(value, 1).over(w))
         .withColumn("_lag2", F.lag(value, 2).over(w)))
    order = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))
    last = F.max_by(F.struct(F.col("_in_sum").alias("s"), F.col("_in_cnt").alias("c"),
                             F.col(value).alias("v"), F.col("_lag1").alias("p")), order)
    summary = (b.groupBy(*key, "_b").agg(last.alias("_l"))
               .select(*key, "_b", F.col("_l.s").alias("_s"), F.col("_l.c").alias("_c"),
                       F.when(F.col("_l.c") >= 2, F.array(F.col("_l.p"), F.col("_l.v")))
                       .otherwise(F.array(F.col("_l.v"))).alias("_tail")))
    wb = Window.partitionBy(*key).orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    prev1, prev2 = F.lag("_tail", 1).over(wb), F.lag("_tail", 2).over(wb)
    carried = F.when(F.size(prev1) >= 2, prev1).otherwise(
        _last_two(F.concat(F.coalesce(prev2, F.array()), F.coalesce(prev1, F.array()))))
    edges = summary.select(*key, "_b", F.sum("_s").over(before).alias("_pre_sum"),
                           F.sum("_c").over(before).alias("_pre_cnt"),
                           F.coalesce(carried, F.array()).alias("_carry"))
    j = b.join(edges, [*key, "_b"], "left")
    n_in = F.col("_in_cnt")
    prev_values = (F.when(n_in >= 3, F.array(F.col("_lag2"), F.col("_lag1")))
                   .when(n_in == 2, _last_two(F.concat(F.col("_carry"), F.array(F.col("_lag1")))))
                   .otherwise(F.col("_carry")))
    out = (j.withColumn("run_sum", F.coalesce(F.col("_pre_sum"), F.lit(0)) + F.col("_in_sum"))
           .withColumn("run_count", F.coalesce(F.col("_pre_cnt"), F.lit(0)) + F.col("_in_cnt"))
           .withColumn("prev_values", prev_values))
    return out.drop("_b", "_in_sum", "_in_cnt", "_lag1", "_lag2", "_pre_sum", "_pre_cnt", "_carry")
