"""Joins Spark has no direct operator for.

* ``asof_lookup``: the right row in force at each left row's time.
* ``latest_before``: the same for two large tables, with keys of any size.
* ``binned_range_join``: left points inside right ranges, same key.
* ``overlap_pairs``: pairs of rows of one key whose date ranges overlap.

Each one is written as an equi-join on the key plus a time bin, followed
by an exact filter, so Spark plans a hash or sort-merge join instead of
a nested loop, and a hot key is spread over its bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bin(ts: str | Column, seconds: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def validity_intervals(right: DataFrame, by: str, ts: str, values: Sequence[str]) -> DataFrame:
    """Turn (by, ts, values) rows holding one row per (by, ts) into
    intervals [valid_from, valid_to); the last one per key is open (null).

    The window runs over ``right`` only; it is meant for reference data
    such as a rate calendar whose size does not grow with the facts.
    """
    w = Window.partitionBy(by).orderBy(ts)
    return right.select(by, F.col(ts).alias("valid_from"),
                        F.lead(ts).over(w).alias("valid_to"), *values)


def asof_lookup(left: DataFrame, intervals: DataFrame, left_by: str, left_ts: str,
                right_by: str, values: Sequence[str], bin_seconds: int = 86_400,
                broadcast_right: bool = False) -> DataFrame:
    """Left join each left row to the interval of its key containing its time.

    ``intervals`` has (right_by, valid_from, valid_to, values), disjoint
    per key, as made by ``validity_intervals``.  Closed intervals are
    exploded into the time bins they cover and joined on (key, bin);
    the open last interval of each key is joined on the key alone (one
    row per key).  Left rows before a key's first interval get nulls.
    """
    closed = (intervals.filter(F.col("valid_to").isNotNull())
              .withColumn("_bin", F.explode(F.sequence(time_bin("valid_from", bin_seconds),
                                                       time_bin("valid_to", bin_seconds)))))
    last = intervals.filter(F.col("valid_to").isNull())
    if broadcast_right:
        closed, last = F.broadcast(closed), F.broadcast(last)
    c = closed.select(F.col(right_by).alias("_c_by"), F.col("_bin").alias("_c_bin"),
                      F.col("valid_from").alias("_c_from"),
                      F.col("valid_to").alias("_c_to"),
                      *[F.col(v).alias(f"_c_{v}") for v in values])
    o = last.select(F.col(right_by).alias("_o_by"), F.col("valid_from").alias("_o_from"),
                    *[F.col(v).alias(f"_o_{v}") for v in values])
    lt = F.col(left_ts)
    joined = (left.withColumn("_l_bin", time_bin(left_ts, bin_seconds))
              .join(c, (F.col(left_by) == F.col("_c_by")) & (F.col("_l_bin") == F.col("_c_bin"))
                    & (F.col("_c_from") <= lt) & (lt < F.col("_c_to")), "left")
              .join(o, (F.col(left_by) == F.col("_o_by")) & (F.col("_o_from") <= lt), "left"))
    use_closed = F.col("_c_from").isNotNull()
    picked = [F.when(use_closed, F.col(f"_c_{v}")).otherwise(F.col(f"_o_{v}")).alias(v) for v in values]
    from_col = F.when(use_closed, F.col("_c_from")).otherwise(F.col("_o_from")).alias("valid_from")
    return joined.select(*left.columns, from_col, *picked)


def latest_before(left: DataFrame, right: DataFrame, by: str, left_ts: str, right_ts: str, value: str,
                  bin_seconds: int = 86_400) -> DataFrame:
    """``left`` with ``value`` of the latest right row of its key at or before its time, however old; else null.

    ``right`` holds one row per (by, right_ts) and no null values.  Both
    sides are cut into time bins and only rows of one key and bin are put
    in order together, so a key with very many rows is spread over tasks.
    What lies before a bin is carried into it from one summary row per bin."""
    left_bins = left.select(by, time_bin(left_ts, bin_seconds).alias("_bin"))
    rows = right.filter(F.col(by).isNotNull()).select(
        by, time_bin(right_ts, bin_seconds).alias("_bin"), F.col(right_ts).alias("_ts"), F.col(value).alias("_value"))
    ends = rows.groupBy(by, "_bin").agg(F.max_by("_value", "_ts").alias("_end"))
    earlier = Window.partitionBy(by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.unionByName(left_bins.distinct().withColumn("_end", F.lit(None)))
               .groupBy(by, "_bin").agg(F.max("_end").alias("_end"))
               .select(by, "_bin", F.last("_end", ignorenulls=True).over(earlier).alias("_carried")))
    in_bin = Window.partitionBy(by, "_bin").orderBy("_ts", "_is_left").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = (left.select(by, time_bin(left_ts, bin_seconds).alias("_bin"), F.col(left_ts).alias("_ts"),
                        F.struct(*left.columns).alias("_row"), F.lit(True).alias("_is_left"))
            .unionByName(rows.withColumn("_is_left", F.lit(False)), allowMissingColumns=True))
    found = both.withColumn("_value", F.last("_value", ignorenulls=True).over(in_bin)).filter("_is_left")
    return (found.join(carried, [by, "_bin"], "left")
            .select("_row.*", F.coalesce("_value", "_carried").alias(value)))


def binned_range_join(points: DataFrame, ranges: DataFrame, point_key: str, point_ts: str,
                      range_key: str, start: str, end: str, bin_seconds: int = 3_600,
                      end_inclusive: bool = False, how: str = "inner") -> DataFrame:
    """Pairs (range row, point row) with equal keys and start <= ts < end
    (or <= end when ``end_inclusive``).

    Ranges are exploded into the bins they touch; each point lies in one
    bin, so every matching pair is produced exactly once.  With
    ``how="left"`` every range also appears once per bin without a match
    (point columns null), so counting a point column per range gives
    zero for ranges without points.
    """
    r = ranges.withColumn("_bin", F.explode(F.sequence(time_bin(start, bin_seconds),
                                                       time_bin(end, bin_seconds))))
    p = points.withColumn("_pbin", time_bin(point_ts, bin_seconds))
    ts = F.col(point_ts)
    upper = ts <= F.col(end) if end_inclusive else ts < F.col(end)
    cond = ((F.col(range_key) == F.col(point_key)) & (F.col("_bin") == F.col("_pbin"))
            & (F.col(start) <= ts) & upper)
    return r.join(p, cond, how).drop("_bin", "_pbin")


def overlap_pairs(rows: DataFrame, group: Sequence[str], row_id: str, start: str, end: str,
                  bin_days: int = 30) -> DataFrame:
    """Pairs of distinct rows of one group whose inclusive date ranges overlap.

    ``end`` null means open-ended.  Returns (group..., id_a, id_b,
    overlap_from, overlap_to) with id_a < id_b.

    Each pair is found once, in the bin holding the later start: the
    later-starting row joins on its start bin only, the other row is
    exploded over the bins it covers.  Open-ended rows are covered up
    to the latest start in their group, past which no partner can
    start.  Candidates are rows running during the same bin, so work
    grows with real overlaps rather than with all pairs of a group.
    """
    day0 = F.lit("1970-01-01").cast("date")

    def day_bin(c):
        return F.floor(F.datediff(c, day0) / F.lit(bin_days)).cast("bigint")

    last_start = rows.groupBy(*group).agg(F.max(start).alias("_last_start"))
    base = rows.join(last_start, list(group))
    cover_end = F.coalesce(F.col(end), F.col("_last_start"))
    earlier = (base.filter(cover_end >= F.col(start))
               .withColumn("_bin", F.explode(F.sequence(day_bin(start), day_bin(cover_end))))
               .select(*group, "_bin", F.col(row_id).alias("_x_id"), F.col(start).alias("_x_start"),
                       F.col(end).alias("_x_end")))
    later = rows.select(*group, day_bin(start).alias("_bin"), F.col(row_id).alias("_y_id"),
                        F.col(start).alias("_y_start"), F.col(end).alias("_y_end"))
    x_first = ((F.col("_x_start") < F.col("_y_start"))
               | ((F.col("_x_start") == F.col("_y_start")) & (F.col("_x_id") < F.col("_y_id"))))
    x_covers = F.col("_x_end").isNull() | (F.col("_x_end") >= F.col("_y_start"))
    y_valid = F.col("_y_end").isNull() | (F.col("_y_end") >= F.col("_y_start"))
    pairs = earlier.join(later, [*group, "_bin"]).filter(x_first & x_covers & y_valid)
    both_open = F.col("_x_end").isNull() & F.col("_y_end").isNull()
    overlap_to = F.when(both_open, F.lit(None).cast("date")).otherwise(
        F.least(F.coalesce("_x_end", "_y_end"), F.coalesce("_y_end", "_x_end")))
    return pairs.select(*group,
                        F.least("_x_id", "_y_id").alias("id_a"),
                        F.greatest("_x_id", "_y_id").alias("id_b"),
                        F.col("_y_start").alias("overlap_from"),
                        overlap_to.alias("overlap_to"))
