"""How full upcoming cohorts will be when they start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorflow.functions.common import utc_date
from tutorflow.operators import changefeed as cf
from tutorflow.plans.enrollments import distinct_changes
from tutorflow.sources.tables import read_table

AS_OF = "2026-01-01"

COHORT_CAPACITY_FORECAST_SQL = f"""
WITH versions AS (
    SELECT *, lead(changed_ts) OVER (
                  PARTITION BY enrollment_id
                  ORDER BY changed_ts, CASE op WHEN 'insert' THEN 0 WHEN 'update' THEN 1 WHEN 'delete' THEN 2 ELSE 3 END,
                           ingested_ts, change_id) AS next_ts
    FROM (SELECT DISTINCT * FROM enrollment_log) WHERE changed_ts < TIMESTAMPTZ '{AS_OF} 00:00:00+00'),
held AS (SELECT cohort_id, changed_ts AS a, next_ts AS b FROM versions
         WHERE op <> 'delete' AND status IS DISTINCT FROM 'dropped'),
upcoming AS (SELECT *, CAST(starts_on - DATE '{AS_OF}' AS INTEGER) AS lead_days FROM cohorts WHERE starts_on > DATE '{AS_OF}'),
past AS (SELECT * FROM cohorts WHERE starts_on <= DATE '{AS_OF}'),
asked AS (SELECT cohort_id, DATE '{AS_OF}' AS d FROM upcoming
          UNION SELECT cohort_id, starts_on FROM past
          UNION SELECT p.cohort_id, p.starts_on - u.lead_days FROM past p JOIN upcoming u USING (course_id)),
seats AS (SELECT q.cohort_id, CAST(q.d AS DATE) AS d, count(h.a) AS seats
          FROM asked q LEFT JOIN held h ON h.cohort_id = q.cohort_id
           AND h.a < CAST(q.d AS TIMESTAMP) AT TIME ZONE 'UTC'
           AND (h.b IS NULL OR h.b >= CAST(q.d AS TIMESTAMP) AT TIME ZONE 'UTC')
          GROUP BY 1, 2),
gains AS (SELECT u.cohort_id, count(*) AS n_past, avg(s.seats - e.seats) AS gain
          FROM upcoming u JOIN past p USING (course_id)
          JOIN seats s ON s.cohort_id = p.cohort_id AND s.d = p.starts_on
          JOIN seats e ON e.cohort_id = p.cohort_id AND e.d = p.starts_on - u.lead_days
          GROUP BY 1)
SELECT u.cohort_id, u.course_id, u.starts_on, u.capacity, n.seats AS seats_now, coalesce(g.n_past, 0) AS n_past,
       n.seats + g.gain AS expected_seats, (n.seats + g.gain) / nullif(u.capacity, 0) AS expected_fill
FROM upcoming u JOIN seats n ON n.cohort_id = u.cohort_id AND n.d = DATE '{AS_OF}'
LEFT JOIN gains g ON g.cohort_id = u.cohort_id
"""


def seat_periods(log: DataFrame, until: str) -> DataFrame:
    """(cohort_id, first_day, end_day): a seat is taken at 00:00 UTC of the days from first_day to before end_day.

    Only changes before ``until`` count; end_day is null while the seat is still taken then."""
    before = log.filter(F.unix_micros("changed_ts") < F.unix_date(F.lit(until).cast("date")).cast("bigint") * 86_400_000_000)
    taken = (F.col("op") != "delete") & ~F.col("status").eqNullSafe(F.lit("dropped"))
    return (cf.history(distinct_changes(before), "enrollment_id").filter(taken)
            .select("cohort_id", F.date_add(utc_date("valid_from"), 1).alias("first_day"),
                    F.date_add(utc_date("valid_to"), 1).alias("end_day"))
            .filter(F.col("end_day").isNull() | (F.col("first_day") < F.col("end_day"))))


def capacity_forecast(log: DataFrame, cohorts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Seats that each cohort starting after ``as_of`` will have taken at its start.

    To the seats taken now it adds what past cohorts of the same course gained
    on average over as many days before their start.  Each seat of a past
    cohort adds one where its period begins and takes one away where it ends,
    counted in days before the start; summed up by course, these steps give the
    seats on every such day without pairing past and upcoming cohorts."""
    day = F.lit(as_of).cast("date")
    periods = seat_periods(log, as_of).join(cohorts.select("cohort_id", "course_id", "starts_on"), "cohort_id")
    now = (periods.filter((F.col("starts_on") > day) & F.col("end_day").isNull())
           .groupBy("cohort_id").agg(F.count("*").alias("seats_now")))
    # The days before the start on which a seat is taken: from `least` to before `end`.
    least = F.greatest(F.coalesce(F.datediff("starts_on", "end_day") + 1, F.lit(0)), F.lit(0))
    end = F.datediff("starts_on", "first_day") + 1
    steps = (periods.filter(F.col("starts_on") <= day).select("course_id", least.alias("least"), end.alias("end"))
             .filter(F.col("least") < F.col("end"))
             .select("course_id", F.inline(F.array(F.struct(F.col("least").alias("days"), F.lit(1).alias("step")),
                                                   F.struct(F.col("end").alias("days"), F.lit(-1).alias("step")))))
             .groupBy("course_id", "days").agg(F.sum("step").alias("step")))
    upcoming = cohorts.filter(F.col("starts_on") > day).withColumn("days", F.datediff("starts_on", day))
    asked = (upcoming.select("course_id", "days")
             .unionByName(upcoming.select("course_id", F.lit(0).alias("days"))).distinct().withColumn("step", F.lit(0)))
    so_far = Window.partitionBy("course_id").orderBy("days")
    seats = (steps.unionByName(asked).groupBy("course_id", "days").agg(F.sum("step").alias("step"))
             .withColumn("seats", F.sum("step").over(so_far))
             .withColumn("at_start", F.first("seats").over(so_far))
             .select("course_id", "days", (F.col("at_start") - F.col("seats")).alias("gain")))
    past = cohorts.filter(F.col("starts_on") <= day).groupBy("course_id").agg(F.count("*").alias("n_past"))
    seats_now = F.coalesce("seats_now", F.lit(0)).cast("bigint")
    expected = seats_now + F.col("gain") / F.col("n_past")
    return (upcoming.join(now, "cohort_id", "left").join(past, "course_id", "left").join(seats, ["course_id", "days"], "left")
            .select("cohort_id", "course_id", "starts_on", "capacity", seats_now.alias("seats_now"),
                    F.coalesce("n_past", F.lit(0)).cast("bigint").alias("n_past"), expected.alias("expected_seats"),
                    F.try_divide(expected, F.col("capacity")).alias("expected_fill")))


def cohort_capacity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected seats and fill of every upcoming cohort at its start."""
    return capacity_forecast(read_table(spark, base_dir, "enrollment_log"), read_table(spark, base_dir, "cohorts"))
