"""Attendance register jobs: the current register after re-syncs, lesson
attendance rates and lessons held per teacher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.functions.common import month_of_date
from tutorflow.operators.dedup import asc, desc_number, desc_ts, pick_per_key, rank_of
from tutorflow.session import run_folder
from tutorflow.sources.tables import read_table

STATUS_ORDER = ("present", "late", "excused", "absent")
REGISTER_KEY = ["cohort_id", "lesson_no", "learner_id"]
REGISTER_COLUMNS = ["cohort_id", "lesson_no", "learner_id", "status", "joined_ts",
                    "minutes_online", "device", "synced_ts"]

# The current line per register key as DuckDB SQL, shared below.
REGISTER_SQL = """register AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, count(*) OVER (PARTITION BY cohort_id, lesson_no, learner_id) AS n_lines,
               row_number() OVER (
                   PARTITION BY cohort_id, lesson_no, learner_id
                   ORDER BY synced_ts DESC,
                            CASE status WHEN 'present' THEN 0 WHEN 'late' THEN 1
                                        WHEN 'excused' THEN 2 WHEN 'absent' THEN 3 ELSE 4 END,
                            minutes_online DESC NULLS LAST, joined_ts NULLS FIRST,
                            device NULLS FIRST) AS rn
        FROM attendance)
    WHERE rn = 1)"""


def register_lines(attendance: DataFrame) -> DataFrame:
    """Current register: per key the line with the latest synced_ts; ties
    by status order, then more minutes online (nulls last).  Adds n_lines,
    the number of source rows of the key."""
    order = (desc_ts("synced_ts") + [rank_of("status", STATUS_ORDER)]
             + desc_number("minutes_online", nulls_last=True) + asc("joined_ts") + asc("device"))
    picked = pick_per_key(attendance.select(*REGISTER_COLUMNS), REGISTER_KEY, order,
                          extra_aggs=[F.count(F.lit(1)).alias("n_lines")])
    return picked.select(*REGISTER_COLUMNS, "n_lines")


def is_present(status: str = "status"):
    return F.col(status).isin("present", "late")


ATTENDANCE_REGISTER_CURRENT_SQL = f"WITH {REGISTER_SQL} SELECT * FROM register"


def attendance_register_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the current attendance register."""
    path = run_folder(spark, "attendance_register_current") + "/register"
    register_lines(read_table(spark, base_dir, "attendance")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ATTENDANCE_RATE_PER_LESSON_SQL = f"""
WITH {REGISTER_SQL}
SELECT cohort_id, lesson_no, count(*) AS n_registered,
       count(*) FILTER (WHERE status IN ('present', 'late')) AS n_present,
       count(*) FILTER (WHERE status IN ('present', 'late')) / count(*) AS rate,
       avg(minutes_online) FILTER (WHERE status IN ('present', 'late')) AS avg_minutes
FROM register GROUP BY cohort_id, lesson_no
"""


def rate_per_lesson(attendance: DataFrame) -> DataFrame:
    r = register_lines(attendance)
    present = is_present()
    return r.groupBy("cohort_id", "lesson_no").agg(
        F.count(F.lit(1)).alias("n_registered"),
        F.count(F.when(present, 1)).alias("n_present"),
        (F.count(F.when(present, 1)) / F.count(F.lit(1))).alias("rate"),
        F.avg(F.when(present, F.col("minutes_online"))).alias("avg_minutes"))


def attendance_rate_per_lesson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of registered learners present at each lesson."""
    return rate_per_lesson(read_table(spark, base_dir, "attendance"))


TEACHER_MONTHLY_LESSONS_SQL = f"""
WITH {REGISTER_SQL},
held AS (SELECT cohort_id, lesson_no, count(*) AS visits FROM register
         WHERE status IN ('present', 'late') GROUP BY 1, 2)
SELECT c.teacher_id, strftime(c.starts_on + 7 * (h.lesson_no - 1), '%Y-%m') AS month,
       count(*) AS lessons_held, CAST(sum(h.visits) AS BIGINT) AS visits
FROM held h JOIN cohorts c ON h.cohort_id = c.cohort_id
WHERE c.teacher_id IS NOT NULL
GROUP BY 1, 2
"""


def lesson_date(starts_on: str = "starts_on", lesson_no: str = "lesson_no"):
    """A cohort meets weekly: lesson k is k-1 weeks after its start."""
    return F.date_add(F.col(starts_on), (F.col(lesson_no) - 1) * 7)


def monthly_lessons(attendance: DataFrame, cohorts: DataFrame) -> DataFrame:
    held = (register_lines(attendance).filter(is_present())
            .groupBy("cohort_id", "lesson_no").agg(F.count(F.lit(1)).alias("visits")))
    c = cohorts.filter(F.col("teacher_id").isNotNull()).select("cohort_id", "teacher_id", "starts_on")
    return (held.join(c, "cohort_id")
            .withColumn("month", month_of_date(lesson_date()))
            .groupBy("teacher_id", "month")
            .agg(F.count(F.lit(1)).alias("lessons_held"), F.sum("visits").cast("bigint").alias("visits")))


def teacher_monthly_lessons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lessons each teacher held per month and the learner visits in them."""
    return monthly_lessons(read_table(spark, base_dir, "attendance"),
                           read_table(spark, base_dir, "cohorts", ["cohort_id", "teacher_id", "starts_on"]))


TEACHER_LOAD_BY_WEEK_SQL = f"""
WITH {REGISTER_SQL},
p AS (SELECT r.cohort_id, r.lesson_no, r.learner_id, r.minutes_online, c.teacher_id,
             strftime(c.starts_on + 7 * (r.lesson_no - 1), '%G-W%V') AS iso_week
      FROM register r JOIN cohorts c ON r.cohort_id = c.cohort_id
      WHERE r.status IN ('present', 'late') AND c.teacher_id IS NOT NULL)
SELECT teacher_id, iso_week, count(DISTINCT (cohort_id, lesson_no)) AS lessons_held,
       count(DISTINCT learner_id) AS learners, CAST(coalesce(sum(minutes_online), 0) AS BIGINT) AS minutes_online
FROM p GROUP BY teacher_id, iso_week
"""


def weekly_load(attendance: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per teacher and ISO week: lessons held, distinct learners present
    and their minutes online (present or late register lines)."""
    from tutorflow.plans.cohorts import iso_week

    lines = register_lines(attendance).filter(is_present())
    c = cohorts.filter(F.col("teacher_id").isNotNull()).select("cohort_id", "teacher_id", "starts_on")
    per_lesson = (lines.join(c, "cohort_id")
                  .withColumn("iso_week", iso_week(lesson_date()))
                  .select("teacher_id", "iso_week", "cohort_id", "lesson_no", "learner_id", "minutes_online"))
    return per_lesson.groupBy("teacher_id", "iso_week").agg(
        F.count_distinct("cohort_id", "lesson_no").alias("lessons_held"),
        F.count_distinct("learner_id").alias("learners"),
        F.coalesce(F.sum("minutes_online"), F.lit(0)).cast("bigint").alias("minutes_online"))


def teacher_load_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lessons, learners and online minutes each teacher handled per ISO week."""
    return weekly_load(read_table(spark, base_dir, "attendance"),
                       read_table(spark, base_dir, "cohorts", ["cohort_id", "teacher_id", "starts_on"]))
