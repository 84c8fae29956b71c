"""Cohort and course jobs: joins with courses and teachers, schedule
clashes, milestone dates, lesson calendars and prerequisite chains."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.operators.chains import follow_chains
from tutorflow.operators.joins import overlap_pairs
from tutorflow.plans.attendance import lesson_date
from tutorflow.session import ensure_context_checkpoint
from tutorflow.sources.tables import read_table

COHORT_COURSE_TEACHER_SQL = """
SELECT h.cohort_id, c.course_code, trim(c.title) AS title, c.track, t.teacher_id, t.display_name,
       h.starts_on
FROM cohorts h JOIN courses c ON h.course_id = c.course_id
JOIN teachers t ON h.teacher_id = t.teacher_id
"""


def with_course_and_teacher(cohorts: DataFrame, courses: DataFrame, teachers: DataFrame) -> DataFrame:
    """Inner joins to the course catalogue and staff list (both of fixed
    size, so broadcast); cohorts without a known teacher drop out."""
    c = F.broadcast(courses.select("course_id", "course_code", F.trim("title").alias("title"), "track"))
    t = F.broadcast(teachers.select("teacher_id", "display_name"))
    return (cohorts.join(c, "course_id").join(t, "teacher_id")
            .select("cohort_id", "course_code", "title", "track", "teacher_id", "display_name", "starts_on"))


def cohort_course_teacher(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort with its course and teacher."""
    return with_course_and_teacher(read_table(spark, base_dir, "cohorts"),
                                   read_table(spark, base_dir, "courses"),
                                   read_table(spark, base_dir, "teachers"))


COHORTS_WITHOUT_ATTENDANCE_SQL = """
SELECT cohort_id, course_id, starts_on FROM cohorts h
WHERE starts_on < DATE '2026-07-01'
  AND NOT EXISTS (SELECT 1 FROM attendance a WHERE a.cohort_id = h.cohort_id)
"""


def started_without_attendance(cohorts: DataFrame, attendance: DataFrame,
                               before: str = "2026-07-01") -> DataFrame:
    started = (cohorts.select("cohort_id", "course_id", "starts_on")
               .filter(F.col("starts_on") < F.lit(before).cast("date")))
    return started.join(attendance.select("cohort_id"), "cohort_id", "left_anti")


def cohorts_without_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Started cohorts with no attendance line at all (anti join)."""
    return started_without_attendance(read_table(spark, base_dir, "cohorts"),
                                      read_table(spark, base_dir, "attendance", ["cohort_id"]))


TEACHER_SCHEDULE_CLASHES_SQL = """
SELECT a.cohort_id AS cohort_a, b.cohort_id AS cohort_b, a.teacher_id,
       greatest(a.starts_on, b.starts_on) AS overlap_from,
       CASE WHEN a.ends_on IS NULL AND b.ends_on IS NULL THEN NULL
            ELSE least(coalesce(a.ends_on, b.ends_on), coalesce(b.ends_on, a.ends_on)) END AS overlap_to
FROM cohorts a JOIN cohorts b
  ON a.teacher_id = b.teacher_id AND a.weekday = b.weekday AND trim(a.start_time) = trim(b.start_time)
 AND a.cohort_id < b.cohort_id
WHERE greatest(a.starts_on, b.starts_on)
      <= least(coalesce(a.ends_on, DATE '9999-12-31'), coalesce(b.ends_on, DATE '9999-12-31'))
"""


def schedule_clashes(cohorts: DataFrame) -> DataFrame:
    c = (cohorts.filter(F.col("teacher_id").isNotNull() & F.col("weekday").isNotNull()
                        & F.col("start_time").isNotNull())
         .select("cohort_id", "teacher_id", "weekday", F.trim("start_time").alias("slot"),
                 "starts_on", "ends_on"))
    pairs = overlap_pairs(c, ["teacher_id", "weekday", "slot"], "cohort_id", "starts_on", "ends_on")
    return pairs.select(F.col("id_a").alias("cohort_a"), F.col("id_b").alias("cohort_b"), "teacher_id",
                        "overlap_from", "overlap_to")


def teacher_schedule_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of one teacher's cohorts meeting in the same weekly slot while both run."""
    return schedule_clashes(read_table(spark, base_dir, "cohorts"))


COHORT_DATES_LONG_SQL = """
SELECT cohort_id, milestone, day FROM (
    UNPIVOT (SELECT cohort_id, starts_on, ends_on FROM cohorts)
    ON starts_on, ends_on INTO NAME milestone VALUE day)
WHERE day IS NOT NULL
"""


def dates_long(cohorts: DataFrame) -> DataFrame:
    return (cohorts.select("cohort_id", "starts_on", "ends_on")
            .unpivot(["cohort_id"], ["starts_on", "ends_on"], "milestone", "day")
            .filter(F.col("day").isNotNull()))


def cohort_dates_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort start and end dates as rows (unpivot), nulls left out."""
    return dates_long(read_table(spark, base_dir, "cohorts", ["cohort_id", "starts_on", "ends_on"]))


COHORT_LESSON_CALENDAR_SQL = """
WITH l AS (
    SELECT h.cohort_id, h.ends_on, h.start_time, h.timezone,
           CAST(unnest(generate_series(1, c.n_lessons)) AS INTEGER) AS lesson_no, h.starts_on
    FROM cohorts h JOIN courses c ON h.course_id = c.course_id),
d AS (SELECT *, CAST(starts_on + 7 * (lesson_no - 1) AS DATE) AS lesson_date FROM l)
SELECT cohort_id, lesson_no, lesson_date,
       CASE WHEN regexp_matches(trim(start_time), '^[0-9]{1,2}:[0-9]{2}$') THEN
            try(make_timestamptz(year(lesson_date), month(lesson_date), day(lesson_date),
                                 CAST(split_part(trim(start_time), ':', 1) AS BIGINT),
                                 CAST(split_part(trim(start_time), ':', 2) AS BIGINT), 0.0, timezone))
       END AS lesson_start_utc,
       strftime(lesson_date, '%G-W%V') AS iso_week,
       ends_on IS NOT NULL AND lesson_date > ends_on AS after_end
FROM d
"""

# IANA zone names known to this Python; lesson times in other zones are null.
KNOWN_ZONES = sorted(zoneinfo.available_timezones())


def iso_week(d) -> F.Column:
    """'YYYY-Www' by ISO-8601: the week belongs to the year of its Thursday."""
    iso_dow = F.pmod(F.dayofweek(d) + 5, 7) + 1
    thursday = F.date_add(d, (F.lit(4) - iso_dow).cast("int"))
    return F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(d))


def lesson_calendar(cohorts: DataFrame, courses: DataFrame) -> DataFrame:
    c = F.broadcast(courses.filter("n_lessons > 0").select("course_id", "n_lessons"))
    lessons = (cohorts.join(c, "course_id")
               .select("cohort_id", "starts_on", "ends_on", "start_time", "timezone",
                       F.explode(F.sequence(F.lit(1), F.col("n_lessons"))).alias("lesson_no")))
    day = lesson_date()
    hhmm = F.regexp_extract(F.trim("start_time"), r"^(\d{1,2}):(\d{2})$", 0)
    hour = F.nullif(F.regexp_extract(F.trim("start_time"), r"^(\d{1,2}):(\d{2})$", 1), F.lit("")).try_cast("int")
    minute = F.nullif(F.regexp_extract(F.trim("start_time"), r"^(\d{1,2}):(\d{2})$", 2), F.lit("")).try_cast("int")
    zone_ok = F.col("timezone").isin(KNOWN_ZONES)
    start = F.when(zone_ok & (hhmm != ""),
                   F.try_make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), hour, minute,
                                        F.lit(0), F.col("timezone")))
    return (lessons.withColumn("lesson_date", day)
            .select("cohort_id", F.col("lesson_no").cast("int").alias("lesson_no"), "lesson_date",
                    start.alias("lesson_start_utc"), iso_week(F.col("lesson_date")).alias("iso_week"),
                    (F.col("ends_on").isNotNull() & (F.col("lesson_date") > F.col("ends_on")))
                    .alias("after_end")))


def cohort_lesson_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cohort's lesson dates with local start times as UTC instants."""
    return lesson_calendar(read_table(spark, base_dir, "cohorts"), read_table(spark, base_dir, "courses"))


COURSE_PREREQUISITE_DEPTH_SQL = """
WITH RECURSIVE valid AS (
    SELECT c.course_id, c.course_code,
           CASE WHEN p.course_id IS NOT NULL THEN c.prerequisite_id END AS parent
    FROM courses c LEFT JOIN courses p ON c.prerequisite_id = p.course_id),
walk(start_id, cur, depth, ids, codes) AS (
    SELECT course_id, course_id, 0, [course_id], [course_code] FROM valid
    UNION ALL
    SELECT w.start_id, v.parent, w.depth + 1, list_append(w.ids, v.parent),
           list_append(w.codes, (SELECT course_code FROM valid x WHERE x.course_id = v.parent))
    FROM walk w JOIN valid v ON v.course_id = w.cur
    WHERE v.parent IS NOT NULL AND NOT list_contains(w.ids, v.parent)),
last_step AS (SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth,
                     arg_max(codes, depth) AS codes
              FROM walk GROUP BY start_id)
SELECT s.start_id AS course_id,
       CAST(CASE WHEN v.parent IS NULL THEN s.depth END AS INTEGER) AS depth,
       CASE WHEN v.parent IS NULL THEN array_to_string(list_reverse(s.codes), ' > ') END AS path
FROM last_step s JOIN valid v ON v.course_id = s.cur
"""


def prerequisite_depth(courses: DataFrame) -> DataFrame:
    chains = follow_chains(courses.select("course_id", "prerequisite_id", "course_code"),
                           "course_id", "prerequisite_id", label="course_code")
    return chains.select("course_id", "depth", F.array_join("path", " > ").alias("path"))


def course_prerequisite_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each course's prerequisite chain: depth and path of course codes."""
    ensure_context_checkpoint(spark)
    return prerequisite_depth(read_table(spark, base_dir, "courses"))
