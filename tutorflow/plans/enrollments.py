"""Enrollment change-feed jobs: the current enrollments table, its
Type-2 history and reports over current enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.functions.common import currency_code
from tutorflow.operators import changefeed as cf
from tutorflow.session import run_folder
from tutorflow.sources.tables import read_table

ENROLLMENT_PAYLOAD = ["learner_id", "cohort_id", "status", "price", "currency", "promo_code"]
CURRENT_COLUMNS = ["enrollment_id", *ENROLLMENT_PAYLOAD, "first_changed_ts", "last_changed_ts",
                   "n_changes"]

# The latest distinct change per enrollment, as DuckDB SQL, shared by the
# statements below.  Ties: insert < update < delete, then landing time,
# then change id.
CURRENT_ENROLLMENTS_SQL = """current_enrollments AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY enrollment_id
                   ORDER BY changed_ts DESC,
                            CASE op WHEN 'insert' THEN 0 WHEN 'update' THEN 1 WHEN 'delete' THEN 2 ELSE 3 END DESC,
                            ingested_ts DESC, change_id DESC) AS rn,
               min(changed_ts) OVER (PARTITION BY enrollment_id) AS first_changed_ts,
               count(*) OVER (PARTITION BY enrollment_id) AS n_changes
        FROM (SELECT DISTINCT * FROM enrollment_log))
    WHERE rn = 1 AND op <> 'delete')"""


def shape_changes(log: DataFrame) -> DataFrame:
    """Stored form of a change: codes normalized, copies collapsed."""
    return (log.withColumn("currency", currency_code("currency"))
            .withColumn("promo_code", F.upper(F.trim("promo_code"))))


def distinct_changes(log: DataFrame) -> DataFrame:
    """Re-sent rows share a change id and are full copies: keep one."""
    return log.dropDuplicates(["change_id"])


def current_enrollments(log: DataFrame) -> DataFrame:
    """One row per live enrollment from the whole feed (batch form of the merge)."""
    w = cf.winners(shape_changes(distinct_changes(log)), "enrollment_id", ENROLLMENT_PAYLOAD)
    return w.filter(~F.col("is_deleted")).select(*CURRENT_COLUMNS)


MERGE_ENROLLMENT_LOG_SQL = f"""
WITH {CURRENT_ENROLLMENTS_SQL}
SELECT enrollment_id, learner_id, cohort_id, status, price, upper(trim(currency)) AS currency,
       upper(trim(promo_code)) AS promo_code, first_changed_ts, changed_ts AS last_changed_ts,
       n_changes
FROM current_enrollments
"""


def merge_feed(spark: SparkSession, batches: list[DataFrame], target: str,
               n_buckets: int = 64) -> DataFrame:
    """Merge feed batches, in the given order, into the table at ``target``."""
    for batch in batches:
        cf.merge_changes(spark, batch, target, "enrollment_id", ENROLLMENT_PAYLOAD,
                         n_buckets=n_buckets, shape=shape_changes)
    return cf.read_current(spark, target).select(*CURRENT_COLUMNS)


def merge_enrollment_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the enrollment feed as upserts and deletes into a current table."""
    log = read_table(spark, base_dir, "enrollment_log")
    # Buckets bound how much one merge rewrites; scale them with the cluster.
    n_buckets = max(8, 2 * spark.sparkContext.defaultParallelism)
    return merge_feed(spark, [log], run_folder(spark, "merge_enrollment_log"), n_buckets)


ENROLLMENT_STATUS_HISTORY_SQL = """
SELECT enrollment_id, change_id,
       CAST(row_number() OVER w AS INTEGER) AS version, op, status, price,
       changed_ts AS valid_from, lead(changed_ts) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM enrollment_log)
WINDOW w AS (PARTITION BY enrollment_id
             ORDER BY changed_ts,
                      CASE op WHEN 'insert' THEN 0 WHEN 'update' THEN 1 WHEN 'delete' THEN 2 ELSE 3 END,
                      ingested_ts, change_id)
"""

HISTORY_COLUMNS = ["enrollment_id", "change_id", "version", "op", "status", "price",
                   "valid_from", "valid_to", "is_current"]


def status_history(log: DataFrame) -> DataFrame:
    h = cf.history(distinct_changes(log), "enrollment_id")
    return h.select("enrollment_id", "change_id", F.col("version").cast("int").alias("version"),
                    "op", "status", "price", "valid_from", "valid_to", "is_current")


def enrollment_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history: one version per change, placed by change time."""
    path = run_folder(spark, "enrollment_status_history") + "/history"
    status_history(read_table(spark, base_dir, "enrollment_log")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


ENROLLMENT_ROLLUP_TRACK_STATUS_SQL = f"""
WITH {CURRENT_ENROLLMENTS_SQL}
SELECT c.track, e.status, CAST(grouping(c.track, e.status) AS INTEGER) AS grouping_level,
       count(*) AS n_enrollments
FROM current_enrollments e
JOIN cohorts h ON e.cohort_id = h.cohort_id
JOIN courses c ON h.course_id = c.course_id
GROUP BY GROUPING SETS ((c.track, e.status), (c.track), ())
"""


def rollup_track_status(log: DataFrame, cohorts: DataFrame, courses: DataFrame) -> DataFrame:
    cur = current_enrollments(log).select("cohort_id", "status")
    tracks = cohorts.select("cohort_id", "course_id").join(
        F.broadcast(courses.select("course_id", "track")), "course_id")
    joined = cur.join(tracks, "cohort_id")
    return (joined.rollup("track", "status")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("n_enrollments"))
            .select("track", "status", "grouping_level", "n_enrollments"))


def enrollment_rollup_track_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current enrollments by track and status with track subtotals and a grand total."""
    return rollup_track_status(read_table(spark, base_dir, "enrollment_log"),
                               read_table(spark, base_dir, "cohorts"),
                               read_table(spark, base_dir, "courses"))


COHORT_FILL_RATE_SQL = f"""
WITH {CURRENT_ENROLLMENTS_SQL},
seats AS (SELECT cohort_id, count(*) AS seats FROM current_enrollments
          WHERE status IS NULL OR status <> 'dropped' GROUP BY cohort_id)
SELECT h.cohort_id, h.capacity, coalesce(s.seats, 0) AS seats,
       CASE WHEN h.capacity IS NULL OR h.capacity = 0 THEN NULL
            ELSE coalesce(s.seats, 0) / h.capacity END AS fill,
       CASE WHEN h.capacity IS NULL OR h.capacity = 0 THEN NULL
            ELSE coalesce(s.seats, 0) / h.capacity > 1 END AS overbooked
FROM cohorts h LEFT JOIN seats s ON h.cohort_id = s.cohort_id
"""


def fill_rate(log: DataFrame, cohorts: DataFrame) -> DataFrame:
    cur = current_enrollments(log)
    seats = (cur.filter(F.col("status").isNull() | (F.col("status") != "dropped"))
             .groupBy("cohort_id").agg(F.count(F.lit(1)).alias("seats")))
    cap = F.col("capacity")
    fill = F.when(cap.isNull() | (cap == 0), F.lit(None).cast("double")).otherwise(
        F.col("seats").cast("double") / cap)
    return (cohorts.select("cohort_id", "capacity").join(seats, "cohort_id", "left")
            .withColumn("seats", F.coalesce("seats", F.lit(0)).cast("bigint"))
            .select("cohort_id", "capacity", "seats", fill.alias("fill"),
                    (fill > 1).alias("overbooked")))


def cohort_fill_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seats taken against capacity for every cohort, with an overbooked flag."""
    return fill_rate(read_table(spark, base_dir, "enrollment_log"),
                     read_table(spark, base_dir, "cohorts"))
