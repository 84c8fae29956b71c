"""Which course to offer a learner next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorflow.plans.enrollments import CURRENT_ENROLLMENTS_SQL, current_enrollments
from tutorflow.sources.tables import read_table

NEXT_COURSE_RECOMMENDATIONS_SQL = f"""
WITH {CURRENT_ENROLLMENTS_SQL},
took AS (SELECT DISTINCT e.learner_id, c.course_id FROM current_enrollments e JOIN cohorts c USING (cohort_id)),
n AS (SELECT course_id, count(*) AS n FROM took GROUP BY 1),
share AS (SELECT x.course_id AS a, y.course_id AS b, count(*) / any_value(n.n) AS share
          FROM took x JOIN took y ON x.learner_id = y.learner_id AND x.course_id <> y.course_id
          JOIN n ON n.course_id = x.course_id GROUP BY 1, 2),
scored AS (SELECT t.learner_id, s.b AS course_id, round(sum(s.share), 6) AS score
           FROM took t JOIN share s ON t.course_id = s.a GROUP BY 1, 2)
SELECT learner_id, CAST(row_number() OVER (PARTITION BY learner_id ORDER BY score DESC, course_id) AS INTEGER) AS position,
       course_id, score
FROM scored s JOIN courses c USING (course_id)
WHERE score > 0 AND c.retired_on IS NULL
  AND NOT EXISTS (FROM took t WHERE t.learner_id = s.learner_id AND t.course_id = s.course_id)
  AND (c.prerequisite_id IS NULL
       OR EXISTS (FROM took t WHERE t.learner_id = s.learner_id AND t.course_id = c.prerequisite_id))
QUALIFY position <= 3
"""


def next_courses(log: DataFrame, cohorts: DataFrame, courses: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` open courses per learner that learners with the same courses also took.

    A course scores the share of learners who took it among those who took
    each of the learner's courses, summed.  Learners with the same courses
    get the same offers, so scores are worked out once for each combination
    that occurs.  Pairs of courses are bounded by the catalogue and sent to
    every task."""
    taken = (current_enrollments(log).join(cohorts.select("cohort_id", "course_id"), "cohort_id")
             .groupBy("learner_id").agg(F.array_sort(F.collect_set("course_id")).alias("taken")))
    sets = taken.groupBy("taken").agg(F.count("*").alias("learners"))
    each = sets.select("taken", "learners", F.explode("taken").alias("a"))
    takers = each.groupBy("a").agg(F.sum("learners").alias("takers"))
    share = (each.select("a", "learners", F.explode("taken").alias("course_id")).filter(F.col("a") != F.col("course_id"))
             .groupBy("a", "course_id").agg(F.sum("learners").alias("both"))
             .join(F.broadcast(takers), "a").select("a", "course_id", (F.col("both") / F.col("takers")).alias("share")))
    on_sale = courses.filter(F.col("retired_on").isNull()).select("course_id", "prerequisite_id")
    allowed = F.col("prerequisite_id").isNull() | F.array_contains("taken", F.col("prerequisite_id"))
    place = F.row_number().over(Window.partitionBy("taken").orderBy(F.desc("score"), "course_id"))
    offers = (each.join(F.broadcast(share), "a").filter(~F.array_contains("taken", F.col("course_id")))
              .groupBy("taken", "course_id").agg(F.round(F.sum("share"), 6).alias("score"))
              .join(F.broadcast(on_sale), "course_id").filter(allowed & (F.col("score") > 0))
              .withColumn("position", place).filter(F.col("position") <= n))
    return taken.join(offers, "taken").select("learner_id", F.col("position").cast("int").alias("position"), "course_id", "score")


def next_course_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three further courses for each learner, best first."""
    return next_courses(read_table(spark, base_dir, "enrollment_log"), read_table(spark, base_dir, "cohorts"),
                        read_table(spark, base_dir, "courses"))
