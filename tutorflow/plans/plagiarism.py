"""Homework copied from another learner, traced to its likely source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.operators.set_similarity import similar_sets
from tutorflow.session import ensure_context_checkpoint
from tutorflow.sources.tables import read_table

SIMILAR_PERCENT = 80

PLAGIARISM_SOURCES_SQL = r"""
WITH words AS (
    SELECT submission_id, learner_id, task_code, submitted_ts,
           list_transform(regexp_extract_all(code, '[\p{L}\p{Nd}_]+'), lambda t: lower(t)) AS w
    FROM submissions),
prints AS (
    SELECT * EXCLUDE w, list_distinct(list_transform(range(1, len(w) - 1), lambda i: w[i:i + 2])) AS print
    FROM words WHERE len(w) >= 3),
pairs AS (
    SELECT s.submission_id, s.learner_id, s.task_code, o.submission_id AS source_id, o.learner_id AS source_learner_id,
           o.submitted_ts AS source_ts, len(list_intersect(s.print, o.print)) AS common,
           len(s.print) + len(o.print) - len(list_intersect(s.print, o.print)) AS total
    FROM prints s JOIN prints o
      ON s.task_code = o.task_code AND s.learner_id <> o.learner_id
     AND (o.submitted_ts, o.submission_id) < (s.submitted_ts, s.submission_id))
SELECT submission_id, learner_id, task_code, source_id, source_learner_id, common / total AS similarity
FROM pairs WHERE common * 100 >= 80 * total
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY common / total DESC, source_ts, source_id) = 1
"""


def token_triples(code: str | Column) -> Column:
    """Hashes of the distinct runs of three tokens (letters, digits and _, in lower case); null for fewer tokens."""
    tokens = F.transform(F.regexp_extract_all(code, F.lit(r"[\p{L}\p{Nd}_]+"), F.lit(0)), F.lower)
    n = F.greatest(F.size(tokens) - 2, F.lit(0))
    beside = F.arrays_zip(*[F.slice(tokens, F.lit(k), n).alias(f"t{k}") for k in (1, 2, 3)])
    triples = F.transform(beside, lambda t: F.xxhash64(t["t1"], t["t2"], t["t3"]))
    return F.when(F.size(tokens) >= 3, F.array_sort(F.array_distinct(triples)))


def copied_submissions(submissions: DataFrame) -> DataFrame:
    """Each submission that is much like an earlier one of another learner on the task, with the most similar one.

    Submissions whose token triples agree form a print, and only prints are
    compared.  Of a print, its first author's earliest submission and the
    earliest one of anybody else are all that can be a source, so a solution
    that thousands handed in costs as much as one that two did."""
    ensure_context_checkpoint(submissions.sparkSession)
    rows = (submissions.withColumn("items", token_triples("code")).filter(F.col("items").isNotNull())
            .withColumn("id", F.xxhash64("task_code", "items"))
            .select("id", "submission_id", "learner_id", "task_code", "items",
                    F.struct("submitted_ts", "submission_id", "learner_id").alias("entry"))
            .checkpoint())
    prints = rows.groupBy("id").agg(F.any_value("task_code").alias("part"), F.any_value("items").alias("items"))
    first = rows.groupBy("id").agg(F.min("entry").alias("first"))
    entries = rows.drop("items").join(first, "id")
    others = entries.filter(F.col("learner_id") != F.col("first.learner_id")).groupBy("id").agg(F.min("entry").alias("other"))
    holders = first.join(others, "id", "left")

    def source(holder: str) -> Column:
        """The earliest entry of a print by somebody else, if it is earlier."""
        entry = F.when(F.col(f"{holder}first.learner_id") != F.col("learner_id"), F.col(f"{holder}first")).otherwise(F.col(f"{holder}other"))
        return F.when(entry < F.col("entry"), entry)

    placed = entries.join(others, "id", "left").withColumn("source", source(""))
    same = placed.filter(F.col("source").isNotNull()).withColumn("similarity", F.lit(1.0))
    pairs = similar_sets(prints, SIMILAR_PERCENT)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))
    near = (placed.filter(F.col("source").isNull()).drop("first", "other", "source").join(both, F.col("id") == F.col("a"))
            .join(holders.withColumnRenamed("id", "b"), "b").withColumn("source", source("")).filter(F.col("source").isNotNull())
            .groupBy("submission_id", "learner_id", "task_code")
            .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "source")).alias("best"))
            .select("submission_id", "learner_id", "task_code", F.col("best.source").alias("source"), (-F.col("best.distance")).alias("similarity")))
    columns = ["submission_id", "learner_id", "task_code", "source", "similarity"]
    return same.select(*columns).unionByName(near.select(*columns)).select(
        "submission_id", "learner_id", "task_code", F.col("source.submission_id").alias("source_id"),
        F.col("source.learner_id").alias("source_learner_id"), "similarity")


def plagiarism_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The likely source of every copied homework submission, edited copies included."""
    return copied_submissions(read_table(spark, base_dir, "submissions",
                                         ["submission_id", "learner_id", "task_code", "submitted_ts", "code"]))
