"""Do the platform's tables point at rows that exist?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.session import run_folder
from tutorflow.sources.tables import read_table

# Child table, child column, parent table.
LINKS = [
    ("enrollment_log", "learner_id", "learners"),
    ("attendance", "learner_id", "learners"),
    ("submissions", "learner_id", "learners"),
    ("payments", "learner_id", "learners"),
    ("app_events", "learner_id", "learners"),
    ("learners", "referred_by", "learners"),
    ("enrollment_log", "cohort_id", "cohorts"),
    ("attendance", "cohort_id", "cohorts"),
    ("submissions", "cohort_id", "cohorts"),
    ("cohorts", "course_id", "courses"),
    ("courses", "prerequisite_id", "courses"),
    ("cohorts", "teacher_id", "teachers"),
    ("submissions", "review.reviewer_id", "teachers"),
    ("payments", "enrollment_id", "enrollment_log"),
    ("payments", "refund_of", "payments"),
]
PARENT_KEYS = {"learners": "learner_id", "cohorts": "cohort_id", "courses": "course_id", "teachers": "teacher_id",
               "enrollment_log": "enrollment_id", "payments": "payment_id"}

TABLE_LINK_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}.{column}' AS link, count(*) AS n_rows, count(*) FILTER (v IS NULL) AS n_null,
       count(*) FILTER (v IS NOT NULL AND v NOT IN (SELECT {PARENT_KEYS[parent]} FROM {parent})) AS n_broken,
       count(DISTINCT v) FILTER (v NOT IN (SELECT {PARENT_KEYS[parent]} FROM {parent})) AS n_missing
FROM (SELECT {column} AS v FROM {child})""" for child, column, parent in LINKS)


def link_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(parent, value, link, n_rows) for every value that a link holds, and a row with null link for every parent key.

    Each table is scanned once for all links that start or end in it."""
    found = []
    for name, table in tables.items():
        entries = [F.struct(F.lit(parent).alias("parent"), F.col(column).cast("bigint").alias("value"),
                            F.lit(f"{child}.{column}").alias("link"))
                   for child, column, parent in LINKS if child == name]
        if name in PARENT_KEYS:
            entries.append(F.struct(F.lit(name).alias("parent"), F.col(PARENT_KEYS[name]).cast("bigint").alias("value"),
                                    F.lit(None).cast("string").alias("link")))
        found.append(table.select(F.inline(F.array(*entries))))
    return reduce(DataFrame.unionByName, found).groupBy("parent", "value", "link").agg(F.count("*").alias("n_rows"))


def write_link_states(tables: dict[str, DataFrame], path: str) -> None:
    """Write how many rows of each link are held, null or missing below ``path``.

    The folder state=missing lists every broken value with its link and
    number of rows; the other two hold one row per link.  Links and parent
    keys meet in one aggregation, after equal values have been counted, so a
    learner with a large share of all rows costs no more than any other."""
    values = (link_values(tables).groupBy("parent", "value")
              .agg(F.bool_or(F.col("link").isNull()).alias("held"),
                   F.collect_list(F.when(F.col("link").isNotNull(), F.struct("link", "n_rows"))).alias("links")))
    state = F.when(F.col("value").isNull(), "null").when(F.col("held"), "held").otherwise("missing")
    (values.select("value", state.alias("state"), F.inline("links"))
     .groupBy("link", "state", F.when(F.col("state") == "missing", F.col("value")).alias("value"))
     .agg(F.sum("n_rows").alias("n_rows"))
     .write.partitionBy("state").parquet(path))


def read_link_states(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("link STRING, value BIGINT, n_rows BIGINT, state STRING").parquet(path)


def link_summary(states: DataFrame) -> DataFrame:
    """One row per link, those of empty tables included."""
    links = states.sparkSession.createDataFrame([(f"{child}.{column}",) for child, column, _ in LINKS], "link STRING")

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0))

    return (links.join(states, "link", "left").groupBy("link")
            .agg(rows(F.lit(True)).alias("n_rows"), rows(F.col("state") == "null").alias("n_null"),
                 rows(F.col("state") == "missing").alias("n_broken"),
                 F.count_if(F.col("state") == "missing").alias("n_missing")))


def table_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and broken values of every link between the tables; the broken values go to a table."""
    names = dict.fromkeys([name for child, _, parent in LINKS for name in (child, parent)])
    path = run_folder(spark, "table_link_audit")
    write_link_states({name: read_table(spark, base_dir, name) for name in names}, path)
    return link_summary(read_link_states(spark, path))
