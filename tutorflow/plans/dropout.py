"""Which live enrollments are likely to be dropped soon?"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorflow.operators import changefeed as cf
from tutorflow.plans.enrollments import distinct_changes
from tutorflow.session import run_folder
from tutorflow.sources.tables import read_table

AS_OF = "2026-01-01 00:00:00Z"
PERIOD_DAYS = 28
PERIOD = PERIOD_DAYS * 86_400_000_000
# Past snapshots to learn from, one a period.
SNAPSHOTS = 12
MEASURES = ["present", "absent", "tried", "accepted"]
FEATURES = ["paused", "age", "unchanged", *[f"{name}_{when}" for name in MEASURES for when in ("now", "before")],
            "silent", "absent_share"]


def _micros(as_of: str) -> Column:
    return F.unix_micros(F.lit(as_of).cast("timestamp"))


def enrollment_snapshots(log: DataFrame, as_of: str) -> DataFrame:
    """Each enrollment's state at ``as_of`` (snapshot 0) and at instants whole periods before it.

    ``dropped`` tells whether it was dropped one period later; it is null for
    snapshot 0, since nothing from ``as_of`` on is read."""
    known = distinct_changes(log.filter(F.unix_micros("changed_ts") < _micros(as_of)))
    ago = {name: _micros(as_of) - F.unix_micros(name) for name in ("valid_from", "valid_to")}
    # A change is the latest one at the instants after it, up to and including the next change's.
    oldest = F.least(F.floor((ago["valid_from"] - 1) / PERIOD), F.lit(SNAPSHOTS))
    newest = F.coalesce(F.ceil(ago["valid_to"] / PERIOD), F.lit(0))
    one = Window.partitionBy("enrollment_id")
    states = (cf.history(known, "enrollment_id").withColumn("since", F.min("valid_from").over(one))
              .withColumn("oldest", oldest.cast("int")).withColumn("newest", newest.cast("int"))
              .filter(F.col("newest") <= F.col("oldest"))
              .withColumn("snapshot", F.explode(F.sequence("newest", "oldest"))))
    at = _micros(as_of) - F.col("snapshot") * F.lit(PERIOD)
    live = (F.col("op") != "delete") & F.col("status").isin("active", "paused")
    later = F.lag(F.struct(F.coalesce((F.col("op") != "delete") & (F.col("status") == "dropped"), F.lit(False)).alias("dropped")))
    return (states.withColumn("dropped", later.over(one.orderBy("snapshot"))["dropped"].cast("double")).filter(live)
            .select("enrollment_id", "learner_id", "cohort_id", "snapshot", "dropped",
                    (F.col("status") == "paused").cast("double").alias("paused"),
                    F.log1p((at - F.unix_micros("since")) / PERIOD).alias("age"),
                    F.log1p((at - F.unix_micros("valid_from")) / PERIOD).alias("unchanged")))


def recent_activity(attendance: DataFrame, submissions: DataFrame, as_of: str) -> DataFrame:
    """Lessons and homework per learner, cohort and snapshot, in the period before it and the one before that."""
    def lines(table, ts, **measures):
        period = F.floor((_micros(as_of) - 1 - F.unix_micros(ts)) / PERIOD).cast("int")
        return (table.filter(F.unix_micros(ts) < _micros(as_of))
                .select("learner_id", "cohort_id", period.alias("period"),
                        *[measures.get(name, F.lit(False)).cast("int").alias(name) for name in MEASURES]))

    here = F.col("status").isin("present", "late")
    each = (lines(attendance, "synced_ts", present=here, absent=F.col("status") == "absent")
            .unionByName(lines(submissions, "submitted_ts", tried=F.lit(True),
                               accepted=F.coalesce(F.col("verdict") == "accepted", F.lit(False))))
            .filter(F.col("period") <= SNAPSHOTS + 1)
            .groupBy("learner_id", "cohort_id", "period").agg(*[F.sum(name).alias(name) for name in MEASURES]))
    spread = each.withColumn("age", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("snapshot", F.col("period") - F.col("age"))
    return spread.groupBy("learner_id", "cohort_id", "snapshot").agg(
        *[F.sum(F.when(F.col("age") == age, F.col(name)).otherwise(0)).alias(f"{name}_{when}")
          for name in MEASURES for age, when in enumerate(("now", "before"))])


def dropout_risks(log: DataFrame, attendance: DataFrame, submissions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Chance that each enrollment live at ``as_of`` is dropped within the following four weeks.

    A logistic regression learns it from the enrollments live at earlier
    instants and what became of them by ``as_of``.  Where none or all of those
    were dropped, every enrollment gets their share."""
    counts = [f"{name}_{when}" for name in MEASURES for when in ("now", "before")]
    rows = (enrollment_snapshots(log, as_of)
            .join(recent_activity(attendance, submissions, as_of), ["learner_id", "cohort_id", "snapshot"], "left")
            .fillna(0, counts)
            .withColumn("silent", (F.col("present_now") + F.col("tried_now") == 0).cast("double"))
            .withColumn("absent_share", F.col("absent_now") / (F.col("absent_now") + F.col("present_now") + 1)))
    path = run_folder(log.sparkSession, "dropout_risks")
    rows.write.parquet(path)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(log.sparkSession.read.schema(rows.schema).parquet(path))
    past, now = rows.filter(F.col("snapshot") > 0), rows.filter(F.col("snapshot") == 0)
    n, dropped = past.agg(F.count("*"), F.coalesce(F.sum("dropped"), F.lit(0.0))).first()
    if 0 < dropped < n:
        model = LogisticRegression(labelCol="dropped", regParam=1e-4).fit(past)
        scored = model.transform(now).withColumn("risk", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("risk", F.lit((dropped + 0.5) / (n + 1)))
    return scored.select("enrollment_id", "learner_id", "cohort_id", "risk")


def dropout_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of every live enrollment to be dropped within four weeks."""
    return dropout_risks(*[read_table(spark, base_dir, name) for name in ("enrollment_log", "attendance", "submissions")])
