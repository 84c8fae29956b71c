"""Change-feed handling: winners per key, Type-2 history and a merge
into a current table that is idempotent and independent of arrival order.

A change feed row carries a key, an operation (insert, update, delete),
the time the change happened and the time it landed.  Landing order is
not change order, and re-sent rows repeat a change id.

``merge_changes`` keeps two Parquet tables under a target folder, both
partitioned by a hash bucket of the key:

* ``changes``: every distinct change applied so far (the source of truth);
* ``current``: one row per key computed from ``changes``, including
  tombstones for deleted keys so that a bucket whose keys were all
  deleted is still rewritten.

A merge appends the batch's unseen changes, then recomputes the current
rows of the buckets the batch touched and overwrites only those buckets.
Re-running a merge, or running it again after a failure between the two
writes, gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tutorflow.operators.dedup import rank_of

OP_ORDER = ("insert", "update", "delete")


def op_rank(op: str | Column = "op") -> Column:
    return rank_of(op, OP_ORDER)


def change_order(ts: str, op: str, landed: str, change_id: str) -> Column:
    """Total order of the changes of one key: change time, operation, landing time, id."""
    return F.struct(F.col(ts).alias("ts"), op_rank(op).alias("op"),
                    F.col(landed).alias("landed"), F.col(change_id).alias("id"))


def winners(changes: DataFrame, key: str, payload: Sequence[str], *, ts: str = "changed_ts",
            op: str = "op", landed: str = "ingested_ts", change_id: str = "change_id") -> DataFrame:
    """Per key: the winning change's payload, first and last change time, count of changes.

    ``changes`` must already hold each change once.  The winner is the
    latest change by ``change_order``.  This is one aggregation with
    map-side partial results, so a key with many changes is not sent to
    one task whole.
    """
    win = F.max_by(F.struct(*[F.col(c) for c in (op, ts, *payload)]),
                   change_order(ts, op, landed, change_id)).alias("_w")
    out = changes.groupBy(key).agg(win, F.min(ts).alias("first_changed_ts"),
                                   F.count(F.lit(1)).alias("n_changes"))
    return out.select(
        key, *[F.col(f"_w.{c}").alias(c) for c in payload],
        "first_changed_ts", F.col(f"_w.{ts}").alias("last_changed_ts"), "n_changes",
        (F.col(f"_w.{op}") == F.lit("delete")).alias("is_deleted"))


def history(changes: DataFrame, key: str, *, ts: str = "changed_ts", op: str = "op",
            landed: str = "ingested_ts", change_id: str = "change_id") -> DataFrame:
    """Type-2 versions: position, validity interval and current flag per distinct change."""
    w = Window.partitionBy(key).orderBy(F.col(ts), op_rank(op), F.col(landed), F.col(change_id))
    return (changes
            .withColumn("version", F.row_number().over(w))
            .withColumn("valid_to", F.lead(ts).over(w))
            .withColumn("is_current", F.lead(change_id).over(w).isNull())
            .withColumnRenamed(ts, "valid_from"))


def bucket_of(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int")


def merge_changes(spark: SparkSession, batch: DataFrame, target: str, key: str,
                  payload: Sequence[str], n_buckets: int = 64, *, change_id: str = "change_id",
                  shape=None) -> None:
    """Merge one batch of a change feed into the tables under ``target``.

    ``shape`` turns the raw batch into the stored change rows (for
    example to normalize codes); it must be deterministic.  Only the buckets
    of the batch's keys are read.  A table keeps the number of buckets of its
    first merge; another number raises an error, as it would look for earlier
    changes in the wrong places.
    """
    layout = _read_or_none(spark, f"{target}/layout")
    if layout is None:
        spark.range(1).select(F.lit(n_buckets).alias("n_buckets")).write.mode("append").parquet(f"{target}/layout")
    elif (stored_buckets := layout.first().n_buckets) != n_buckets:
        raise ValueError(f"the table at {target} has {stored_buckets} buckets, not {n_buckets}")
    touched = sorted(r[0] for r in batch.select(bucket_of(key, n_buckets).alias("b")).distinct().collect())
    rows = batch if shape is None else shape(batch)
    rows = rows.dropDuplicates([change_id]).withColumn("bucket", bucket_of(key, n_buckets))
    changes_path, current_path = f"{target}/changes", f"{target}/current"
    existing = _read_or_none(spark, changes_path)
    if existing is not None:
        rows = rows.join(existing.filter(F.col("bucket").isin(touched)).select(change_id), change_id, "left_anti")
    # Appending first makes a replay after a failure a no-op for this step.
    rows.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(changes_path)

    if not touched:
        return
    stored = spark.read.parquet(changes_path).filter(F.col("bucket").isin(touched))
    current = winners(stored.drop("bucket"), key, payload, change_id=change_id)
    (current.withColumn("bucket", bucket_of(key, n_buckets)).hint("rebalance", "bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(current_path))


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """Live rows of the current table (tombstones removed)."""
    return (spark.read.parquet(f"{target}/current")
            .filter(~F.col("is_deleted")).drop("is_deleted", "bucket"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
