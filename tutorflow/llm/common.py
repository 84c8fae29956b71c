"""Pieces that the corpus operators share: word rule, table reads, work tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.session import run_folder
from tutorflow.sources.tables import table_path

# A word is a run of characters other than space, tab, line feed,
# vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Spark's setting for removing a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null taken as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_count(column: str | Column = "text") -> Column:
    return F.regexp_count(whole_text(column), F.lit(WORD_PATTERN)).cast("bigint")


def read_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named columns of the ``documents`` table under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, "documents")).select(*columns)


def saved(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` as a work table in the shared folder and read it back.

    The written files cut the lineage: a lost executor costs only the
    tasks that read from them.  What was shuffled for the write is of no use
    after it, so Spark removes those files at once."""
    spark, path = frame.sparkSession, run_folder(frame.sparkSession, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def bucket_of(column: str, buckets: Column | int, seed: int = 0) -> Column:
    """A bucket number from a hash of the column."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(buckets) if isinstance(buckets, int) else buckets)


# Ids that are sent to every task at most, about 32 MB.
SENT_IDS = 2_000_000


def by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows whose doc_id is in ``ids`` (how="left_semi") or is not (how="left_anti").

    ``ids`` is a written table of one column doc_id.  If it is short, every
    task gets it and the rows, which may hold whole texts, stay where they
    are; if not, both sides are shuffled."""
    short = ids.limit(SENT_IDS + 1).count() <= SENT_IDS
    return rows.join(F.broadcast(ids) if short else ids, "doc_id", how)
