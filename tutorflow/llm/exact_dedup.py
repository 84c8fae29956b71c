"""Exact de-duplication of a stream of documents.

The stream's state lives on disk (RocksDB) and never expires: for each
digest of a text it keeps the document that stays, where its text lies and
how many documents had that digest.  Where a digest was hit more than once
the full texts are compared, so two texts that only share a digest are
told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.common import saved, whole_text
from tutorflow.session import run_folder
from tutorflow.sources.tables import table_path

# State on disk; a store is closed after each batch, so its files don't pile up on the executors.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def digest_state(stream: DataFrame, *, digest=text_digest) -> DataFrame:
    """What the stream's state holds of each digest.

    ``stream`` is a streaming DataFrame with doc_id and text and, where the
    source has files, their ``locator``.  Returns digest, keep_id (the largest
    doc_id), locator (of that document) and group_size.  The state's changes are
    written after every micro-batch; a later change of a digest replaces the
    earlier one."""
    spark = stream.sparkSession
    folder = run_folder(spark, "exact-dedup")
    place = F.col("locator") if "locator" in stream.columns else F.lit(None).cast("string")
    held = (stream.select(digest(whole_text()).alias("digest"), F.struct("doc_id", place.alias("locator")).alias("row"))
            .groupBy("digest").agg(F.max("row").alias("row"), F.count("*").alias("group_size")))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    before = {name: spark.conf.get(name) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (held.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).foreachBatch(write).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    schema = "digest string, row struct<doc_id: bigint, locator: string>, group_size bigint, batch int"
    changes = spark.read.schema(schema).parquet(f"{folder}/changes")
    return (changes.groupBy("digest").agg(F.max("row").alias("row"), F.max("group_size").alias("group_size"))
            .select("digest", F.col("row.doc_id").alias("keep_id"), "row.locator", "group_size"))


def exact_duplicates(docs: DataFrame, state: DataFrame, *, digest=text_digest) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``state`` comes from ``digest_state`` over the same rows.  Null counts as
    the empty text.  Of equal texts the largest doc_id stays; repeated rows
    count each.  A row without doc_id is dropped if its text also has a row with
    one.  Other columns are ignored; an empty table gives an empty result.

    Texts are compared in full by the smallest and largest text of each digest,
    which partial aggregation brings down to one row per task and digest.  Texts
    of a digest that isn't one text are grouped by the texts themselves."""
    text = whole_text()
    hits = saved(state.filter("group_size > 1").select("digest", "keep_id", "group_size"), "exact-hits")
    rows = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))
    compared = (rows.groupBy("digest")
                .agg(F.min("text").alias("least"), F.max("text").alias("most")).filter("least <> most").select("digest"))
    mixed = saved(compared, "exact-mixed").withColumn("is_mixed", F.lit(True))
    ids = docs.select("doc_id", digest(text).alias("digest"), F.sha2(text, 256).alias("text_sha256"))
    found = (ids.join(hits.join(mixed, "digest", "left"), "digest", "left").filter("is_mixed is null")
             .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                     F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256"))
    apart = rows.join(mixed, "digest").select("doc_id", "text")
    groups = apart.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    rest = apart.join(groups, "text").select("doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
    return found.unionByName(rest).select("doc_id", "keep_id", "group_size",
                                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates of the corpus, its files read as a stream.

    The stream takes the table by a pattern, which fits a folder of files as
    well as a single file."""
    path = table_path(base_dir, "documents")
    docs = spark.read.parquet(path)
    stream = spark.readStream.schema(docs.schema).parquet(f"{path[:-1]}[{path[-1]}]").select(
        "doc_id", "text", F.col("_metadata.file_path").alias("locator"))
    return exact_duplicates(docs, digest_state(stream))
