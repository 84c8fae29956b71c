"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm import line_dedup, minhash, mixing, packing, toxicity
from tutorflow.llm.common import read_documents, saved, word_count


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and whole rows in a column of their own, so that no other column can clash."""
    return docs.select(*columns, F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject.

    Repeated rows are judged alike.  Null and empty texts score low and stay."""
    model = toxicity.fit_on_labels(spark, sf_dir)
    return toxicity.with_toxicity(_with_row(docs, "text"), model, score="score").filter("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the blocks of lines that an earlier document holds.

    A document that loses its last word is dropped; n_chars follows the text.
    Rows that repeat a doc_id lose the same lines; null texts and rows
    without doc_id stay as they are."""
    cut = line_dedup.without_repeated_lines(_with_row(docs, "doc_id", "text"))
    changed = F.col("n_deleted") > 0
    kept = cut.filter(~changed | (word_count("text") > 0))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select(*[F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
                         for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows without doc_id and texts without words stay, and so do all rows of a
    doc_id that stays."""
    copies = minhash.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    A null source is one of its own; texts without words count as size 0."""
    sized = saved(docs.select("doc_id", "source", word_count().alias("size")), "mix-documents")
    plan = mixing.mix_plan(sized, mixing.ranked_weights(sized))
    mixed = mixing.repeated_by(docs.select("doc_id", "source", F.struct(*docs.columns).alias("row")), plan)
    return (mixed.filter("repeats > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "repeats")))
            .select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix's documents in sequences of 1024 tokens; copies lie in different ones where possible."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table under ``sf_dir``.

    Each stage's result is written as Parquet and read again for the next."""
    docs = read_documents(spark, sf_dir, "*")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
