"""Mix the sources of a corpus to target weights.

Every source gets a share of the mix in proportion to its weight, but no
source is repeated more than ``max_epochs`` times: a source that would be
is held at that size and what it leaves over goes to the others by
weight, again and again until no target is too large (water-filling).
Whole repetitions take every document of a source; the fraction that
remains is drawn in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorflow.llm.common import read_documents, saved, word_count

# Documents of one source that are put in order together when the last
# fraction is drawn; larger sources are split into more bins.
BIN_ROWS = 50_000


def capped_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Target size of each source; the targets add up to all sizes.

    ``sources`` has one row per source: source, weight, source_size.
    Each pass of the loop is one aggregate over that table; only two
    sums come back.  The common level (size per unit of weight) can only
    rise, so the loop ends when no further source reaches its cap."""
    capacity = F.col("source_size") * F.lit(float(max_epochs))
    level, held = 0.0, -1
    while True:
        full = capacity <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("total"), F.count_if(full).alias("held"),
            F.sum(F.when(full, capacity)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if row["held"] == held or not row["weight"]:
            break
        held, level = row["held"], ((row["total"] or 0) - (row["taken"] or 0.0)) / row["weight"]
    wanted = capacity if row["total"] and not row["weight"] else F.least(capacity, F.col("weight") * F.lit(level))
    return sources.withColumn("target", wanted)


def mix_plan(docs: DataFrame, weights: DataFrame, *, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The rule by which each source's documents are repeated, one row per source.

    ``docs`` holds doc_id, source and size (words); ``weights`` holds
    source and weight, one row per source.  Other columns are ignored.  A
    null source is a source of its own, a null size counts as 0, a source
    without a weight is not taken, and an empty table gives no rows.

    Whole repetitions take every document.  For the fraction, documents
    stand in a seeded random order: those up to ``last_draw`` in bin
    ``last_bin`` and all of the bins before are taken once more, and so is
    the document ``filler`` if its size fills most of the gap that is left.
    The bins' sizes are summed first, so only the bin in which the target
    is reached has to be sorted, however large the source is."""
    rows = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
    per_source = (rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
                  .join(weights.select(F.col("source").alias("w_source"), "weight"),
                        F.col("source").eqNullSafe(F.col("w_source")), "left")
                  .select("source", "source_size", "n_docs", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")))
    some = F.col("source_size") > 0
    plan = saved(capped_targets(saved(per_source, "mix-sources"), max_epochs)
                 .withColumn("whole", F.when(some, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
                 .withColumn("room", F.col("target") - F.col("whole") * F.col("source_size"))
                 .withColumn("bins", F.ceil(F.col("n_docs") / BIN_ROWS))
                 .select("source", "source_size", "target", "whole", "room", "bins"), "mix-targets")

    drawn = (rows.join(plan.select(F.col("source").alias("p_source"), "room", "bins"),
                       F.col("source").eqNullSafe(F.col("p_source")))
             .select("source", "doc_id", "size", "room", _draw(seed).alias("draw"), F.pmod(_draw(seed), "bins").alias("bin")))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    reached = (drawn.groupBy("source", "bin", "room").agg(F.sum("size").alias("bin_size"))
               .withColumn("earlier", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
               .filter((F.col("earlier") <= F.col("room")) & (F.col("room") < F.col("earlier") + F.col("bin_size")))
               .select(F.col("source").alias("r_source"), F.col("bin").alias("last_bin"),
                       (F.col("room") - F.col("earlier")).alias("gap")))
    in_order = (Window.partitionBy("source").orderBy("draw", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fits = F.col("so_far") <= F.col("gap")
    last = (drawn.join(reached, F.col("source").eqNullSafe(F.col("r_source")) & (F.col("bin") == F.col("last_bin")))
            .withColumn("so_far", F.sum("size").over(in_order))
            .withColumn("left", F.col("gap") - F.coalesce(F.max(F.when(fits, F.col("so_far")))
                                                          .over(Window.partitionBy("source")), F.lit(0)))
            .groupBy(F.col("source").alias("r_source"), "last_bin", "left")
            .agg(F.max(F.when(fits, F.col("draw"))).alias("last_draw"),
                 F.min(F.when(~fits, F.struct(F.abs(F.col("size") - F.col("left")).alias("miss"), "doc_id"))).alias("next"))
            .select("r_source", "last_bin", "last_draw",
                    F.when(F.col("next.miss") < F.col("left"), F.col("next.doc_id")).alias("filler")))
    return saved(plan.join(last, F.col("source").eqNullSafe(F.col("r_source")), "left").drop("r_source", "room"), "mix-plan")


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def repeated_by(docs: DataFrame, plan: DataFrame, *, seed: int = 17) -> DataFrame:
    """``docs`` with source_size, target and repeats, how often the mix takes each row.

    The plan has a row per source, so the documents stay where they are as
    long as the list of sources is short enough to be sent to every task."""
    rule = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in plan.columns])
    position = F.pmod(_draw(seed), F.col("_mix_bins"))
    more = ((position < F.col("_mix_last_bin"))
            | ((position == F.col("_mix_last_bin")) & (_draw(seed) <= F.col("_mix_last_draw")))
            | (F.col("doc_id") == F.col("_mix_filler")))
    joined = docs.join(rule, F.col("source").eqNullSafe(F.col("_mix_source")), "left")
    return joined.withColumns({
        "source_size": F.col("_mix_source_size"), "target": F.col("_mix_target"),
        "repeats": F.coalesce("_mix_whole", F.lit(0)) + F.coalesce(more, F.lit(False)).cast("int"),
    }).drop(*rule.columns)


def ranked_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights dealt out in turn to the sources in code-point order, null last.

    The list of sources is one row per source after the aggregate, a
    catalogue and not the documents."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return docs.groupBy("source").agg(F.lit(1).alias("one")).select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the corpus."""
    docs = read_documents(spark, base_dir, "doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    sized = saved(sized, "mix-documents")
    mixed = repeated_by(sized, mix_plan(sized, ranked_weights(sized)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
