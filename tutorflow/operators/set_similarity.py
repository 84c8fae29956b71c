"""Pairs of similar sets, found through their rarest items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of one group with a Jaccard similarity of ``percent`` % or more.

    ``sets`` has id (unique), part (only sets of one part are compared) and
    items, an array without repeats.  Returns a, b (a pair once) and
    similarity.

    Each set's items are put in order, those that few sets of the part hold
    first.  Two similar sets share one of the first few, and where it
    stands in both bounds what they can have in common; only the pairs that
    pass are compared in full.  Items that all sets of a part hold, like a
    given template, come last and bring no pairs."""
    sets = sets.filter(F.size("items") > 0)
    items = sets.select("part", "id", F.size("items").alias("n"), F.explode("items").alias("item"))
    held = items.groupBy("part", "item").count()
    rare_first = Window.partitionBy("id").orderBy("count", "item")
    prefix = (items.join(held, ["part", "item"]).withColumn("place", F.row_number().over(rare_first) - 1)
              .filter((F.col("place") * 100 <= (100 - percent) * F.col("n")) & (F.col("count") > 1)))
    x, y = (prefix.select("part", "item", F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("place").alias(f"place_{side}"))
            for side in "ab")
    room = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    pairs = (x.join(y, ["part", "item"])
             .filter((F.col("a") < F.col("b")) & (room * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))))
             .select("a", "b").distinct())
    full = [sets.select(F.col("id").alias(side), F.col("items").alias(f"items_{side}")) for side in "ab"]
    common = F.size(F.array_intersect("items_a", "items_b"))
    total = F.size("items_a") + F.size("items_b") - F.col("common")
    return (pairs.join(full[0], "a").join(full[1], "b").withColumn("common", common)
            .filter(F.col("common") * 100 >= percent * total).select("a", "b", (F.col("common") / total).alias("similarity")))
