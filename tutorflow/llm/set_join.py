"""Exact joins of documents whose shingle sets are similar.

Each set's shingles are put in one order, those that few documents hold
first.  Two sets with enough in common share a shingle among the first few
(their prefix), and where it stands bounds what they can share.  Documents
of equal size whose prefixes agree in every shared shingle form a group,
and groups are compared before their members are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorflow.llm.common import by_ids, read_documents, saved, whole_text
from tutorflow.llm.components import connected_components
from tutorflow.llm.hashing import blocks, mixed, shingle_sets, text_buffers

# One shingle in so many is looked at to find the documents that may have a partner.
SAMPLE = 4
# 64-bit words of the parity pattern that bounds how far two sets differ.
LANES = 4

DIGESTS = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sampled array<bigint>"
SETS = f"id bigint, n bigint, {', '.join(f'bits{k} bigint' for k in range(LANES))}, tokens array<bigint>"


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values.view(np.int64))


def _sums(values: np.ndarray, ends: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """The values of each text combined; 0 for a text without any."""
    out = np.zeros(len(ends) - 1, np.uint64)
    some = np.flatnonzero(np.diff(ends))
    if len(some):
        out[some] = combine.reduceat(values, ends[some])
    return out.view(np.int64)


def _mapped(docs: DataFrame, shingle_words: int, schema: str, columns) -> DataFrame:
    """Rows made by ``columns`` from the ids and shingle sets of about a megabyte of texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for row, end in blocks(data, offsets):
                values, ends = shingle_sets(data, offsets[row:end + 1], shingle_words)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), *columns(values, ends)],
                                                 names=[c.split()[0] for c in schema.split(", ")])
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, schema)


def set_digests(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Size, digest and a sample of each document's shingles; a shingle is in all samples or in none."""
    def columns(values: np.ndarray, ends: np.ndarray) -> list:
        chosen = values % np.uint64(SAMPLE) == 0
        sizes = np.diff(np.concatenate([[0], np.cumsum(chosen)])[ends])
        return [pa.array(np.diff(ends)), *(pa.array(_sums(v, ends, np.add)) for v in (values, mixed(values))),
                _lists(values[chosen], sizes)]
    return _mapped(docs, shingle_words, DIGESTS, columns)


def shingle_tables(docs: DataFrame, shingle_words: int) -> DataFrame:
    """id, n, parity bits and shingles of the documents that have words, written to the shared folder.

    Each shingle turns one bit over, so two sets differ in at least as many
    shingles as their patterns differ in bits.  Of several texts of one
    doc_id the one with the largest set counts."""
    def columns(values: np.ndarray, ends: np.ndarray) -> list:
        lane, bit = (values >> np.uint64(8)) % np.uint64(LANES), np.uint64(1) << ((values >> np.uint64(16)) % np.uint64(64))
        parity = [_sums(np.where(lane == k, bit, np.uint64(0)), ends, np.bitwise_xor) for k in range(LANES)]
        return [pa.array(np.diff(ends)), *map(pa.array, parity), _lists(values, np.diff(ends))]
    rows = _mapped(docs, shingle_words, SETS, columns).filter("n > 0")
    rest = [c for c in rows.columns if c != "id"]
    return saved(rows.groupBy("id").agg(F.max(F.struct(*rest)).alias("set")).select("id", "set.*"), "join-sets")


def may_have_partner(digests: DataFrame, percent: int) -> DataFrame:
    """doc_id of the rows of ``set_digests`` that may be similar to another one.

    A set shares all but ``100 - percent`` % of its shingles with any
    partner, so it has none if its sample alone holds more that no other
    document has."""
    tokens = digests.select("doc_id", F.explode("sampled").alias("token"))
    shared = tokens.groupBy("token").count().filter("count > 1").select("token")
    held = tokens.join(shared, "token", "left_semi").groupBy("doc_id").agg(F.count("*").alias("held"))
    alone = F.size("sampled") - F.coalesce("held", F.lit(0))
    return (digests.select("doc_id", "n_shingles", "sampled").join(held, "doc_id", "left")
            .filter(alone * 100 <= (100 - percent) * F.col("n_shingles")).select("doc_id"))


def rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """id, n, token and place of the prefix of each set, without shingles that no other set holds."""
    tokens = sets.select("id", "n", F.explode("tokens").alias("token"))
    order = Window.partitionBy("id").orderBy("count", "token")
    return (tokens.join(tokens.groupBy("token").count(), "token")
            .withColumn("place", F.row_number().over(order) - 1)
            .filter((F.col("place") * 100 <= (100 - percent) * F.col("n")) & (F.col("count") > 1))
            .select("id", "n", "token", "place"))


def _renamed(frame: DataFrame, prefix: str) -> DataFrame:
    return frame.select(*[F.col(c).alias(prefix + c) for c in frame.columns])


def _within_reach(percent: int) -> Column:
    """Whether x and y can be similar, given the place of a shingle they share."""
    room = F.least(F.col("x_n") - F.col("x_place"), F.col("y_n") - F.col("y_place"))
    return room * (100 + percent) >= percent * (F.col("x_n") + F.col("y_n"))


def _few_differences(percent: int, apart: list[Column]) -> Column:
    """Whether so many differing bits leave enough in common."""
    return sum(apart[1:], apart[0]) * (100 + percent) <= (100 - percent) * (F.col("x_n") + F.col("y_n"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    x, y = (sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("tokens").alias(f"tokens_{c}")) for c in "ab")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(x, "a").join(y, "b")
            .filter(common * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def grouped(prefixes: DataFrame) -> DataFrame:
    """id, n and group: sets of one size whose prefixes agree are one group."""
    content = F.array_sort(F.collect_list(F.struct("place", "token")))
    return prefixes.groupBy("id", "n").agg(F.xxhash64("n", content).alias("group"))


def leading_pairs(prefixes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Each set with the first one of its group, and each group with the leaders of its shingles.

    The leader of a shingle is the set with the fewest rarer ones, the most
    typical of those that hold it; each range of sizes has its own."""
    heads = members.groupBy("group").agg(F.min("id").alias("head"))
    inner = members.join(heads, "group").filter("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    band = F.floor(F.ln("n") / math.log(100 / percent))
    entries = prefixes.join(heads, F.col("id") == F.col("head"), "left_semi").withColumn("band", band)
    leaders = entries.groupBy("token", "band").agg(F.min(F.struct("place", "n", "id")).alias("y")).select(
        "token", "band", F.col("y.place").alias("y_place"), F.col("y.n").alias("y_n"), F.col("y.id").alias("b"))
    outer = (entries.select(F.col("id").alias("a"), F.col("n").alias("x_n"), F.col("place").alias("x_place"), "token",
                            F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"))
             .join(leaders, ["token", "band"]).filter((F.col("a") != F.col("b")) & _within_reach(percent)).select("a", "b"))
    return inner.unionByName(outer).distinct()


def pairs_between_parts(prefixes: DataFrame, members: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """All pairs that may be similar and lie in different parts.

    ``parts`` has id and component; a set without a row there is a part of
    its own.  Groups meet through shared shingles first; only groups that
    lie in several parts and whose patterns can agree are opened."""
    lanes = range(LANES)
    placed = saved(members.join(sets.drop("n", "tokens"), "id").join(parts, "id", "left")
                   .withColumn("part", F.coalesce("component", "id")).drop("component"), "join-members")
    groups = placed.groupBy("group").agg(
        F.min("id").alias("head"), F.min("part").alias("low"), F.max("part").alias("high"),
        *[F.bit_and(f"bits{k}").alias(f"all{k}") for k in lanes], *[F.bit_or(f"bits{k}").alias(f"any{k}") for k in lanes])
    entries = prefixes.join(groups.withColumnRenamed("head", "id"), "id")
    unsettled = entries.groupBy("token").agg(F.min("low").alias("least"), F.max("high").alias("most")).filter("least < most")
    entries = saved(entries.join(unsettled.select("token"), "token", "left_semi"), "join-entries")
    apart = [F.bit_count(F.col(f"x_all{k}").bitwiseAND(F.bitwise_not(f"y_any{k}"))
                         .bitwiseOR(F.col(f"y_all{k}").bitwiseAND(F.bitwise_not(f"x_any{k}")))) for k in lanes]
    one_part = ((F.col("x_low") == F.col("x_high")) & (F.col("y_low") == F.col("y_high")) & (F.col("x_low") == F.col("y_low")))
    meeting = (_renamed(entries, "x_").join(
        _renamed(entries, "y_"), (F.col("x_token") == F.col("y_token")) & (F.col("x_group") <= F.col("y_group")) & ~one_part
        & _within_reach(percent) & _few_differences(percent, apart)).select("x_group", "y_group").distinct())
    different = [F.bit_count(F.col(f"x_bits{k}").bitwiseXOR(F.col(f"y_bits{k}"))) for k in lanes]
    return (meeting.join(_renamed(placed, "x_"), "x_group").join(_renamed(placed, "y_"), "y_group")
            .filter((F.col("x_part") != F.col("y_part")) & _few_differences(percent, different))
            .select(F.greatest("x_id", "y_id").alias("a"), F.least("x_id", "y_id").alias("b")).distinct())


def similar_documents(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of shingles (runs of
    ``shingle_words`` words, A-Z in lower case; the whole text if it is
    shorter) have a Jaccard similarity of ``percent`` % or more.
    component_id is the smallest doc_id that links lead to.  No link between
    different components is missed.  Null, empty and blank texts are linked
    with nothing.  Rows without doc_id are left out; rows that repeat a
    doc_id give one result row, of the largest set.  Other columns are ignored.

    Equal sets become one first.  Of the others only those go on whose
    sampled shingles leave room for a partner.  They are compared with the
    leaders of their shingles, which joins most groups of copies, and then
    with every set that may be similar but still lies in another component."""
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    digests = saved(set_digests(docs, shingle_words), "join-digests")
    some = digests.filter("n_shingles > 0")
    alike = ["n_shingles", "set_a", "set_b"]
    firsts = saved(some.groupBy(*alike).agg(F.min("doc_id").alias("doc_id")), "join-firsts")
    copies = saved(some.select("doc_id").join(firsts.select("doc_id"), "doc_id", "left_anti"), "join-copies")
    near = saved(may_have_partner(by_ids(some, copies, "left_anti"), percent), "join-candidates")
    sets = shingle_tables(by_ids(docs, near, "left_semi"), shingle_words)

    prefixes = saved(rare_first(sets, percent), "join-prefixes")
    members = saved(grouped(prefixes), "join-groups")
    links = saved(similar_pairs(leading_pairs(prefixes, members, percent), sets, percent), "join-links")
    parts = saved(connected_components(links), "join-parts")
    more = similar_pairs(pairs_between_parts(prefixes, members, sets, parts, percent), sets, percent)
    parts = connected_components(links.unionByName(more))

    found = (some.select("doc_id", *alike).join(firsts.withColumnRenamed("doc_id", "id"), alike).join(parts, "id", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    alone = digests.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (found.unionByName(alone).groupBy("doc_id")
            .agg(F.max(F.struct("n_shingles", (-F.col("component_id")).alias("least"))).alias("best"))
            .select("doc_id", "best.n_shingles", (-F.col("best.least")).alias("component_id")))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their shingles of three words."""
    return similar_documents(read_documents(spark, base_dir, "doc_id", "text"), shingle_words=3, percent=90)
