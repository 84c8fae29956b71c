"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is reduced to 128 minima.  Groups of
minima (bands) that agree make candidates; the two lowest bits of every
minimum, packed into four numbers, estimate a candidate's similarity by
counting bits; the links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.common import by_ids, read_documents, saved, whole_text
from tutorflow.llm.components import connected_components
from tutorflow.llm.hashing import blocks, mixed, shingle_sets, text_buffers
from tutorflow.llm.set_join import grouped, pairs_between_parts, rare_first, shingle_tables, similar_pairs

HASHES, ROWS = 128, 4
# Five standard errors of the estimate below the wanted similarity.
SLACK = 0.22

_random = np.random.default_rng(71)
_FACTORS = _random.integers(1, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
_TERMS = _random.integers(0, 2**64, HASHES, dtype=np.uint64)

SKETCH = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
          "low array<bigint>, high array<bigint>, bands array<bigint>")


def minima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts' minima under each hash function; sets must not be empty."""
    out = np.empty((len(offsets) - 1, HASHES), np.uint64)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _TERMS[k], offsets[:-1])
    return out


def _sketches(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    data, offsets = text_buffers(batch.column("text"))
    for row, end in blocks(data, offsets):
        values, ends = shingle_sets(data, offsets[row:end + 1], size)
        n = np.diff(ends)
        some = np.flatnonzero(n)
        low, high = (np.zeros((end - row, 2), np.int64) for _ in range(2))
        bands = np.zeros((end - row, HASHES // ROWS), np.int64)
        sums = np.zeros((2, end - row), np.uint64)
        if len(some):
            at = np.append(ends[:-1][some], len(values))
            least = mixed(minima(values, at))
            for out, bit in ((low, 1), (high, 2)):
                out[some] = np.packbits((least & np.uint64(bit)) > 0, axis=1).view(np.int64)
            grouped = (least.reshape(len(some), -1, ROWS) * _FACTORS[:ROWS]).sum(axis=2, dtype=np.uint64)
            bands[some] = mixed(grouped + np.arange(HASHES // ROWS, dtype=np.uint64)).view(np.int64)
            sums[0, some] = np.add.reduceat(values, at[:-1])
            sums[1, some] = np.add.reduceat(mixed(values), at[:-1])
        lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                 for x in (low, high, bands)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").slice(row, end - row), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums), *lists],
            names=["doc_id", "n_shingles", "set_a", "set_b", "low", "high", "bands"])


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, set digest, packed low bits and band keys of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sketches(batch, shingle_words)
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, SKETCH)


def estimated_similarity() -> Column:
    """Similarity of rows that carry low/high and other_low/other_high.

    A minimum's two bits agree by chance in one pair of four; the estimate
    takes that share out."""
    def planes(i: int) -> Column:
        return F.bit_count(F.col("low")[i].bitwiseXOR(F.col("other_low")[i])
                           .bitwiseOR(F.col("high")[i].bitwiseXOR(F.col("other_high")[i])))
    return 1 - (planes(0) + planes(1)) / F.lit(HASHES * 0.75)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    both = (pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [text_buffers(batch.column(name)) for name in ("text_a", "text_b")]
            linked = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                x, y = (shingle_sets(data, offsets[row:row + 2], shingle_words)[0] for data, offsets in sides)
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked[row] = 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return both.mapInArrow(check, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of shingles (runs of
    ``shingle_words`` words, A-Z in lower case) have a Jaccard similarity of
    ``percent`` % or more.  component_id is the smallest doc_id that links
    lead to; that document is kept.  Texts without words are linked with
    nothing.  Rows without doc_id are left out; repeated rows of one doc_id
    give one result row, as long as their texts agree.  Other columns are
    ignored.

    Documents with equal sets first become one.  In each band's bucket every
    document is then compared with the bucket's first one: a large group of
    copies costs as many comparisons as it has members.  Where that leaves
    a bucket in several components, its documents are compared again if
    they also share a rare shingle, as similar ones must; texts that only
    share a template do not meet."""
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    rows = saved(sketches(docs, shingle_words), "minhash-sketches")
    some = rows.filter("n_shingles > 0")
    equal = saved(some.groupBy("n_shingles", "set_a", "set_b")
                  .agg(F.min(F.struct("doc_id", "low", "high", "bands")).alias("first")), "minhash-sets")
    firsts = equal.select("first.*")
    bits = firsts.select("doc_id", "low", "high")
    buckets = saved(firsts.select("doc_id", F.explode("bands").alias("band"))
                    .join(firsts.select(F.explode("bands").alias("band")).groupBy("band").count()
                          .filter("count > 1").select("band"), "band"), "minhash-buckets")

    def likely(pairs: DataFrame) -> DataFrame:
        other = bits.withColumnsRenamed({"doc_id": "b", "low": "other_low", "high": "other_high"})
        return (pairs.join(bits.withColumnRenamed("doc_id", "a"), "a").join(other, "b")
                .filter(estimated_similarity() >= percent / 100 - SLACK).select("a", "b"))

    lead = buckets.groupBy("band").agg(F.min("doc_id").alias("b"))
    near = likely(buckets.join(lead, "band").filter("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct())
    links = saved(confirmed(near, docs, shingle_words, percent), "minhash-links")
    parts = saved(connected_components(links), "minhash-parts")

    placed = (buckets.join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("band", "doc_id", F.coalesce("component", "doc_id").alias("part")))
    unsettled = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    open_ = saved(placed.join(unsettled.select("band"), "band").select("doc_id").distinct(), "minhash-open")
    sets = shingle_tables(by_ids(docs, open_, "left_semi"), shingle_words)
    prefixes = saved(rare_first(sets, percent), "minhash-prefixes")
    more = similar_pairs(pairs_between_parts(prefixes, saved(grouped(prefixes), "minhash-groups"), sets, parts, percent),
                         sets, percent)
    groups = connected_components(links.unionByName(more))

    found = (some.select("doc_id", "n_shingles", "set_a", "set_b")
             .join(equal.select("n_shingles", "set_a", "set_b", F.col("first.doc_id").alias("id")), ["n_shingles", "set_a", "set_b"])
             .join(groups, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    alone = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (found.unionByName(alone).groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus, on shingles of four words."""
    return near_duplicates(read_documents(spark, base_dir, "doc_id", "text"), shingle_words=4)
