"""Align the tokens of two vocabularies over a corpus and count which stand for which.

Both cut the same bytes.  Where tokens of both end together, a group ends.
Most groups hold one token of each: those are counted in one number per id
of the first vocabulary, since the other id follows from the bytes.  Only
the pairs of the irregular groups are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.byte_bpe import byte_bpe
from tutorflow.llm.common import read_documents, saved, whole_text
from tutorflow.llm.hashing import blocks, text_buffers

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "plain array<int>, plain_times array<int>, pairs array<bigint>, pair_times array<int>")


class Aligner:
    """The two vocabularies and, for each id of the first, the id of the second with the same bytes (or -1)."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a = byte_bpe(byte_vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = self.a.token_bytes
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.n_b = len(self.b_bytes)
        by_bytes = {token: k for k, token in reversed(list(enumerate(self.b_bytes)))}
        self.same = np.array([by_bytes.get(token, -1) for token in self.a_bytes], np.int64)
        self._sizes = [np.array([len(token) for token in side], np.int64) for side in (self.a_bytes, self.b_bytes)]
        self._joined = [pa.array(side, pa.large_binary()) for side in (self.a_bytes, self.b_bytes)]
        # Each id as text, followed by what separates it from the next one in its group or after it.
        self._written = np.array([f"{k}{mark}".encode() for n, marks in ((len(self.a_bytes), ",|"), (self.n_b, ",;"))
                                  for k in range(n) for mark in marks])

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text behind a space in both vocabularies; none where a vocabulary changes its bytes."""
        # One vocabulary after the other, as each fills the processor's cache.
        a = [self.a.encode(" " + text).astype(np.int64) for text in texts]
        b = [np.array(self.b.encode(text), np.int64) for text in texts]
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if not all(self._spells(side, ids[k], whole) for side, ids in enumerate((a, b))):
                a[k] = b[k] = np.zeros(0, np.int64)
        return a, b

    def _spells(self, side: int, ids: np.ndarray, whole: bytes) -> bool:
        """Whether the bytes of these tokens, joined, are ``whole``."""
        if self._sizes[side][ids].sum() != len(whole):
            return False
        data = self._joined[side].take(pa.array(ids)).buffers()[2]
        return data.slice(0, len(whole)).equals(pa.py_buffer(whole))

    def aligned(self, texts: list[str]) -> list[pa.Array]:
        """For each text the columns of ``ALIGNED`` after doc_id."""
        ids = self.tokens(texts)
        n_a, n_b = (np.array([len(x) for x in side]) for side in ids)
        # In both vocabularies a token ends with each text, so the texts are cut as if they were one.
        a, b = map(np.concatenate, ids)
        a_ends, b_ends = (np.cumsum(sizes[x]) for sizes, x in zip(self._sizes, (a, b)))
        cut_a, cut_b = np.zeros((2, a_ends.max(initial=0) + 1), bool)
        cut_a[a_ends] = cut_b[b_ends] = True
        ends = np.flatnonzero(cut_a | cut_b)
        in_a, in_b = cut_a[ends], cut_b[ends]
        at_a, at_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        link_a, link_b, row = a[at_a], b[at_b], np.repeat(np.arange(len(texts)), n_a)[at_a]
        # A group of one token each is a link that starts and ends where groups do.
        closed = in_a & in_b
        plain = closed & np.concatenate([[True], closed[:-1]]) & (self.same[link_a] == link_b)
        codes = self._group_codes(a, b, cut_b[a_ends], cut_a[b_ends])
        groups = [self._written[x].tobytes().translate(None, b"\0")[:-1].decode() for x in np.split(codes, np.cumsum(n_a + n_b)[:-1])]
        return [*(pa.array(n, pa.int64()) for n in (n_a, n_b, *(np.bincount(x, minlength=len(texts)) for x in (row[closed], row)))),
                pa.array(groups, pa.string()), *_counted(row[plain], link_a[plain], len(texts), np.int32),
                *_counted(row[~plain], link_a[~plain] * self.n_b + link_b[~plain], len(texts), np.int64)]

    def _group_codes(self, a, b, closing_a, closing_b) -> np.ndarray:
        """What to write for ``a1,a2|b1;a3|b2``: the ids of each group, in order; ``closing`` marks a group's last ones."""
        a_group, b_group = np.cumsum(closing_a) - closing_a, np.cumsum(closing_b) - closing_b
        a_until, b_before = np.flatnonzero(closing_a) + 1, np.concatenate([[0], np.flatnonzero(closing_b) + 1])
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + b_before[a_group]] = 2 * a + closing_a
        codes[np.arange(len(b)) + a_until[b_group]] = 2 * (len(self.a_bytes) + b) + closing_b
        return codes


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The aligner of two vocabularies, made once in each process."""
    return Aligner(byte_vocabulary, piece_model)


def _counted(rows: np.ndarray, ids: np.ndarray, n_rows: int, kind: type) -> list[pa.Array]:
    """For each row a list of its different ids and one of how often each comes."""
    span = int(ids.max(initial=0)) + 1
    found, times = np.unique(rows * span + ids, return_counts=True)
    ends = np.searchsorted(found, np.arange(n_rows + 1) * span).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, x) for x in ((found % span).astype(kind), times.astype(np.int32))]


def aligned_documents(docs: DataFrame, vocabularies) -> DataFrame:
    """Per row of ``docs``: counts of tokens, groups and links, the groups' ids, and its links counted by pair.

    ``vocabularies`` is a broadcast pair: the JSON text of a byte-level
    vocabulary and the bytes of a sentencepiece model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = aligner(*vocabularies.value)
        for batch in batches:
            offsets = text_buffers(batch.column("text"))[1]
            for row, end in blocks(None, offsets):
                texts = batch.column("text").slice(row, end - row).to_pylist()
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), *made.aligned(texts)],
                                                 names=[c.split()[0] for c in ALIGNED.split(", ")])
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, ALIGNED)


def plain_counts(aligned: DataFrame, n_ids: int) -> DataFrame:
    """How often each id is the only one of its group: a and times, summed in one vector per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids, np.int64)
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("plain", "plain_times"))
            total += np.bincount(ids, times, n_ids).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["a", "times"])
    return (aligned.select("plain", "plain_times").mapInArrow(run, "a bigint, times bigint")
            .groupBy("a").agg(F.sum("times").alias("times")))


def token_links(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per document how its tokens in two vocabularies are linked, and how common those links are.

    The arguments after ``docs`` (doc_id, text) are paths that the calling
    process can read.  Tokens are linked where their bytes overlap; a pair's
    count is the number of its links in all documents.  Returns doc_id, n_a,
    n_b, n_groups, n_links, n_best (links whose count is the highest of their
    second id, ties included), count_sum (over links) and groups_sha256 (of
    the groups' ids; '' without tokens).

    Null and empty texts have no tokens, nor have texts whose bytes a
    vocabulary changes.  Repeated rows count as often as they occur, also
    rows without doc_id; other columns are ignored.  What is collected is
    one count per id of a vocabulary, whatever the size of the corpus."""
    spark = docs.sparkSession
    with open(byte_vocabulary, encoding="utf-8") as first, open(piece_model, "rb") as second:
        files = first.read(), second.read()
    made = aligner(*files)
    same, n_a, n_b = made.same, len(made.a_bytes), made.n_b
    aligned = aligned_documents(docs, spark.sparkContext.broadcast(files))
    aligned = saved(aligned.withColumn("groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
                    .withColumn("row", F.monotonically_increasing_id()), "token-groups")

    irregular = aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("x")).select(
        "row", F.col("x.pairs").alias("pair"), F.col("x.pair_times").alias("times"))
    ids = spark.createDataFrame([(a, int(b)) for a, b in enumerate(same.tolist()) if b >= 0], "a bigint, b bigint")
    plain = plain_counts(aligned, n_a).join(F.broadcast(ids), "a").select((F.col("a") * n_b + F.col("b")).alias("pair"), "times")
    counts = saved(irregular.select("pair", "times").unionByName(plain).groupBy("pair").agg(F.sum("times").alias("count")),
                   "token-pairs")
    # At most one row for each id of a vocabulary.
    highest = counts.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("count").alias("highest"))
    known = (counts.withColumn("a", F.floor(F.col("pair") / n_b)).join(F.broadcast(ids), "a")
             .filter(F.col("pair") == F.col("a") * n_b + F.col("b")).join(F.broadcast(highest), "b").select("a", "count", "highest"))
    total, best = np.zeros(n_a, np.int64), np.zeros(n_a, np.int64)
    for a, count, most in known.collect():
        total[a], best[a] = count, count == most
    vectors = spark.sparkContext.broadcast((total, best))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("plain", "plain_times"))
            ends = np.concatenate([[0], np.cumsum(batch.column("plain").value_lengths().to_numpy(zero_copy_only=False))])
            found = [pa.array(np.diff(np.concatenate([[0], np.cumsum(vector[ids] * times)])[ends])) for vector in vectors.value]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *found], names=["row", "count_sum", "n_best"])

    easy = aligned.select("row", "plain", "plain_times").mapInArrow(sums, "row bigint, count_sum bigint, n_best bigint")
    rated = counts.withColumn("b", F.col("pair") % n_b).join(F.broadcast(highest), "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    hard = irregular.join(rated, "pair").select(
        "row", (F.col("times") * F.col("count")).alias("count_sum"), (F.col("times") * F.col("best")).alias("n_best"))
    summed = easy.unionByName(hard).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.join(summed, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                              F.col("groups").alias("groups_sha256"))


def corpus_token_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between the tokens of two public vocabularies over the corpus; their files are in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_links(read_documents(spark, base_dir, "doc_id", "text"),
                       os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
