"""Pack documents into training sequences next to documents like them.

Documents are first put in an order in which those that share rare terms
lie together, wherever they come from.  Each task splits its part into
shards and builds a BM25 inverted index over each shard's token ids.  A
window starts with a seed document; the index returns its nearest unused
neighbours, which fill the window one after another.  The last one is cut
where the window ends, and its rest is the next seed, so windows are full.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.byte_bpe import byte_bpe
from tutorflow.llm.common import read_documents, saved, whole_text

VOCABULARY = "byte_bpe_50k.json"
# Id that ends every document.
END_ID = 0
# A shard is closed when it holds so many tokens.
SHARD_TOKENS = 500_000
# Terms drawn from each document to put it next to others that hold them.
KEYS = 3

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class Bm25Shard:
    """Inverted index of one shard: for each term the documents and their weights."""

    def __init__(self, ids: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(x) for x in ids], np.int64)
        pairs = np.repeat(np.arange(len(ids), dtype=np.int64) << 32, sizes) | np.concatenate(ids)
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.diff(first, append=len(pairs)).astype(np.float32)
        docs, terms = pairs[first] >> 32, pairs[first] & 0xFFFFFFFF
        held = np.bincount(terms)
        shared = held[terms] > 1  # a term of one document leads nowhere
        docs, terms, counts = docs[shared], terms[shared], counts[shared]
        idf = np.log1p((len(ids) - held + 0.5) / (held + 0.5))
        weights = idf[terms] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * sizes[docs] / sizes.mean()))
        self.terms, self.of_doc = terms, np.searchsorted(docs, np.arange(len(ids) + 1))
        order = np.argsort(terms, kind="stable")
        self.postings = terms[order], docs[order], weights[order].astype(float)
        self.n, self.vocabulary = len(ids), len(held)
        self._keep(np.ones(self.n, bool))

    def _keep(self, free: np.ndarray) -> None:
        """Take documents that are no longer free out of the index."""
        stay = free[self.postings[1]]
        self.postings = tuple(column[stay] for column in self.postings)
        self.held = np.bincount(self.postings[0], minlength=self.vocabulary)
        self.starts, self.left = np.cumsum(self.held) - self.held, free.sum()

    def neighbours(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Documents that are still free and share a term with the seed, nearest first."""
        if 2 * free.sum() < self.left:
            self._keep(free)
        _, docs, weights = self.postings
        terms = self.terms[self.of_doc[seed]:self.of_doc[seed + 1]]
        n = self.held[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(n) + n, n)
        at += np.arange(len(at))
        scores = np.bincount(docs[at], weights[at], self.n) * free
        near = np.flatnonzero(scores)
        return near[np.argsort(-scores[near], kind="stable")]


class Packer:
    """Fills windows of ``window`` tokens and keeps the one that is still open."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.used = window, first_sequence, 0
        self.rows: list[tuple] = []
        self.open: list[tuple] = []
        self.held: set[int] = set()  # contents of the open window

    def place(self, doc_id, ids: np.ndarray, content: int) -> None:
        start = 0
        while start < len(ids):
            length = min(len(ids) - start, self.window - self.used)
            self.open.append((doc_id, start, ids[start:start + length], len(ids)))
            self.held.add(content)
            start, self.used = start + length, self.used + length
            if self.used == self.window:
                self._close([self.window])

    def _close(self, sizes: list[int]) -> None:
        """Write the open window as sequences of the given sizes."""
        pieces, offset = self.open[::-1], 0
        for size in sizes:
            while offset < size:
                doc_id, start, ids, total = pieces.pop()
                part = ids[:size - offset]
                if len(part) < len(ids):
                    pieces.append((doc_id, start + len(part), ids[len(part):], total))
                self.rows.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), total, self.sequence, offset))
                offset += len(part)
            self.sequence, offset = self.sequence + 1, 0
        self.open, self.used, self.held = [], 0, set()

    def finish(self) -> None:
        """The last window becomes sequences whose sizes are powers of two."""
        self._close([1 << k for k in range(self.window.bit_length(), -1, -1) if self.used >> k & 1])

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=[c.split()[0] for c in PIECES.split(", ")])


def pack_shard(packer: Packer, doc_ids: list, ids: list[np.ndarray]) -> None:
    """Place every document of a shard, each after one that it resembles.

    A copy of a document that the open window holds waits for another
    window as long as anything else is left."""
    index, free = Bm25Shard(ids), np.ones(len(ids), bool)
    contents = [hash(x.tobytes()) for x in ids]
    near: Iterator[int] = iter(())
    for _ in ids:
        found = next((k for k in near if free[k] and contents[k] not in packer.held), None)
        if found is None:
            left = np.flatnonzero(free).tolist()
            found = next((k for k in left if contents[k] not in packer.held), left[0])
            near = iter(())
        window, alone = packer.sequence, not packer.open
        free[found] = False
        packer.place(doc_ids[found], ids[found], contents[found])
        if alone or packer.sequence != window:  # it starts a window, or its rest does
            near = iter(index.neighbours(found, free).tolist() if packer.open else ())


def id_type(vocabulary: str) -> type:
    """The smallest type that holds every id of a vocabulary, given as JSON text."""
    stored = json.loads(vocabulary)
    most = max([END_ID, *stored["model"]["vocab"].values(), *(t["id"] for t in stored["added_tokens"])])
    return np.uint16 if most < 1 << 16 else np.uint32


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and token ids of each row, with END_ID behind them, written to the shared folder.

    ``vocabulary`` is JSON text.  The ids of a row are one binary value of
    ``id_type`` numbers, which Spark passes on as it is, without a look at each."""
    text, kind = docs.sparkSession.sparkContext.broadcast(vocabulary), id_type(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_bpe(text.value), kind(END_ID).tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encoder.encode(t.as_py(), special=True).astype(kind).tobytes() + end for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return saved(docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "doc_id bigint, ids binary"), "packing-ids")


def stored_ids(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows of a batch, one row after another, and the rows' offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // np.dtype(kind).itemsize
    return np.frombuffer(data, kind, ends[-1])[ends[0]:], ends - ends[0]


def term_order(tokens: DataFrame, kind: type, seed: int = 23) -> np.ndarray:
    """For each of KEYS draws the place of every id in a random order that favours rare ids.

    A document's first id in such an order is its key: two documents get
    the same one the likelier, the more of their rare ids they share.  One
    count per id of the vocabulary is collected."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            if batch.num_rows:
                found = np.bincount(stored_ids(batch.column("ids"), kind)[0], minlength=len(total))
                found[:len(total)] += total
                total = found
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((row.id for row in rows), default=0) + 1)
    counts[[row.id for row in rows]] = [row.n for row in rows]
    rarity = np.where(counts > 1, np.log(counts.sum() + 1) - np.log(np.maximum(counts, 1)), 1e-9)
    waits = np.random.default_rng(seed).exponential(size=(KEYS, len(counts))) / rarity
    return np.argsort(np.argsort(waits, axis=1), axis=1).astype(np.int32)


def packed(docs: DataFrame, vocabulary: str, *, window: int = 1024) -> DataFrame:
    """The pieces of all documents and the sequences they lie in.

    ``docs`` holds doc_id and text; ``vocabulary`` is the path of a
    byte-level vocabulary that the calling process can read.  Returns one
    row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id
    and offset.  Every document ends with END_ID, so a null or empty text is
    one token.  Repeated rows are packed as often as they occur, in
    different windows where other documents are left, also rows without
    doc_id.  Other columns are ignored.  Only the last tokens of a task's rows
    make sequences shorter than ``window``, of sizes that are powers of two.

    Memory holds one shard and the longest document at a time."""
    with open(vocabulary, encoding="utf-8") as file:
        text = file.read()
    tokens, kind = encoded(docs, text), id_type(text)
    order = docs.sparkSession.sparkContext.broadcast(term_order(tokens, kind))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat, ends = stored_ids(batch.column("ids"), kind)
                keys = [np.minimum.reduceat(places[flat], ends[:-1]) for places in order.value]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, keys)], names=["doc_id", "ids", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(found, kind).astype(np.uint32))
                held += len(ids[-1])
                if held >= SHARD_TOKENS:
                    pack_shard(packer, doc_ids, ids)
                    doc_ids, ids, held = [], [], 0
                    yield packer.take()
        if ids:
            pack_shard(packer, doc_ids, ids)
        packer.finish()
        yield packer.take()

    names = [f"key{k}" for k in range(KEYS)]
    alike = (tokens.mapInArrow(keyed, "doc_id bigint, ids binary, " + ", ".join(f"{name} int" for name in names))
             .repartitionByRange(*names, F.xxhash64("doc_id")).sortWithinPartitions(*names, F.xxhash64("doc_id")))
    return alike.select("doc_id", "ids").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole corpus in sequences of 1024 tokens; vocabularies are in TOKENIZER_DIR."""
    return packed(read_documents(spark, base_dir, "doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
