"""Remove passages that an earlier document already holds, byte by byte.

Every passage of 50 bytes contains a mark: a 20-byte string whose hash is the
least among its neighbours (winnowing), so equal passages have equal marks.
A mark's surroundings reach as far as any passage around it can.  Surroundings
equal to those in an earlier document are repeated whole, which their hashes
tell; copies therefore shrink to their first holder before anything is
shuffled.  Marks that keep several different surroundings are compared by
text: the suffixes of these pieces are put in order, and the nearest earlier
document in that order tells which passages are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.common import read_documents, saved, whole_text
from tutorflow.llm.hashing import _Tables, mixed

# Bytes of a document looked at together; longer ones are taken in overlapping parts.
PART_BYTES = 1 << 20
# Marks that a task gathers before it sends their first holders on.
BLOCK_MARKS = 500_000
# Bytes of text whose marks are compared together.
BUCKET_BYTES = 16 << 20
# Surroundings of one mark that are compared together; passages of more crowded
# marks are spread by their own content.
CROWD = 5000

_CODE = np.random.default_rng(99).integers(1, 2**64, 256, dtype=np.uint64)
# What is known of a mark: hashes of its surroundings and of itself, and where the surroundings lie.
_MARK = {"context": np.uint64, "hash": np.uint32, "doc_id": np.int64, "start": np.int32, "size": np.int16}
_SPAN = {"doc_id": np.int64, "start": np.int32, "end": np.int32}
SETTLED, COMPARE, CROWDED = 0, 1, 2


def _extremes(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Least or greatest of each ``width`` neighbours, by doubling."""
    out, reach = values, 1
    while reach * 2 <= width:
        out, reach = pick(out[:-reach], out[reach:]), reach * 2
    return pick(out[:len(values) - width + 1], out[width - reach:width - reach + len(values) - width + 1])


def marks(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the marks, start and end of their surroundings, and the hashes of these.

    Every ``length`` bytes hold one mark or more."""
    size = length * 2 // 5
    _Tables.reach(len(text) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODE[np.frombuffer(text, np.uint8)] * _Tables.up[:len(text)])])
    hashes = mixed((sums[size:] - sums[:-size]) * _Tables.down[:len(text) - size + 1])
    width = length - size + 1
    least = _extremes(hashes, width, np.minimum)
    ends = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_extremes(np.concatenate([ends, least, ends]), width, np.maximum) == hashes)
    start, end = np.maximum(at + size - length, 0), np.minimum(at + length, len(text))
    contexts = mixed((sums[end] - sums[start]) * _Tables.down[start] + ((end - start) * length + at - start).astype(np.uint64))
    return hashes[at], start, end, contexts


def united(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each owner with those that overlap or touch made one, in order."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order].astype(np.int64), end[order].astype(np.int64)
    rank = np.cumsum(np.diff(owner, prepend=owner[0]) != 0) << 32
    reach = np.maximum.accumulate(rank + end)
    first = np.flatnonzero(np.concatenate([[True], (rank + start)[1:] > reach[:-1]]))
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], start[first], reach[last] - rank[last]


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """For rows in order of ``keys``, the index of the first row with the same keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def repeated_suffixes(pieces: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place of every suffix whose longest previous factor has ``length`` bytes or more.

    Suffixes stand in order of their first ``length`` bytes, equal ones in
    order of their documents: the nearest earlier document that shares so
    many bytes is in the same run, and the run's first row tells if there is one."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    counts = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), counts)
    if not len(piece):
        return piece, piece
    place = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    found = np.lib.stride_tricks.sliding_window_view(flat, length)[(np.cumsum(sizes) - sizes)[piece] + place]
    padded = np.zeros((len(piece), -(-length // 8) * 8), np.uint8)
    padded[:, :length] = found
    words = padded.view(">u8").astype(np.uint64).T
    order = np.lexsort((docs[piece], *words[::-1]))
    owner = docs[piece][order]
    later = order[owner > owner[_firsts(*(w[order] for w in words))]]
    return piece[later], place[later]


def _packed(values: np.ndarray, kind: type) -> bytes:
    """The values byte by byte: first the lowest byte of all, then the next, so bytes that hardly vary compress away."""
    return np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _unpacked(blobs: Iterable[bytes], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(width, -1).T).view(kind).ravel() for b in blobs if b]
    return np.concatenate([np.zeros(0, kind), *parts])


def _blobs(bucket: np.ndarray, columns: dict[str, np.ndarray], spans: tuple, turn: int) -> pa.RecordBatch:
    """One row for each bucket with its marks; the spans go with one of them, each time another."""
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first[1:], len(order))
    out = {"bucket": pa.array(numbers.astype(np.int32))}
    for name, kind in _MARK.items():
        values = columns[name][order]
        out[name] = pa.array([_packed(values[a:b], kind) for a, b in zip(first, ends)], pa.binary())
    for (name, kind), values in zip(_SPAN.items(), spans):
        out[f"span_{name}"] = pa.array([_packed(values, kind) if k == turn % len(numbers) else b"" for k in range(len(numbers))], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def _settle(rows: pd.DataFrame, crowd: int) -> pd.DataFrame:
    """Of the marks of one bucket: spans that are repeated for sure, and pieces to compare by text."""
    context, hashes, docs, start, size = (_unpacked(rows[name], kind) for name, kind in _MARK.items())
    order = np.lexsort((docs, context, hashes))
    context, hashes, docs, start, size = context[order], hashes[order], docs[order], start[order], size[order]
    later = docs > docs[_firsts(hashes, context)]
    known = [_unpacked(rows[f"span_{name}"], kind) for name, kind in _SPAN.items()]
    spans = united(*(np.concatenate([a, b[later]]) for a, b in zip(known, (docs, start, start + size))))

    hashes, docs, start, size = hashes[~later], docs[~later], start[~later], size[~later]
    run = _firsts(hashes)
    firsts, group, counts = np.unique(run, return_inverse=True, return_counts=True)
    several = np.zeros(len(firsts), bool)
    several[group[docs != docs[run]]] = True
    open_ = several[group]
    kind = np.where(counts[group][open_] > crowd, CROWDED, COMPARE)
    key = hashes[open_].astype(np.int64) << 31 | int(rows["bucket"].iloc[0])
    settled = pd.DataFrame({"doc_id": spans[0], "start": spans[1], "end": spans[2], "kind": SETTLED, "key": 0})
    asked = pd.DataFrame({"doc_id": docs[open_], "start": start[open_], "end": start[open_] + size[open_], "kind": kind, "key": key})
    return pd.concat([settled, asked])


def _content_key(passage: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(passage, digest_size=8).digest(), "little", signed=True)


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", whole_text().cast("binary").alias("text"))


def repeated_passages(docs: DataFrame, *, length: int = 50, crowd: int = CROWD) -> DataFrame:
    """doc_id and spans (start and end in bytes; they may overlap) of what an earlier document holds.

    Rows without doc_id are left out; rows of equal doc_id don't count as
    earlier.  Null is empty text."""
    texts = _keyed_texts(docs.filter("doc_id is not null"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, turn = [], 0, 0

        def block() -> pa.RecordBatch:
            hashes, start, end, context, owner = (np.concatenate(c) for c in zip(*held))
            order = np.lexsort((owner, context))
            later = np.zeros(len(order), bool)
            later[order] = owner[order] > owner[order][_firsts(context[order])]
            stay = ~later
            columns = {"context": context[stay], "hash": hashes[stay] >> np.uint64(32), "doc_id": owner[stay],
                       "start": start[stay], "size": (end - start)[stay]}
            bucket = (hashes[stay] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
            return _blobs(bucket, columns, united(owner[later], start[later], end[later]), turn)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                for at in range(0, len(text) - length + 1, PART_BYTES):
                    hashes, start, end, context = marks(text[at:at + PART_BYTES + length - 1], length)
                    held.append((hashes, start + at, end + at, context, np.full(len(hashes), doc_id)))
                    n += len(hashes)
                    if n >= BLOCK_MARKS:
                        yield block()
                        held, n, turn = [], 0, turn + 1
        if held:
            yield block()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, crowded, least = [], [], {}
            for doc_id, text, asked in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "asked"))):
                for a in asked or []:
                    start, end = a["start"], a["end"]
                    if a["kind"] == COMPARE:
                        rows.append((a["key"], doc_id, start, end, text[start:end]))
                        continue
                    for at in range(start, end - length + 1):
                        passage = text[at:at + length]
                        crowded.append((doc_id, at, passage))
                        least[passage] = min(doc_id, least.get(passage, doc_id))
            for doc_id, at, passage in crowded:
                # A passage that this batch holds earlier is repeated; only its span goes on.
                known = least[passage] < doc_id
                rows.append((doc_id if known else _content_key(passage), doc_id, at, at + length, None if known else passage))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [()] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                names=["key", "doc_id", "start", "end", "piece"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush(rows: pd.DataFrame) -> pd.DataFrame:
            known = rows["piece"].isna()
            rest = rows[~known]
            owner, start = rest["doc_id"].to_numpy(np.int64), rest["start"].to_numpy(np.int64)
            piece, place = repeated_suffixes(rest["piece"].tolist(), owner, length)
            spans = (np.concatenate([rows.loc[known, "doc_id"], owner[piece]]).astype(np.int64),
                     np.concatenate([rows.loc[known, "start"], start[piece] + place]).astype(np.int64),
                     np.concatenate([rows.loc[known, "end"], start[piece] + place + length]).astype(np.int64))
            return pd.DataFrame(dict(zip(("doc_id", "start", "end"), united(*spans))))
        held: list[pd.DataFrame] = []
        for rows in batches:  # in order of key: all but the last key of a batch are complete
            last = rows["key"] == rows["key"].iloc[-1]
            if not last.all() or held and held[-1]["key"].iloc[-1] != rows["key"].iloc[-1]:
                yield flush(pd.concat([*held, rows[~last]]))
                held = []
            held.append(rows[last])
        if held:
            yield flush(pd.concat(held))

    blobs = ", ".join(f"{name} binary" for name in [*_MARK, *(f"span_{s}" for s in _SPAN)])
    found = saved(texts.mapInArrow(find, f"bucket int, {blobs}").groupBy("bucket")
                  .applyInPandas(lambda rows: _settle(rows, crowd), "doc_id bigint, start int, end int, kind int, key bigint"), "passage-marks")
    asked = (found.filter(F.col("kind") != SETTLED).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end", "kind", "key")).alias("asked")))
    # An outer join, so that a later join of all texts by doc_id can use the same shuffle.
    pieces = _keyed_texts(docs).join(asked, "doc_id", "left").mapInArrow(cut, "key bigint, doc_id bigint, start int, end int, piece binary")
    compared = (pieces.repartition("key").sortWithinPartitions("key")
                .mapInPandas(compare, "doc_id bigint, start int, end int"))
    spans = found.filter(F.col("kind") == SETTLED).select("doc_id", "start", "end").unionByName(compared)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeated_passages(docs: DataFrame, *, length: int = 50, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and rest (the bytes that stay) of every row of ``docs``."""
    rows = _keyed_texts(docs).join(repeated_passages(docs, length=length, crowd=crowd), "doc_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("spans")
            owner = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = found.flatten()
            owner, start, end = united(owner, *(flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1)))
            first = np.searchsorted(owner, np.arange(len(found) + 1)).tolist()
            start, end, out = start.tolist(), end.tolist(), []
            for row, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())):
                a, b = first[row], first[row + 1]
                kept = b"".join(text[s:e] for s, e in zip([0, *end[a:b]], [*start[a:b], len(text)]))
                out.append((doc_id, len(text), len(text) - len(kept), b - a, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*out)) or [()] * 5, (*[pa.int64()] * 4, pa.binary()))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "rest"])

    return rows.mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, rest binary")


def passage_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document of the corpus without passages of earlier ones."""
    cut = without_repeated_passages(read_documents(spark, base_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
