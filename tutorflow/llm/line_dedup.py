"""Line de-duplication by pairwise alignment.

A block is a run of consecutive lines with enough words; blank lines don't
count.  Each document meets the earliest document that holds a block of
its own.  The blocks the two share are aligned in order (patience diff)
and deleted from the later document; blocks that changed places are found
when the rest is aligned again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from tutorflow.llm.common import read_documents, saved, whole_text

# Words that a block needs to be deleted, so that a short line two authors
# both wrote stays.
MIN_BLOCK_WORDS = 10

BLOCKS = "doc_id bigint, block binary, place int, lines array<int>"


def aligned(matches: list[tuple[int, int]]) -> list[int]:
    """Indexes of the longest run of (line here, line there) pairs that rises on both sides.

    Pairs come in order of the line here.  A line repeated here may meet
    the same line there more than once."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, there) in enumerate(matches):
        k = bisect_right(tops, there)
        before.append(last[k - 1] if k else -1)
        if k == len(tops):
            tops.append(there)
            last.append(i)
        else:
            tops[k], last[k] = there, i
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def shortest_blocks(words: list[int], least: int) -> list[tuple[int, int]]:
    """First and last line of every run of ``least`` words or more that loses them without its first or last line.

    Such runs cover every line of every longer run."""
    found, start, total = set(), 0, 0
    for end, n in enumerate(words):
        total += n
        while total - words[start] >= least:
            total -= words[start]
            start += 1
        if total >= least:
            found.add((start, end))
    end, total = len(words) - 1, 0
    for start in range(len(words) - 1, -1, -1):
        total += words[start]
        while total - words[end] >= least:
            total -= words[end]
            end -= 1
        if total >= least:
            found.add((start, end))
    return sorted(found)


def deleted_lines(matches: list[tuple[int, int, int, list[int]]]) -> list[int]:
    """Line numbers to delete, from (place, earlier document, place there, lines) of each shared block."""
    by_pair: dict[int, list[tuple[int, int, list[int]]]] = {}
    for place, other, there, lines in matches:
        by_pair.setdefault(other, []).append((place, there, list(lines)))
    gone: set[int] = set()
    for rest in by_pair.values():
        rest.sort()
        while rest:
            for i in aligned([(place, there) for place, there, _ in rest]):
                gone.update(rest[i][2])
            rest = [block for block in rest if not gone.issuperset(block[2])]
    return sorted(gone)


def line_blocks(docs: DataFrame, min_block_words: int) -> DataFrame:
    """The shortest blocks of each document: digest, place among its lines that have words, and line numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                doc_ids, digests, places, numbers = [], [], [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    lines = text.as_py().encode().split(b"\n")
                    sizes = [len(line.split()) for line in lines]
                    own = [k for k, n in enumerate(sizes) if n]
                    for first, last in shortest_blocks([sizes[k] for k in own], min_block_words):
                        doc_ids.append(doc_id)
                        places.append(first)
                        numbers.append(own[first:last + 1])
                        digests.append(xxhash.xxh3_128_digest(b"\n".join(lines[k] for k in numbers[-1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(places, pa.int32()),
                     pa.array(numbers, pa.list_(pa.int32()))], names=[c.split()[0] for c in BLOCKS.split(", ")])
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, BLOCKS)


@F.pandas_udf(ArrayType(BooleanType()))
def _marks(found: pd.Series) -> pd.Series:
    def one(rows) -> np.ndarray:
        gone = deleted_lines([(r["place"], r["other"], r["there"], r["lines"]) for r in rows])
        flags = np.zeros(gone[-1] + 1, bool)
        flags[gone] = True
        return flags
    return found.map(one)


def repeated_lines(docs: DataFrame, *, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """For each document with lines to delete: doc_id and ``gone``, an array of
    true for each line to delete, up to the last one.

    A block meets only its first holder, which has all of it, so the pairs
    grow with the lines and no shared block is missed."""
    blocks = saved(line_blocks(docs.filter(F.col("doc_id").isNotNull()), min_block_words), "line-blocks")
    first = (blocks.groupBy("block").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
             .filter(F.col("first.doc_id") < F.col("last")))
    matches = (blocks.join(first, "block").filter(F.col("doc_id") > F.col("first.doc_id"))
               .groupBy("doc_id").agg(F.collect_list(F.struct(
                   "place", F.col("first.doc_id").alias("other"), F.col("first.place").alias("there"), "lines")).alias("matches")))
    return matches.select("doc_id", _marks("matches").alias("gone"))


def without_repeated_lines(docs: DataFrame, *, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with repeated blocks of lines deleted from ``text``.

    Adds n_lines and n_deleted (lines of the text, and how many went);
    columns of these names are replaced, all others stay.  The document
    with the smallest doc_id keeps its lines.  Null or empty texts and rows
    without doc_id stay as they are; repeated rows of one doc_id lose the
    same lines."""
    gone = repeated_lines(docs.select("doc_id", "text"), min_block_words=min_block_words)
    name = "_gone"
    while name in docs.columns:
        name += "_"
    joined = docs.join(gone.withColumnRenamed("gone", name), "doc_id", "left").select(*docs.columns, name)
    parts = F.split(F.col("text"), "\n")
    rest = F.array_join(F.filter(parts, lambda _, i: ~F.coalesce(F.get(F.col(name), i), F.lit(False))), "\n")
    return (joined.withColumns({
        "n_lines": F.coalesce(F.size(parts), F.lit(0)),
        "n_deleted": F.coalesce(F.size(F.filter(F.col(name), lambda flag: flag)), F.lit(0)),
        "text": F.when(F.col(name).isNull(), F.col("text")).otherwise(rest)}).drop(name))


def line_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the corpus without the lines that an earlier one holds."""
    return without_repeated_lines(read_documents(spark, base_dir, "doc_id", "text")).select(
        "doc_id", "n_lines", "n_deleted", "text")
