"""Score texts with a language model that is trained on the corpus itself.

The model gives each character's probability after the five before it, from all
n-grams of the training texts; see ``char_trie``.  Probabilities are worked out in
tasks that each hold some contexts.  Every task that scores texts knows the most
frequent n-grams; the others are looked up by a join.  Beside it stands a plain word model with exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.char_trie import ORDER, CharTrie, build_trie, smoothed
from tutorflow.llm.common import read_documents, saved, whole_text
from tutorflow.llm.hashing import blocks, text_buffers, word_hashes

# Different n-grams that every task knows at most, the most frequent ones; and the
# share of all words, one in so many, from which every task knows a word.
TRIE_GRAMS, COMMON_WORDS = 3_000_000, 10_000
# Different n-grams whose probabilities one task works out, about; and the length of
# those that are counted over all contexts first.
TASK_GRAMS, SHORT = 250_000, 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def character_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ORDER characters at every character of the texts, and the texts' offsets.

    A text is its words in lower case, each with a space after it, then a line
    feed as its end; line feeds also stand before its first word."""
    data, ends = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    space = _SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[ends] = True
    kept = ~space
    kept[1:] |= ~space[:-1] & ~first[1:-1]
    chars = np.where(space, np.uint8(32), _LOWER[data])[kept]
    counts = np.concatenate([[0], np.cumsum(kept)])[ends]
    texts = len(ends) - 1
    line = np.full(len(chars) + texts * ORDER + ORDER, 10, np.uint8)
    line[np.arange(len(chars)) + np.repeat(np.arange(texts) + 1, np.diff(counts)) * ORDER] = chars
    grams = np.zeros(len(line) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        grams |= line[k:len(line) - ORDER + 1 + k].astype(np.uint64) << np.uint64(8 * (ORDER - 1 - k))
    inside = np.ones(len(line), bool)
    starts = counts[:-1] + np.arange(texts) * ORDER
    for k in range(1, ORDER):
        inside[starts + k] = False
    inside[0] = False
    return grams[inside[ORDER - 1:]][:len(chars) + texts], counts + np.arange(texts + 1)


def _counted(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(values, return_counts=True)
    keys, where = np.unique(values, return_inverse=True)
    return keys, np.bincount(where, counts, len(keys)).astype(np.int64)


def text_counts(docs: DataFrame, train: str) -> DataFrame:
    """How often the texts to learn from hold each word (kind 0, by hash), n-gram (kind 1) and end (kind 2): n.

    N-grams of the other texts are there too; ``seen`` counts them in all texts.
    Each task adds up a batch of texts before its counts are shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in (True, False):
                part = batch.filter(batch.column("train") if own else pc.invert(batch.column("train")))
                data, offsets = text_buffers(part.column("text"))
                found: list[list] = [[], []]
                for row, end in blocks(data, offsets):
                    if own:
                        found[0].append(_counted(word_hashes(data, offsets[row:end + 1])[0]))
                    found[1].append(_counted(character_grams(data, offsets[row:end + 1])[0]))
                counted = [(kind, *_counted(*(np.concatenate(x) for x in zip(*parts)))) for kind, parts in enumerate(found) if parts]
                if own:
                    counted.append((2, np.zeros(1, np.uint64), np.array([part.num_rows])))
                for kind, keys, n in counted:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                                      pa.array(n * own), pa.array(n)], names=["kind", "key", "n", "seen"])
    texts = docs.select(whole_text().alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    counted = texts.mapInArrow(run, "kind int, key bigint, n bigint, seen bigint")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def gram_scores(grams: DataFrame, different: int) -> DataFrame:
    """key, seen and p (log10 of the last character's probability after the others) of every n-gram.

    ``different`` is the number of rows.  N-grams whose last character follows the
    same SHORT characters meet in one task, so it has all that followed each longer
    context.  Shorter contexts are counted over all tasks; there are only as many as
    SHORT characters can form, whatever the size of the corpus."""
    ends = (1 << 8 * SHORT) - 1
    short = grams.groupBy(F.col("key").bitwiseAND(F.lit(ends)).alias("key")).agg(F.sum("n").alias("n"))
    shorter = grams.sparkSession.sparkContext.broadcast(smoothed(*_collected(short, "n"), range(1, SHORT + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch.column(name).to_numpy() for name in ("key", "n", "seen")] for batch in batches if batch.num_rows]
        if parts:
            keys, n, seen = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(keys)
            _, p = smoothed(keys[order].astype(np.uint64), n[order], range(SHORT + 1, ORDER + 1), shorter.value)
            yield pa.RecordBatch.from_arrays([pa.array(keys[order]), pa.array(seen[order]), pa.array(np.log10(p))], names=["key", "seen", "p"])
    context = F.shiftright("key", 8).bitwiseAND(F.lit(ends))
    return (grams.select("key", "n", "seen").repartition(different // TASK_GRAMS + 1, context)
            .mapInArrow(run, "key bigint, seen bigint, p double"))


def _least_seen(grams: DataFrame, most: int) -> int:
    """The smallest ``seen`` from which on there are ``most`` rows or fewer."""
    held, least = 0, 1 << 62
    for row in grams.groupBy(F.least("seen", F.lit(100_000)).alias("seen")).count().orderBy(F.desc("seen")).toLocalIterator():
        held += row["count"]
        if held > most:
            break
        least = row["seen"]
    return least


def _collected(counts: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("key", value).toArrow()
    keys = table.column("key").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column(value).to_numpy()[order]


def scored_texts(docs: DataFrame, train: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``docs`` holds doc_id and text; ``train`` is a condition on it that picks
    the texts to learn from.  Null counts as empty, repeated rows stay, other
    columns are ignored.  Without any text to learn from, every character is as
    likely as any other.

    Words that make up a 10,000th of the training text or more, of which there
    can't be more than 10,000, are known to every task, and so are the TRIE_GRAMS most
    frequent n-grams.  The others are looked up by a join, in which no word and no
    n-gram has a large share of the rows."""
    spark = docs.sparkSession
    counts = saved(text_counts(docs, train), "language-model-counts")
    totals = {row["kind"]: row for row in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    words, ends = (totals[k]["n"] if k in totals else 0 for k in (0, 2))
    tokens, kinds = words + ends, (totals[0]["kinds"] if words else 0) + (ends > 0)
    below = np.log10(tokens + 0.1 * (kinds + 1))
    common = _collected(counts.filter((F.col("kind") == 0) & (F.col("n") * COMMON_WORDS >= words)), "n")
    grams = saved(gram_scores(counts.filter("kind = 1"), totals[1]["kinds"] if 1 in totals else 0), "language-model-grams")
    least = _least_seen(grams, TRIE_GRAMS)
    frequent = _collected(grams.filter(F.col("seen") >= least), "p")
    trie = build_trie(*frequent) if len(frequent[0]) else b""
    shared = spark.sparkContext.broadcast((common, trie))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, held), data = shared.value
        model = CharTrie(data) if data else None
        gain = np.log10(held + 0.1)
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            ids = batch.column("doc_id").cast(pa.int64())
            for row, end in blocks(data, offsets):
                part = offsets[row:end + 1]
                chars, char_ends = character_grams(data, part)
                value = model.score(chars) if model else np.full(len(chars), np.nan)
                asked = np.flatnonzero(np.isnan(value))
                score = np.add.reduceat(np.nan_to_num(value), char_ends[:-1])
                found, word_ends = word_hashes(data, part)
                n = np.diff(word_ends)
                text = np.repeat(np.arange(end - row), n)
                at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                hit = known[at] == found if len(known) else np.zeros(len(found), bool)
                sums = np.bincount(text[hit], gain[at[hit]], end - row) + np.log10(ends + 0.1)
                n_known = np.bincount(text[hit], minlength=end - row) + (ends > 0)
                rare = np.concatenate([found[~hit], chars[asked]])
                owner = np.concatenate([text[~hit], np.searchsorted(char_ends, asked, "right") - 1])
                rows = np.arange(row_id, row_id + end - row)
                row_id += end - row
                blank = pa.nulls(len(rare), pa.int64())
                # A row for each text, then one for each rare word and each rare n-gram.
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([rows, rows[owner]])),
                    pa.array(np.concatenate([np.zeros(end - row, np.int64), rare.view(np.int64)])),
                    pa.array(np.repeat(np.array([2, 0, 1], np.int32), [end - row, len(rare) - len(asked), len(asked)])),
                    pa.concat_arrays([ids.slice(row, end - row), blank]),
                    pa.concat_arrays([pa.array(n + 1), blank]), pa.concat_arrays([pa.array(n_known), blank]),
                    pa.array(np.concatenate([sums, np.zeros(len(rare))])),
                    pa.array(np.concatenate([score, np.zeros(len(rare))]))],
                    names=["row", "key", "kind", "doc_id", "n_tokens", "n_known", "sums", "score"])

    found = docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        run, "row bigint, key bigint, kind int, doc_id bigint, n_tokens bigint, n_known bigint, sums double, score double")
    none = F.lit(None)
    rare = (counts.filter((F.col("kind") == 0) & (F.col("n") * COMMON_WORDS < words)).select("kind", "key", "n", none.cast("double").alias("p"))
            .unionByName(grams.filter(F.col("seen") < least).select(F.lit(1).alias("kind"), "key", none.cast("bigint").alias("n"), "p")))
    spread = found.withColumn("key", F.when(F.col("kind") == 2, F.xxhash64("row")).otherwise(F.col("key")))
    looked_up = spread.join(rare, ["kind", "key"], "left").withColumn("n", F.when(F.col("kind") == 0, F.coalesce("n", F.lit(0))))
    return (looked_up.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.count_if(F.col("n") > 0)).alias("n_known"),
        (F.sum("sums") + F.coalesce(F.sum(F.log10(F.col("n") + 0.1)), F.lit(0.0))).alias("gained"),
        (F.sum("score") + F.coalesce(F.sum("p"), F.lit(0.0))).alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
                (F.col("gained") - F.col("n_tokens") * F.lit(float(below))).alias("base_score"), "score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; one in ten is held out of training."""
    remainder = "crc32(cast(doc_id as string)) % 10"
    scored = scored_texts(read_documents(spark, base_dir, "doc_id", "text"), f"{remainder} <> 0")
    return scored.select("doc_id", F.expr(f"{remainder} = 0").alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
