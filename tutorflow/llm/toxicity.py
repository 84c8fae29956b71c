"""Toxicity by compression distance.

Two zstandard dictionaries are fitted, one on ordinary text and one that
also holds the phrases peculiar to toxic text.  Each word of a document
is a window; how many bytes shorter it packs with the toxic dictionary
than with the ordinary one tells how toxic it is.  Thresholds on these
distances are calibrated on labelled texts that the dictionaries have not
seen.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.common import read_documents, whole_text
from tutorflow.sources.tables import table_path

# Labelled texts per class that the classifier is fitted on at most.
SAMPLE_ROWS = 3_000
# Bytes of ordinary text in both dictionaries, and phrases in the toxic one.
BASE_BYTES, PHRASES = 12_000, 800
# Distances kept by a worker before it starts afresh.
CACHE_WORDS = 300_000


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def peculiar_phrases(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Words that toxic texts use far more than ordinary ones, rarest first.

    A use counts once for each different word before it, so that copies of
    one text count once.  A word is peculiar if chance would put so many of
    its uses into toxic texts less than once in a million words."""
    def uses(texts: list[str], only: dict | None = None) -> Counter:
        before: dict[bytes, set] = defaultdict(set)
        for text in texts:
            words = _words(text)
            for previous, word in zip([b"", *words], words):
                if only is None or word in only:
                    before[word].add(previous)
        return Counter({word: len(found) for word, found in before.items()})

    bad = uses(toxic)
    good = uses(ordinary, bad)
    size_bad, size_good = sum(map(len, toxic)) + 1, sum(map(len, ordinary)) + 1
    share = size_bad / (size_bad + size_good)
    found = []
    for word, n in bad.items():
        m = good[word]
        chance = (math.lgamma(n + m + 1) - math.lgamma(n + 1) - math.lgamma(m + 1)
                  + n * math.log(share) + m * math.log1p(-share))
        if chance < math.log(1e-6) and n / size_bad > 4 * m / size_good:
            found.append((n, word))
    return [word for _, word in sorted(found)[-PHRASES:]]


@dataclass(frozen=True)
class Dictionaries:
    """What the executors need to measure a word: a few kilobytes."""
    base: bytes
    phrases: bytes

    @classmethod
    def fit(cls, toxic: list[str], ordinary: list[str]) -> "Dictionaries":
        samples = []
        for text in ordinary:
            words = _words(text)
            samples += [b" ".join(words[i:i + 8]) for i in range(0, len(words), 8)]
        samples = [s for s in samples if len(s) >= 8][:100_000]
        try:
            base = zstandard.train_dictionary(BASE_BYTES + 4096, samples, k=64, d=8).as_bytes()[-BASE_BYTES:]
        except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
            base = b" ".join(samples)[-BASE_BYTES:].rjust(64)
        return cls(base, b" " + b" ".join(peculiar_phrases(toxic, ordinary)) + b" ")

    def measure(self) -> "Distances":
        return Distances(self)


class Distances(dict):
    """Bytes that a word packs shorter with the toxic dictionary; kept by word."""

    def __init__(self, model: Dictionaries):
        self.ordinary, self.toxic = (self._packer(d) for d in (model.base, model.phrases + model.base))
        # Both dictionaries end in this text.  After the word, it lets the
        # packer look for matches up to the word's last byte.
        self.tail = b" " + model.base[-20:]
        # A match takes four bytes at least, so a word without any of these is 0 apart.
        self.parts = {model.phrases[i:i + 4] for i in range(len(model.phrases) - 3)}

    @staticmethod
    def _packer(content: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=64, dict_size=len(content), min_match=4,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings).compress

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        window = b" " + word + b" "
        value = 0
        if not self.parts.isdisjoint([window[i:i + 4] for i in range(len(window) - 3)]):
            window = b" " + word + self.tail
            value = len(self.ordinary(window)) - len(self.toxic(window))
        self[word] = value
        return value

    def features(self, text: str) -> tuple[float, ...]:
        """Greatest distance, and how many different words are 3 or more bytes apart."""
        found = [self[word] for word in set(_words(text))]
        top = max(found, default=0)
        return float(max(top, 0)), math.log1p(sum(d >= 3 for d in found)) if top >= 3 else 0.0


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    weights: tuple[float, ...]

    def scorer(self):
        distances, weights = self.dictionaries.measure(), np.array(self.weights)

        def score(text: str) -> float:
            z = weights @ np.array([1.0, *distances.features(text)])
            return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return score


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by Newton steps with a slight pull to 0."""
    w, pull = np.zeros(x.shape[1]), np.diag([1e-6] + [0.05] * (x.shape[1] - 1))
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + pull, x.T @ (y - p) - pull @ w)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(labelled: DataFrame, *, sample_rows: int = SAMPLE_ROWS, seed: int = 5) -> ToxicityModel:
    """Fit on at most ``sample_rows`` texts of each class.

    ``labelled`` holds doc_id, text and toxic (0 or 1; rows with another
    value or without text are left out).  The sample is drawn by a seeded
    hash of doc_id.  Without toxic texts every score comes out low."""
    rows = labelled.filter(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    texts: dict[int, list[str]] = {}
    for kind in (0, 1):
        drawn = rows.filter(F.col("toxic") == kind).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "text").limit(sample_rows)
        texts[kind] = [row["text"] for row in drawn.select("text").collect()]
        random.Random(seed).shuffle(texts[kind])
    third = {kind: len(found) // 3 for kind, found in texts.items()}
    trial = Dictionaries.fit(texts[1][third[1]:], texts[0][third[0]:]).measure()
    x, y = [], []
    for kind in (0, 1):
        for text in texts[kind][:third[kind]]:
            x.append((1.0, *trial.features(text)))
            y.append(kind)
    weights = _logistic(np.array(x), np.array(y)) if sum(y) else np.array([-3.0, 0.5, 0.5])
    return ToxicityModel(Dictionaries.fit(texts[1], texts[0]), tuple(weights))


def with_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``score``, over whole texts.

    Null and empty texts are scored as texts without words.  All columns
    and rows stay; a column already named like ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for texts in batches:
            yield texts.map(of).astype("float64")

    return docs.withColumn(score, scores(whole_text(text)))


def learnt_from(doc_id: str = "doc_id") -> Column:
    """Whether a row may be learnt from; one row in five is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0


def fit_on_labels(spark: SparkSession, base_dir: str) -> ToxicityModel:
    """The classifier, fitted on the labelled documents that aren't held out."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", "toxic").filter(learnt_from())
    picked = None
    for kind in (0, 1):
        part = (labels.filter(F.col("toxic") == kind).orderBy(F.xxhash64(F.lit(5), "doc_id")).limit(SAMPLE_ROWS))
        picked = part if picked is None else picked.unionByName(part)
    # At most two times SAMPLE_ROWS rows of two numbers, so every task may have them.
    docs = read_documents(spark, base_dir, "doc_id", "text")
    return fit_toxicity(docs.join(F.broadcast(picked), "doc_id"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_documents(spark, base_dir, "doc_id", "text")
    scored = with_toxicity(docs, fit_on_labels(spark, base_dir))
    return scored.select("doc_id", (~learnt_from()).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
