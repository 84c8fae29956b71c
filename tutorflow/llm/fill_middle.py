"""Fill-in-the-middle form of training texts, and the way back.

A text is cut at two places into prefix, middle and suffix.  Markers are
inserted at the cuts and whole blocks then change places inside the same
buffer: turning a block around, then its neighbour, then both together,
swaps the two.  Doing the same again in reverse order restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tutorflow.llm.common import read_documents, whole_text
from tutorflow.llm.hashing import blocks, text_buffers

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Bytes that change places at a time, the only extra memory a swap takes.
STEP_BYTES = 1 << 16

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FORMS = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def turn_around(buffer: np.ndarray, start: int, end: int) -> None:
    """Reverse buffer[start:end] in place."""
    while end - start > 1:
        step = min((end - start) // 2, STEP_BYTES)
        head = buffer[start:start + step].copy()
        buffer[start:start + step] = buffer[end - step:end][::-1]
        buffer[end - step:end] = head[::-1]
        start, end = start + step, end - step


def swap_blocks(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange data[start:middle] and data[middle:end] in place."""
    buffer = np.frombuffer(data, np.uint8)
    turn_around(buffer, start, middle)
    turn_around(buffer, middle, end)
    turn_around(buffer, start, end)


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of a UTF-8 text start: runs of ASCII letters, and every other character."""
    letter = _LETTER[data]
    starts = ~letter & ((data & 0xC0) != 0x80)
    starts[:1] |= letter[:1]
    starts[1:] |= letter[1:] & ~letter[:-1]
    return np.flatnonzero(starts)


def rearranged(text: bytes, first: int, second: int, suffix_first: bool) -> bytearray:
    """The text cut at two byte positions, its middle moved to the end behind markers."""
    data = bytearray(text)
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[:0] = PREFIX
    middle_at, suffix_at = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    swap_blocks(data, middle_at, suffix_at, len(data))
    if suffix_first:
        swap_blocks(data, 0, middle_at, middle_at + len(data) - suffix_at)
    return data


def restored(output: bytes, form: str) -> bytes:
    """The text from which ``rearranged`` made ``output``; a plain one stays as it is."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    if form == SUFFIX_FIRST:
        swap_blocks(data, 0, data.find(PREFIX), data.find(MIDDLE))
    suffix_at, middle_at = data.find(SUFFIX), data.find(MIDDLE)
    swap_blocks(data, suffix_at, middle_at, len(data))
    second = suffix_at + len(data) - middle_at
    del data[second:second + len(SUFFIX)]
    del data[suffix_at:suffix_at + len(MIDDLE)]
    del data[:len(PREFIX)]
    return bytes(data)


def _transformed(doc_id, data: np.ndarray, seed: int, plain: int, suffix_first: int) -> tuple:
    starts, text = unit_starts(data), data.tobytes()
    n = len(starts)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    draws = [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]
    if not n or draws[2] % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return doc_id, n, PLAIN, None, None, text
    ends = np.append(starts, len(data))
    first, second = (int(ends[cut]) for cut in sorted(draw % (n + 1) for draw in draws[:2]))
    characters = np.cumsum((data & 0xC0) != 0x80)
    before = [int(characters[cut - 1]) if cut else 0 for cut in (first, second)]
    last = draws[3] % 100 < suffix_first
    return (doc_id, n, SUFFIX_FIRST if last else PREFIX_FIRST, before[0], before[1] - before[0],
            bytes(rearranged(text, first, second, last)))


def filled_in_middle(docs: DataFrame, *, seed: int = 1, plain_percent: int = 10,
                     suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of each row of ``docs``.

    Both cuts fall between units and are drawn from a hash of ``seed`` and
    doc_id, so the same document is always cut alike.  ``plain_percent`` of
    the documents keep their text, and so do empty ones (null counts as
    empty) and those that hold a marker; their two counts are null.  Of the
    others ``suffix_first_percent`` start with the suffix.

    Repeated rows give repeated results; rows without doc_id share one
    draw.  Columns other than doc_id and text are ignored.  A text of any length
    is cut whole; it is held three times at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            doc_ids = batch.column("doc_id").to_pylist()
            for row, end in blocks(data, offsets):
                rows = [_transformed(doc_ids[k], data[offsets[k]:offsets[k + 1]], seed, plain_percent, suffix_first_percent)
                        for k in range(row, end)]
                *columns, outputs = zip(*rows)
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(columns, types)), pa.array(outputs, pa.binary()).cast(pa.string())],
                    names=[c.split()[0] for c in FORMS.split(", ")])
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, FORMS)


@F.pandas_udf(StringType())
def restored_text(output: pd.Series, form: pd.Series) -> pd.Series:
    """The original texts of ``output`` columns made by ``filled_in_middle``."""
    return pd.Series([restored(o.encode(), f).decode() for o, f in zip(output, form)], dtype=object)


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the corpus's fill-in-the-middle texts and of the texts restored from them."""
    return filled_in_middle(read_documents(spark, base_dir, "doc_id", "text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))
