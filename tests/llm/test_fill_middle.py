"""Fill-in-the-middle texts against the rule written out with regular expressions."""

import hashlib
import re

import pytest

from tutorflow.llm import fill_middle

TEXTS = ["", None, "a", "one two  three", "ünï çode 日本語 text\r\nmore", "holds <S> itself", "x" * 300_000 + " y" * 50_000,
         "<", "<P", "P>", " \n\t", "naïve café <P S> M>"]


def by_rule(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    spm = h[3] % 100 < 20
    return len(units), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_texts_follow_the_rule_and_come_back(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "n") for k in range(8 * len(TEXTS))]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, form string")
    found = (fill_middle.filled_in_middle(docs)
             .withColumn("restored", fill_middle.restored_text("output", "form")).collect())
    assert len(found) == len(rows) + 1
    for r in found:
        text = rows[r.doc_id][1] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_rule(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "some words"), (None, "some words")], "doc_id bigint, text string")
    first, second = fill_middle.filled_in_middle(docs, plain_percent=0).collect()
    assert first == second and first.doc_id is None
    assert fill_middle.filled_in_middle(docs.limit(0)).collect() == []


@pytest.mark.parametrize("sizes", [(0, 5), (5, 0), (3, 200_000), (70_001, 140_003)])
def test_blocks_swap_in_place(sizes):
    left, right = (bytes(k % 251 + side for k in range(n)) for side, n in enumerate(sizes))
    data = bytearray(b"start" + left + right + b"end")
    fill_middle.swap_blocks(data, 5, 5 + len(left), len(data) - 3)
    assert data == b"start" + right + left + b"end"
