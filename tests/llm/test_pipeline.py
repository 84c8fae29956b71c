"""Every pipeline stage on odd rows, which are made up for the test."""

import os

import pytest

import corpus_pipeline

WORDS = [f"word{k}" for k in range(400)]
SHARED = " ".join(WORDS[300:320])
ROWS = [
    (1, f"{SHARED}\nthen {' '.join(WORDS[:60])}", "en", "web", None),
    (2, f"{' '.join(WORDS[:60])} end", "en", "web", 5),
    (3, f"{' '.join(WORDS[100:160])}\n{SHARED}", "en", None, 7),
    (4, None, None, "web", None), (5, "", "en", "books", 0), (6, " \n\t", "en", "books", 3),
    (7, "long " + " ".join(WORDS) * 1000, "en", "books", 2_000_000), (None, f"no id {SHARED}", "en", "web", 1),
    (2, f"{' '.join(WORDS[:60])} end", "en", "web", 5),
]
# Names that the operators use for their own columns.
CLASHING = ["n_lines", "n_deleted", "score", "_toxicity", "size", "repeats", "source_size", "target", "copy", "row", "component_id", "kept", "ids"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, *["own"] * len(CLASHING)) for r in ROWS], SCHEMA + "".join(f", {c} string" for c in CLASHING))


@pytest.fixture(scope="module")
def after(spark, docs):
    labels = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return {name: stage(spark, docs, labels) for name, stage in corpus_pipeline.STAGES}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_columns_keep_their_values(docs, after, name):
    assert after[name].columns == docs.columns
    assert all(r[c] == "own" for r in after[name].collect() for c in CLASHING)


def test_clean_rows_are_not_toxic(docs, after):
    assert after["toxicity"].count() == len(ROWS)


def test_shared_lines_go_from_the_later_document(after):
    found = sorted((r.doc_id or 0, r.text, r.n_chars) for r in after["line dedup"].collect() if r.doc_id != 4)
    wanted = {r[0] or 0: (r[1], r[4]) for r in ROWS if r[0] != 4} | {3: (" ".join(WORDS[100:160]), len(" ".join(WORDS[100:160])))}
    assert found == sorted((k, *wanted[k]) for k in [0, 1, 2, 2, 3, 5, 6, 7])


def test_near_copies_leave_one(spark, docs):
    copy = docs.filter("doc_id = 7").selectExpr("8L AS doc_id", "concat(text, ' more') AS text", *docs.columns[2:])
    found = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(copy), "").collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 2, 2, 3, 4, 5, 6, 7]


def test_mix_takes_whole_rows(after):
    assert {r.doc_id for r in after["mixing"].collect()} <= {r[0] for r in ROWS}


def test_packing_takes_every_row(after):
    found = after["packing"].collect()
    assert sum(p.start == 0 for p in found) == len(ROWS) and all(p.length <= 1024 for p in found)


def test_empty_table(spark, docs):
    labels = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), labels).count() == 0
