"""Similar documents against a comparison of all pairs."""

import random

import pytest

from tutorflow.llm import minhash, set_join

WORDS = "alpha beta gamma delta river stone cloud green seven lamp orbit quiet maple frost ember".split()


def all_pairs(rows, size, percent):
    """doc_id -> (set size, smallest doc_id reachable)."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    ids = sorted(sets)
    leader = {k: k for k in ids}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(leader[a], leader[b])
            changed |= leader[a] != low or leader[b] != low
            leader[a] = leader[b] = low
    return {k: (len(sets[k]), leader[k]) for k in ids}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"{rng.choice(WORDS)}{rng.randrange(40)}"
    return " ".join(words)


def made_up(seed):
    """Texts made up for the test: originals, chains of edits, crowds around a missing original, shared templates."""
    rng = random.Random(seed)
    word = lambda: f"{rng.choice(WORDS)}{rng.randrange(300)}"
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 12))) for _ in range(60)]
    for _ in range(12):  # each text is an edit of the one before
        words = [word() for _ in range(rng.randint(20, 160))]
        for _ in range(8):
            texts.append(edited(rng, words, rng.randint(0, 2)))
            words = texts[-1].split()
    for edits in (1, 3):  # many edits of one text that is not there itself
        original = [word() for _ in range(120)]
        texts += [edited(rng, original, edits) for _ in range(40)]
    template = " ".join(word() for _ in range(60))
    texts += [f"{template} {' '.join(word() for _ in range(rng.choice([3, 6, 30])))}" for _ in range(60)]
    texts += [*texts[-5:], texts[0].upper(), None, "", " \n", "ünï çode", "x"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_all_pairs(spark, size, percent):
    rows = made_up(size)
    docs = spark.createDataFrame([(None, rows[0][1]), rows[1], *rows], "doc_id bigint, text string").repartition(3)
    found = set_join.similar_documents(docs, shingle_words=size, percent=percent).collect()
    wanted = all_pairs(rows, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted and len(found) == len(wanted)
    assert len({leader for _, leader in wanted.values()}) < len(wanted) - 20


def test_minhash_groups_equal_all_pairs(spark):
    rows = made_up(7)
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, 5, 80)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, token string, n int")
    assert set_join.similar_documents(docs).collect() == []
