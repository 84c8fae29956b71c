"""Corpus operators on small made-up texts, against brute force or exact round trips."""

import collections
import glob
import hashlib
import json
import math
import os
import random
import re
import tempfile
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tutorflow.llm import exact_dedup, language_model, line_dedup, minhash, mixing, packing, quality, secret_scan, substring_dedup, toxicity
from tutorflow.llm.common import SHUFFLE_CLEANUP, saved
from tutorflow.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, score string"
WORDS = "alpha beta gamma delta river stone cloud green seven lamp orbit quiet maple frost ember".split()


def made_up(n=40, seed=1):
    """Random texts with edited copies, repeats, nulls and empty texts; made up for the tests."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(n)]
    for _ in range(n):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = rng.choice(WORDS).upper()
        texts.append(rng.choice([" ", "\n", " \n"]).join([" ".join(words), rng.choice(["", "ünï çode"])]))
    return [(k, t, rng.choice(["a", "b", None]), "x") for k, t in enumerate([*texts, None, "", "  ", *texts[:5]])]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    leader = {k: k for k in sets}
    for _ in sets:  # each round carries the smallest id one link further
        for a, b in links:
            leader[a] = min(leader[a], leader[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, shingle_words=4).collect()}
    assert found == {k: (len(sets[k]), leader[k]) for k in sets}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 130)}


@pytest.mark.parametrize("crowd", [1000, 1])
def test_passages_equal_brute_force(docs, rows, crowd):
    seen, wanted = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        parts = [data[i:i + 50] for i in range(len(data) - 49)]
        for i, part in enumerate(parts):
            if part in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(parts)
        rest = bytes(c for c, g in zip(data, gone) if not g)
        wanted[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), rest)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in substring_dedup.without_repeated_passages(docs, crowd=crowd).collect()}
    assert found == wanted


def test_work_tables_leave_no_shuffle_files(spark):
    folder = spark.conf.get("spark.local.dir", None) or tempfile.gettempdir()
    shuffled = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))
    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = spark.range(100_000).repartition(3, "id")
    assert rows.count() == 100_000 and shuffled() - before  # a plain query's files stay
    before |= shuffled()
    table = saved(rows, "test-cleanup")
    for _ in range(50):  # Spark removes them in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert table.count() == 100_000


def test_passage_marks_take_little_room_when_compressed():
    rng = np.random.default_rng(3)
    n = 10_000
    marks = {"context": rng.integers(1 << 63, size=n), "hash": rng.integers(1 << 32, size=n), "doc_id": np.arange(n) + (1 << 40),
             "start": rng.integers(3000, size=n), "size": np.full(n, 80)}
    spans = (np.zeros(0, np.int64),) * 3
    row = substring_dedup._blobs(np.zeros(n, np.int64), marks, spans, 0).to_pylist()[0]
    stored = b"".join(row[name] for name in marks)
    assert len(pa.compress(stored, "lz4_raw", asbytes=True)) < 17 * n
    for name, kind in substring_dedup._MARK.items():
        assert (substring_dedup._unpacked([row[name], b""], kind) == marks[name].astype(kind)).all()


def test_exact_duplicates_tell_texts_of_one_digest_apart(spark, rows):
    docs = spark.createDataFrame([*rows, (None, rows[0][1], "a", "x")], SCHEMA)
    weak = lambda text: F.substring(text, 1, 1)
    state = (docs.groupBy(weak(F.coalesce("text", F.lit(""))).alias("digest"))
             .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = collections.defaultdict(list)
    for doc_id, text in docs.select("doc_id", "text").collect():
        groups[text or ""].append(doc_id)
    wanted = collections.Counter((d, max(x for x in ids if x is not None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                                 for text, ids in groups.items() for d in ids)
    found = exact_dedup.exact_duplicates(docs, state, digest=weak).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == wanted


def test_packing_holds_every_token_once(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], np.uint32) for r in rows}
    pieces = packing.packed(docs, f"{folder}/{packing.VOCABULARY}", window=256).collect()
    at = dict.fromkeys(ids, 0)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == at[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        at[p.doc_id] += p.length
        assert zlib.crc32(ids[p.doc_id][p.start:at[p.doc_id]].tobytes()) == p.ids_crc32
    assert at == {k: len(v) for k, v in ids.items()}
    ends = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert all(n & (n - 1) == 0 for n in ends.values())


def test_packing_stores_an_id_in_as_many_bytes_as_it_needs(docs):
    with open(f"{os.environ['TOKENIZER_DIR']}/{packing.VOCABULARY}", encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = Tokenizer.from_str(vocabulary)
    stored = packing.encoded(docs, vocabulary).join(docs, "doc_id").select("ids", "text").collect()
    for ids, text in stored:
        assert np.frombuffer(ids, np.uint16).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    large = json.dumps({"model": {"vocab": {"a": 1}}, "added_tokens": [{"id": 1 << 16}]})
    assert packing.id_type(large) is np.uint32


def test_packing_knows_special_tokens_inside_a_text(spark):
    folder = os.environ["TOKENIZER_DIR"]
    text = "one  <|endoftext|> two<|endoftext|><|endoftext|>\n <|endoftext"  # made up for the test
    ids = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert ids.count(50256) == 3
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    pieces = packing.packed(docs, f"{folder}/{packing.VOCABULARY}", window=len(ids) + 1).collect()
    assert [(p.doc_tokens, p.ids_crc32) for p in pieces] == [(len(ids) + 1, zlib.crc32(np.array([*ids, 0], np.uint32).tobytes()))]


def test_packing_long_white_space_and_an_empty_table(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/{packing.VOCABULARY}"
    texts = [" " * 5_000_000, "\n" * 1_000_000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = packing.packed(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        n = len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        assert {p.doc_tokens for p in pieces if p.doc_id == k} == {n} and sum(p.length for p in pieces if p.doc_id == k) == n
    assert packing.packed(docs.limit(0), path).collect() == []


def test_packing_keeps_copies_apart_and_neighbours_together(spark):
    rng = random.Random(6)  # texts of 30 made-up topics, each with its own words, three copies of every text
    topics = [["".join(rng.choices("bdfgklmnprstvz", k=2)) + rng.choice(["onia", "ark", "ule"]) for _ in range(12)] for _ in range(30)]
    rows = [(k, " ".join(rng.choices(topics[k % 30], k=60))) for k in range(600)] * 3
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    windows = collections.defaultdict(list)
    for p in packing.packed(docs, f"{os.environ['TOKENIZER_DIR']}/{packing.VOCABULARY}").collect():
        windows[p.sequence_id].append((p.doc_id, p.start))
    full = [w for w in windows.values() if len(w) > 3]
    # A document that ends where its copy starts may meet it at a window's edge only.
    repeated = sum(len({d for d, _ in w}) < len(w) for w in full)
    together = [max(collections.Counter(d % 30 for d, _ in w).values()) / len(w) for w in full]
    assert repeated <= len(full) / 50 and sum(together) / len(together) > 0.5


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice(["a", "b", "c", None]), rng.randint(1, 300)) for k in range(2000)] + [(9999, "tiny", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mixing.repeated_by(docs, mixing.mix_plan(docs, mixing.ranked_weights(docs))).collect()
    taken = collections.Counter()
    for r in mixed:
        taken[r.source] += r.size * r.repeats
        assert r.repeats <= 3 and r.target <= 3 * r.source_size
    targets = {r.source: r.target for r in mixed}
    assert abs(sum(targets.values()) - sum(r[2] for r in rows)) < 1e-6 * sum(r[2] for r in rows)
    assert all(abs(taken[s] - t) <= 7 for s, t in targets.items())


def test_secret_spans_by_place(spark):
    # Made-up credentials for the test.
    texts = ["é password: abc token=abcdef12 " + "0123456789abcdef" * 2, None, "AKIA" + "Q7" * 9 + " AKIAX", "Secret='x'"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    base = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in secret_scan.secret_spans(docs).collect()}
    assert base == {0: [("assign", 16, 30), ("hex", 31, 63)], 1: [], 2: [("access", 0, 22)], 3: []}


def test_random_keys_of_each_encoding_are_found(spark):
    rng = random.Random(5)  # made-up keys for the test
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    key = lambda letters, *sizes: "-".join("".join(rng.choices(letters, k=n)) for n in sizes)
    keys = [key(*form) for form in [
        ("0123456789ABCDEF", 32), ("0123456789ABCDEF", 64), ("0123456789abcdef", 8, 4, 4, 4, 12), ("0123456789ABCDEF", 8, 4, 4, 4, 12),
        (upper + "234567", 32), (lower + "0123456789", 32), (upper + "0123456789", 32), (upper + "0123456789", 5, 5, 5, 5, 5),
        (upper + lower + "0123456789", 40), (upper + lower + "0123456789+/", 40), (upper + lower + "0123456789-_", 40)]]
    docs = spark.createDataFrame([(k, f"see {x} here") for k, x in enumerate(keys)], "doc_id bigint, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.more or []] for r in secret_scan.secret_spans(docs).collect()}
    assert found == {k: [(4, 4 + len(x))] for k, x in enumerate(keys)}


def test_quality_measures_and_empty_table(spark, docs):
    line = " ".join(WORDS[:9])
    rows = [(1, f"{line}\n{line}\n$ x"), (2, None)]
    found = quality.text_measures(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [(20, 1, 1, 18), (0, 0, 0, 0)]
    assert quality.with_quality(quality.text_measures(docs.limit(0))).count() == 0


def test_clean_texts_stay_among_many_bad_ones(spark):
    clean = [" ".join(f"word{k}x{i}" for i in range(30)) for k in range(5)]
    rows = list(enumerate([*clean, *["too short"] * 95]))
    found = quality.with_quality(quality.text_measures(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(5))


def test_estimated_accuracies_equal_those_that_made_the_votes(spark):
    # Made-up votes: each rule votes on 60 % of the texts and is right as often as stated.
    rng, right = random.Random(3), {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.7, "e": 0.6, "f": 0.85}
    rows = []
    for _ in range(30_000):
        truth = quality.GOOD if rng.random() < 0.8 else quality.BAD
        rows.append(tuple(0 if rng.random() > 0.6 else truth if rng.random() < share else -truth for share in right.values()))
    start, weights = quality.rule_weights(spark.createDataFrame(rows, ", ".join(f"{rule} int" for rule in right)), list(right))
    assert abs(start - math.log(4)) < 0.15
    for rule, share in right.items():
        assert weights[rule][quality.BAD] == pytest.approx(-math.log(share / (1 - share)), abs=0.25)
        assert weights[rule][quality.GOOD] == pytest.approx(math.log(share / (1 - share)), abs=0.25)
    # The weakest rule alone does not decide, and a further bad vote never helps.
    assert start + weights["e"][quality.BAD] > 0
    assert all(weight[quality.BAD] <= 0 <= weight[quality.GOOD] for weight in weights.values())


def test_one_weak_vote_is_outvoted_and_symbol_texts_go(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choices(WORDS, k=60)) for _ in range(60)]
    shouted = [" ".join(word.upper() if i % 2 else word for i, word in enumerate(text.split())) for text in plain[:6]]
    marked = [text.replace(" ", "### ") for text in plain[:12]]
    rows = list(enumerate([*plain, *shouted, *marked]))
    found = quality.with_quality(quality.text_measures(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(66))


def test_repeated_blocks_of_lines_go_from_the_later_document(spark):
    block = "\n".join(" ".join(WORDS[k:k + 6]) for k in range(4))
    rows = [(1, f"own start\n{block}", "k"), (2, f"other\n{block}\nend", "k"), (3, "other\nends", "k"), (None, block, "k"), (4, None, "k")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "other\nend", 3: "other\nends", None: block, 4: None}


def test_shared_blocks_equal_brute_force(spark):
    rng = random.Random(9)
    lines = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 6, 6, 12]))) for _ in range(40)]
    texts = []
    for k in range(120):
        own = [rng.choice([*lines, "", " "]) if rng.random() < 0.7 else f"own{k} {rng.random()}" for _ in range(rng.randint(0, 12))]
        if texts and rng.random() < 0.6:  # blocks of an earlier text, in another order
            old = rng.choice(texts).split("\n")
            cuts = [old[i:i + 4] for i in range(0, len(old), 4)]
            rng.shuffle(cuts)
            own += [line for cut in cuts for line in cut]
        texts.append("\n".join(own))
    wanted, seen = {}, set()
    for k, text in enumerate(texts):
        own = [(i, line) for i, line in enumerate(text.split("\n")) if line.split()]
        runs = {(i, j): tuple(line for _, line in own[i:j]) for i in range(len(own)) for j in range(i + 1, len(own) + 1)
                if sum(len(line.split()) for _, line in own[i:j]) >= 10}
        gone = {own[x][0] for (i, j), run in runs.items() if run in seen for x in range(i, j)}
        seen.update(runs.values())
        wanted[k] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == wanted
    assert sum(wanted[k] != text for k, text in enumerate(texts)) > 20


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)  # made-up texts; "grumblefoot" and "snarkwort" stand for insults
    def text(bad):
        words = ["".join(rng.choices(["ka", "lo", "mi", "ten", "sur", "vo"], k=rng.randint(1, 4))) for _ in range(60)]
        for _ in range(3 * bad):
            words.insert(rng.randrange(60), rng.choice(["grumblefoot", "snarkwort"]))
        return " ".join(words)
    rows = [(k, text(k % 3 == 0), int(k % 3 == 0), "old") for k in range(450)] + [(450, None, 0, "old"), (451, "", None, "old")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, score string")
    model = toxicity.fit_toxicity(table.filter("doc_id < 300"))
    found = toxicity.with_toxicity(table.filter("doc_id >= 300"), model).collect()
    right = [(r.score >= 0.5) == bool(r.toxic) for r in found]
    assert sum(right) / len(right) > 0.95


def test_language_model_prefers_text_like_its_own(spark, docs, rows):
    extra = spark.createDataFrame([(900, "zq xv jjk wqx", "a", "x"), (901, "river stone cloud", "a", "x")], SCHEMA)
    found = {r.doc_id: r for r in language_model.scored_texts(docs.unionByName(extra), "doc_id < 900").collect()}
    counts = collections.Counter(w for r in rows for w in [*(r[1] or "").encode().lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    wanted = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in (b"river", b"stone", b"cloud", None))
    assert found[901].base_score == pytest.approx(wanted) and found[901].n_known == 4 and found[900].n_known == 1
    assert found[901].score > found[900].score and found[900].train_tokens == total


@pytest.mark.parametrize("known", [40, 3_000_000])
def test_language_model_learns_from_every_ngram(docs, rows, monkeypatch, known):
    monkeypatch.setattr(language_model, "TRIE_GRAMS", known)
    def grams(text):
        data = np.frombuffer((text or "").encode(), np.uint8)
        return [int(g).to_bytes(8, "big")[2:] for g in language_model.character_grams(data, np.array([0, len(data)]))[0]]
    ends = collections.Counter(g[k:] for r in rows if r[0] % 3 for g in grams(r[1]) for k in range(6))
    followers = collections.defaultdict(list)
    for end, n in ends.items():
        followers[end[:-1]].append(n)
    def chance(gram):
        if not gram:
            return 1 / 256
        after = followers.get(gram[:-1], [])
        return (ends[gram] + len(after) * chance(gram[1:])) / (sum(after) + len(after)) if after else chance(gram[1:])
    found = {r.doc_id: r.score for r in language_model.scored_texts(docs, "doc_id % 3 <> 0").collect()}
    assert found == {r[0]: pytest.approx(sum(np.log10(chance(g)) for g in grams(r[1])), rel=1e-3) for r in rows}
