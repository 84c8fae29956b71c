"""Token links against a plain loop over overlapping byte ranges."""

import collections
import functools
import hashlib
import os

import sentencepiece
from tokenizers import Tokenizer

from tests.llm.test_set_join import made_up
from tutorflow.llm import token_alignment
from tutorflow.llm.byte_bpe import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: other scripts, special tokens as text, bytes that a vocabulary changes, long white space.
TEXTS = ["abab ab  ababa", "Grüße, 世界! \U0001f600\U0001f600", "<|endoftext|> and <s> </s> <unk>", "a ▁ b", " x", "x ", "\t\n", "<0x41>A",
         "don't  they're 12345 ---- ....", " " * 1_000_000 + "end", "nul \0 byte", "é 　z"]


@functools.cache
def vocabularies():
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    return a, b, byte_characters()


def plainly(text):
    """Ids of both vocabularies and the byte ranges of their tokens."""
    a, b, byte_of = vocabularies()
    sides = [[(k, bytes(byte_of[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids],
             [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
              for k in b.encode(text)]]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return [], []
    spans = []
    for side in sides:
        at, found = 0, []
        for k, token in side:
            found.append((k, at, at + len(token)))
            at += len(token)
        spans.append(found)
    return spans


def links_of(spans):
    a, b = spans
    found, j = [], 0
    for k, start, end in a:
        while j < len(b) and b[j][2] <= start:
            j += 1
        i = j
        while i < len(b) and b[i][1] < end:
            found.append((k, b[i][0]))
            i += 1
    return found


def groups_of(spans):
    a, b = spans
    common = sorted({e for *_, e in a} & {e for *_, e in b})
    held = [[[], []] for _ in common]
    for side in (0, 1):
        g = 0
        for k, _, end in spans[side]:
            while common[g] < end:
                g += 1
            held[g][side].append(str(k))
    return ";".join("|".join(map(",".join, group)) for group in held), len(common)


def test_links_equal_a_plain_loop(spark):
    rows = [*TEXTS, *[t for _, t in made_up(4)]]
    rows = list(enumerate([*rows, rows[0]])) + [(None, rows[1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, pair string").repartition(3)
    spans = {k: plainly(text or "") for k, text in rows}
    links = {k: links_of(s) for k, s in spans.items()}
    counts = collections.Counter(link for found in links.values() for link in found)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    wanted = {}
    for k, (a, b) in spans.items():
        text, n_groups = groups_of((a, b))
        wanted[k] = (len(a), len(b), n_groups, len(links[k]), sum(counts[x] == highest[x[1]] for x in links[k]),
                     sum(counts[x] for x in links[k]), hashlib.sha256(text.encode()).hexdigest() if a else "")
    found = token_alignment.token_links(docs, *FILES).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == wanted and len(found) == len(rows)
    assert wanted[3] == (0, 0, 0, 0, 0, 0, "") and wanted[0][0] > 0


def test_texts_are_aligned_together_like_alone():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        made = token_alignment.aligner(a.read(), b.read())
    texts = ["", *TEXTS, "", TEXTS[0]]
    together = list(zip(*(column.to_pylist() for column in made.aligned(texts))))
    assert together == [tuple(column[0].as_py() for column in made.aligned([text])) for text in texts]
    assert together[0][:5] == (0, 0, 0, 0, "") and together[1] == together[-1]


def test_empty_table(spark):
    assert token_alignment.token_links(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).collect() == []
