"""Quality filtering by weak supervision.

Several rules look at a text and vote that it is good or bad, or abstain.
Expectation-maximisation over how often they agree estimates each rule's
accuracy without labels, and the votes then give the probability that a
text is good: a rule that others often contradict counts for little and
can be outvoted.  Everything runs on built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.common import WORD_PATTERN, read_documents, saved, whole_text

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
# Letters or digits, inner hyphens and apostrophes, and the marks that writing puts around words.
PLAIN_WORD = r"^[\"'(\[\u201C\u2018\u00AB]*[\p{L}\p{M}\p{N}]+([-'\u2019.,][\p{L}\p{M}\p{N}]+)*[.,;:!?)\]\"'\u201D\u2019\u00BB\u2026]*$"
GOOD, BAD = 1, -1


def _joined_with_next(hashes: str, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(step + 1), F.greatest(F.size(hashes), F.lit(1))),
                      lambda here, there: F.xxhash64(here, there))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id with counts of words, their characters, symbols, repeated lines, repeated words and more.

    Null counts as a text without words.  Other columns are dropped.

    Repeated words lie in a window of 8 words found twice or more: hashes of all
    windows are sorted with their places, equal neighbours are repeats, and
    the gaps between their places measure what they cover together."""
    text = whole_text()
    words = (docs.select("doc_id", text.alias("text"))
             .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)))
             .withColumn("ones", F.transform("words", lambda word: F.xxhash64(word)))
             .withColumn("twos", _joined_with_next("ones", 1))
             .withColumn("fours", _joined_with_next("twos", 2))
             .withColumn("eights", _joined_with_next("fours", 4))
             .withColumn("windows", F.slice("eights", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))))
    pairs = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    following = words.withColumn("pairs", F.coalesce(pairs, F.array().cast("array<struct<h:bigint,i:int>>")))
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    neighbours = F.arrays_zip(F.col("pairs").alias("own"), F.slice(F.concat(none, "pairs"), F.lit(1), F.size("pairs")).alias("before"),
                              F.concat(F.slice("pairs", 2, F.greatest(F.size("pairs"), F.lit(1))), none).alias("after"))
    repeated = F.filter(neighbours, lambda x: (x["own"]["h"] == x["before"]["h"]) | (x["own"]["h"] == x["after"]["h"]))
    found = following.withColumn("found", F.when(F.size("pairs") > 0, F.array_sort(F.transform(repeated, lambda x: x["own"]["i"])))
                                 .otherwise(F.array().cast("array<int>")))
    gaps = F.zip_with("found", F.slice("found", 2, F.greatest(F.size("found"), F.lit(1))),
                      lambda here, there: F.least(F.coalesce(there - here, F.lit(WINDOW)), F.lit(WINDOW)))
    return found.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size("found") > 0, F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)).otherwise(0)
        .cast("bigint").alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("bigint").alias("n_capitals"),
        F.size(F.filter("words", lambda word: word.rlike(PLAIN_WORD))).cast("bigint").alias("n_plain_words"),
        F.length(F.regexp_replace("text", r"[^\p{L}\p{M}\p{N}]+", "")).cast("bigint").alias("n_letters"))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(0)


def quality_rules() -> dict[str, Column]:
    """Votes over the columns of ``text_measures``: GOOD, BAD, or 0 to abstain."""
    n = F.greatest("n_words", F.lit(1))
    mean = F.col("word_chars") / n
    return {
        "symbols": _vote(F.col("n_symbols") > 0.1 * n, F.col("n_symbols") <= 0.01 * n),
        "plain_words": _vote(F.col("n_plain_words") < 0.7 * n, F.col("n_plain_words") >= 0.9 * n),
        "letters": _vote(F.col("n_letters") < 0.8 * F.col("word_chars"), F.col("n_letters") >= 0.9 * F.col("word_chars")),
        "repeats": _vote(F.col("n_repeat_words") > 0.2 * n, F.col("n_repeat_words") <= 0.02 * n),
        "lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), F.col("n_dup_lines") <= 0.05 * F.col("n_lines")),
        "capitals": _vote(F.col("n_capitals") > 0.3 * n, F.col("n_capitals") <= 0.05 * n),
        "word_length": _vote((mean < 2.5) | (mean > 14), (mean >= 3.5) & (mean <= 9)),
    }


def rule_weights(votes: DataFrame, rules: list[str], rounds: int = 50) -> tuple[float, dict[str, dict[int, float]]]:
    """Log odds of a good text before any vote, and what each rule's GOOD and BAD votes add.

    Only the counts of vote patterns leave the cluster: three to the power of the
    number of rules at most, whatever the size of the corpus.  The first guess
    takes a text for bad if any rule says so; then the shares of GOOD and BAD
    among a rule's votes on good and on bad texts, and the texts' probabilities,
    are estimated from each other in turn.  Abstaining says nothing.  A rule that
    turns out wrong more often than right weighs 0, so a further bad vote never
    raises the quality and a further good one never lowers it."""
    patterns = [(tuple(row[rule] for rule in rules), row["count"]) for row in votes.groupBy(*rules).count().collect()]
    good = [0.1 if BAD in pattern else 0.9 for pattern, _ in patterns]
    start, weights = 0.0, {}
    for _ in range(rounds):
        start = math.log((sum(n * p for (_, n), p in zip(patterns, good)) + 1)
                         / (sum(n * (1 - p) for (_, n), p in zip(patterns, good)) + 1))
        for k, rule in enumerate(rules):
            # One made-up vote for each kind of text, a tenth of it bad, keeps the shares off 0 and 1.
            on_good, on_bad = {GOOD: 0.9, BAD: 0.1}, {GOOD: 0.9, BAD: 0.1}
            for (pattern, n), p in zip(patterns, good):
                if pattern[k]:
                    on_good[pattern[k]] += n * p
                    on_bad[pattern[k]] += n * (1 - p)
            ratio = {vote: math.log(on_good[vote] / sum(on_good.values()) / (on_bad[vote] / sum(on_bad.values())))
                     for vote in (GOOD, BAD)}
            weights[rule] = {GOOD: max(0.0, ratio[GOOD]), BAD: min(0.0, ratio[BAD])}
        odds = [start + sum(weights[rule][vote] for rule, vote in zip(rules, pattern) if vote) for pattern, _ in patterns]
        good = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds]
    return start, weights


def with_quality(measures: DataFrame, *, least: float = 0.5) -> DataFrame:
    """``measures`` with base_failed, quality (the probability of a good text) and kept.

    base_failed marks texts of fewer than 20 words or with over 30 % of their
    words in repeated windows; they are never kept.  The rules' accuracies are
    estimated on the other texts alone, so any number of short or repetitive
    texts leaves the verdict on the rest as it is."""
    rules = quality_rules()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    votes = measures.filter(~failed).select(*[vote.alias(rule) for rule, vote in rules.items()])
    start, weights = rule_weights(votes, list(rules))
    odds = F.lit(start)
    for rule, vote in rules.items():
        odds = odds + F.when(vote == GOOD, weights[rule][GOOD]).when(vote == BAD, weights[rule][BAD]).otherwise(0.0)
    return (measures.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the corpus."""
    measures = saved(text_measures(read_documents(spark, base_dir, "doc_id", "text")), "quality-measures")
    return with_quality(measures).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept", "quality")
