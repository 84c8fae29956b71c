"""Find secrets in texts: known forms, and strings that look random.

Besides passwords after their names, access keys and long hexadecimal
strings, every long run of letters and digits is a candidate.  Its encoding
is inferred from the characters it uses, and three tests of randomness ask
whether it could be random: how evenly it uses the alphabet, how often it
changes between the alphabet's halves, and how each character depends on
the one before.  Candidates for which randomness is ruled out, with the rate
of false rulings controlled within each range of lengths, are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.llm.common import read_documents, saved, whole_text

# Kinds in their order; each with its pattern, the part whose length counts and its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# A run that may hold a key: long, and with letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
# Characters of each encoding, in order; the first that holds all of a run's characters is inferred.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper_base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
# Wanted share of random strings among those ruled out, and steps of the p-value scale.
FALSE_RATE, STEPS = 0.05, 200


def _spans(text: str, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start, end and kind of the pattern's matches, in code points.

    The pieces between matches and the matches themselves add up to places."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.zip_with(F.split(text, pattern), whole, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("match")))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    placed = F.aggregate(
        F.filter(parts, lambda p: p["match"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda so_far, p: F.struct(
            (so_far["at"] + p["gap"] + p["size"]).alias("at"),
            F.concat(so_far["found"], F.array(F.struct((so_far["at"] + p["gap"]).alias("start"),
                                                       (so_far["at"] + p["gap"] + p["size"]).alias("end"),
                                                       p["match"].alias("match")))).alias("found")),
        lambda done: done["found"])
    order = F.lit([*KINDS, "random"].index(kind))
    return F.transform(F.filter(F.zip_with(placed, counted, lambda p, c: F.struct(p.alias("p"), F.length(c).alias("n"))),
                                lambda x: x["n"] >= least),
                       lambda x: F.struct(x["p"]["start"].alias("start"), order.alias("order"), x["p"]["end"].alias("end"),
                                          F.lit(kind).alias("kind"), x["p"]["match"].alias("match")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _normal_tail(z: str) -> Column:
    """Probability of a normal value of column ``z`` or more, to a few per cent."""
    tail = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * F.col(z) * F.col(z))
    return F.when(F.col(z) >= 0, tail).otherwise(1 - tail)


def randomness(candidates: DataFrame) -> DataFrame:
    """``candidates`` with encoding and p, small where ``match`` can't be random.

    Each test gives a normal deviate under randomness: the alphabet's
    chi-squared (cube-root transform), the number of runs above and below the
    alphabet's middle, and the serial correlation of places in the alphabet.  The
    least of the three p-values counts, times three.  Hyphens are left out, as
    they often only divide a key into groups; the rest of a random string is
    random too."""
    key = F.replace(F.rtrim(F.col("match"), F.lit("=")), F.lit("-"), F.lit(""))
    encoding, alphabet = F.lit("base64"), F.lit(ALPHABETS["base64"])
    for name, letters in reversed(ALPHABETS.items()):
        fits = key.rlike("^[" + letters.replace("-", r"\\-").replace("\\\\", "\\") + "]+$")
        encoding, alphabet = F.when(fits, name).otherwise(encoding), F.when(fits, letters).otherwise(alphabet)
    rows = (candidates.withColumn("encoding", encoding).withColumn("alphabet", alphabet)
            .withColumn("codes", F.transform(F.split(key, ""), lambda c: F.instr(F.col("alphabet"), c).cast("double")))
            .withColumn("n", F.size("codes").cast("double")).withColumn("k", F.length("alphabet").cast("double")))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    pairs = F.zip_with(F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", F.lit(2), F.size("codes") - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    rows = (rows.withColumn("pairs", pairs).withColumn("mean", (F.col("k") + 1) / 2)
            .withColumn("used", F.array_distinct("codes"))
            .withColumn("squares", total(F.transform("used", lambda u: F.pow(F.size(F.filter("codes", lambda c: c == u)), 2.0))))
            .withColumn("chi", (F.col("squares") * F.col("k") / F.col("n") - F.col("n")) / (F.col("k") - 1))
            .withColumn("changes", total(F.transform("pairs", lambda p: (
                (p["a"] > F.col("mean")) != (p["b"] > F.col("mean"))).cast("double"))))
            .withColumn("serial", total(F.transform("pairs", lambda p: (p["a"] - F.col("mean")) * (p["b"] - F.col("mean")))))
            .withColumn("spread", (F.col("k") * F.col("k") - 1) / 12))
    spread = 2 / (9 * (F.col("k") - 1))
    uneven = (F.pow(F.greatest("chi", F.lit(0.0)), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
    links = F.col("n") - 1
    steady = F.abs(F.col("changes") - links / 2) / F.sqrt(links / 4)
    tied = F.abs(F.col("serial")) / (F.col("spread") * F.sqrt(links))
    rows = rows.select(*candidates.columns, "encoding", uneven.alias("uneven"), steady.alias("steady"), tied.alias("tied"))
    least = F.least(_normal_tail("uneven"), 2 * _normal_tail("steady"), 2 * _normal_tail("tied"))
    return rows.withColumn("p", F.least(F.lit(1.0), 3 * least)).select(*candidates.columns, "encoding", "p")


def random_strings(tested: DataFrame, false_rate: float = FALSE_RATE) -> DataFrame:
    """The candidates for which randomness isn't ruled out.

    In each range of lengths (doubling from 20), p-values are counted on a
    logarithmic scale of fixed steps; the largest step whose expected number of
    random strings is within ``false_rate`` of all ruled out is the limit
    (Benjamini-Hochberg).  Only these counts are compared."""
    length = F.floor(F.log2(F.length("match") / 20.0)).cast("int")
    step = F.least(F.lit(STEPS), F.floor(-F.log10(F.greatest("p", F.lit(1e-20))) * (STEPS / 20))).cast("int")
    rows = tested.withColumn("range", length).withColumn("step", step)
    counts = [tuple(r) for r in rows.groupBy("range", "step").count().collect()]
    limit = F.lit(STEPS + 1)
    for group in sorted({r for r, _, _ in counts}):
        found = sorted(((s, n) for r, s, n in counts if r == group), reverse=True)
        everything, so_far, least = sum(n for _, n in found), 0, STEPS + 1
        for at, n in found:
            so_far += n
            if everything * 10 ** (-at * 20 / STEPS) <= false_rate * so_far:
                least = at
        limit = F.when(F.col("range") == group, least).otherwise(limit)
    return rows.filter(F.col("step") < limit).drop("range", "step")


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id, base (spans of known forms) and more (strings that look random).

    Null counts as empty text.  A random string that overlaps a known form adds
    nothing.  Rows of equal doc_id and text get equal spans; rows without doc_id
    get their known forms only.  Other columns are ignored."""
    text = docs.select("doc_id", whole_text().alias("text"))
    known = F.concat(*[F.when(F.col("text").rlike(pattern), _spans("text", kind, pattern, group, least))
                       .otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string,match:string>>"))
                       for kind, (pattern, group, least) in KINDS.items()])
    maybe = F.when(F.col("text").rlike(CANDIDATE), _spans("text", "random", CANDIDATE, 0, 20))
    rows = saved(text.select("doc_id", known.alias("base"), maybe.alias("maybe")), "secret-spans")
    new = F.filter("maybe", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    candidates = (rows.filter("maybe is not null").select("doc_id", F.explode(F.array_distinct(new)).alias("span"))
                  .distinct().select("doc_id", "span", "span.match"))
    found = (random_strings(randomness(saved(candidates, "secret-candidates")))
             .groupBy("doc_id").agg(F.collect_list("span").alias("more")))
    return rows.select("doc_id", "base").join(found, "doc_id", "left")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document of the corpus, by place."""
    found = secret_spans(read_documents(spark, base_dir, "doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).alias("spans"))
