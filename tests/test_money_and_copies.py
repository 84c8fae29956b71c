"""Campaign revenue, enrollment balances and copied homework: SQL, brute force and rows made up for each rule."""

import random
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from tests.oracle import assert_same
from tutorflow.operators.joins import latest_before
from tutorflow.operators.set_similarity import similar_sets
from tutorflow.plans import balances, campaigns, plagiarism
from tutorflow.sources.tables import SCHEMAS

CASES = [
    (campaigns.campaign_revenue_attribution, campaigns.CAMPAIGN_REVENUE_ATTRIBUTION_SQL),
    (balances.enrollment_balances, balances.ENROLLMENT_BALANCES_SQL),
    (plagiarism.plagiarism_sources, plagiarism.PLAGIARISM_SOURCES_SQL),
]
T0 = datetime(2026, 1, 1)
HOUR = timedelta(hours=1)


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, base, job, sql):
    assert_same(job(spark, f"{data_root}/{base}"), f"{data_root}/{base}", sql)


def test_latest_before_equals_all_pairs(spark):
    rng = random.Random(2)
    left = [(k, rng.choice([1, 1, 1, 2, 3, None]), T0 + rng.randrange(900) * HOUR) for k in range(300)]
    right = sorted({(rng.choice([1, 1, 1, 2]), T0 + rng.randrange(900) * HOUR) for _ in range(200)})
    right = [(by, ts, f"v{k}") for k, (by, ts) in enumerate(right)]
    found = latest_before(spark.createDataFrame(left, "k int, by int, ts timestamp"),
                          spark.createDataFrame(right, "by int, seen timestamp, value string"), "by", "ts", "seen", "value")
    wanted = {k: max(((s, v) for b, s, v in right if b == by and s <= ts), default=(None, None))[1] for k, by, ts in left}
    assert {r.k: r.value for r in found.collect()} == wanted and None in wanted.values()


def test_first_source_parameter_counts(spark):
    urls = {"http://x/a?utm_source=Mail&utm_source=b": "Mail", "http://x/?a=1&utm_source=ad#utm_source=no": "ad", "http://x/?utm_source=": None,
            "http://x/?my_utm_source=no": None, "http://x/#?utm_source=no": None, None: None}
    rows = [(k, T0 + k * HOUR, None, 7, "s", "page_view", url, None, None, None) for k, url in enumerate(urls)]
    found = campaigns.campaign_visits(spark.createDataFrame(rows, SCHEMAS["app_events"])).collect()
    assert {r.event_ts: r.utm_source for r in found} == {T0 + k * HOUR: s for k, s in enumerate(urls.values()) if s}


def test_balances_of_unknown_currency_price_and_enrollment(spark):
    change = lambda k, price, currency: (k, k, "insert", 1, 1, "active", price, currency, None, T0, T0)
    payment = lambda k, enrollment, amount, status="succeeded": (k, 1, enrollment, D(amount), " usd", status, None, f"r{k}", T0, None)
    log = spark.createDataFrame([change(1, D(9), "usd"), change(2, D(5), None), change(3, None, "EUR")], SCHEMAS["enrollment_log"])
    paid = [payment(1, 1, "4.50"), payment(2, 1, "-0.50", "refunded"), payment(3, 2, "5"), payment(4, 8, "1"), payment(5, None, "1"), payment(6, 1, "4", "failed")]
    found = {tuple(r) for r in balances.balances(log, spark.createDataFrame(paid, SCHEMAS["payments"])).collect()}
    assert found == {(1, "USD", True, "active", D(9), 2, D(4), D(5)), (2, None, True, "active", D(5), 0, D(0), D(5)),
                     (2, "USD", False, None, D(0), 1, D(5), D(-5)), (3, "EUR", True, "active", None, 0, D(0), None),
                     (8, "USD", False, None, D(0), 1, D(1), D(-1))}


@pytest.mark.parametrize("percent", [80, 50])
def test_similar_sets_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    sets = {}
    for k in range(200):
        base = sets[rng.randrange(k)][1] if k % 2 else set(rng.sample(range(400), rng.randint(0, 40))) | set(range(900, 920))
        sets[k] = ("pq"[k % 3 == 0], (base | {rng.randrange(400)}) - {rng.randrange(400), *rng.sample(range(400), 30)})
    frame = spark.createDataFrame([(k, part, sorted(items)) for k, (part, items) in sets.items()], "id bigint, part string, items array<bigint>")
    found = {(r.a, r.b): r.similarity for r in similar_sets(frame, percent).collect()}
    wanted = {(a, b): len(x & y) / len(x | y) for a, (p, x) in sets.items() for b, (q, y) in sets.items()
              if a < b and p == q and x | y and 100 * len(x & y) >= percent * len(x | y)}
    assert found == pytest.approx(wanted) and len(wanted) > 20


def test_source_is_the_most_similar_earlier_one_of_somebody_else(spark):
    words = [f"w{k}" for k in range(40)]
    text = lambda *edits: " ".join(f"new{k}" if k in edits else w for k, w in enumerate(words))
    rows = [(1, 1, text()), (2, 1, text().upper()), (3, 2, text().replace(" ", " ,  ")), (4, 1, text()), (5, 3, text(0)), (6, 4, text(0, 39)),
            (7, 5, "a b"), (8, 5, None), (9, 3, text(0)), (10, 6, text(5, 15, 25, 35))]
    frame = spark.createDataFrame([(k, who, "t", T0 + k * HOUR, code) for k, who, code in rows],
                                  "submission_id bigint, learner_id bigint, task_code string, submitted_ts timestamp, code string")
    found = {r.submission_id: (r.source_id, r.source_learner_id, r.similarity) for r in plagiarism.copied_submissions(frame).collect()}
    near = pytest.approx(37 / 39)
    assert found == {3: (1, 1, 1.0), 4: (3, 2, 1.0), 5: (1, 1, near), 6: (5, 3, near), 9: (1, 1, near)}
