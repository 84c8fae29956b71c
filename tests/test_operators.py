"""Operators against brute-force versions on small random rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.oracle import normalized
from tutorflow.operators import changefeed as cf
from tutorflow.operators.chains import downline, follow_chains
from tutorflow.operators.joins import asof_lookup, binned_range_join, validity_intervals

T0 = dt.datetime(2025, 1, 1)


def test_asof_lookup_against_scan(spark):
    rnd = random.Random(1)
    rates = {}
    for cur in ("EUR", "GBP"):
        t = T0
        for _ in range(40):
            t += dt.timedelta(hours=rnd.choice([1, 5, 24, 70]))
            rates.setdefault(cur, []).append((t, rnd.random()))
    right = spark.createDataFrame([(c, t, v) for c, rows in rates.items() for t, v in rows],
                                  "cur string, ts timestamp, v double")
    pts = [(i, rnd.choice(["EUR", "GBP", "XXX"]), T0 + dt.timedelta(hours=rnd.uniform(-30, 1500)))
           for i in range(300)]
    pts += [(1000, "EUR", rates["EUR"][3][0]), (1001, "EUR", rates["EUR"][-1][0])]
    left = spark.createDataFrame(pts, "id long, cur string, ts timestamp")
    got = normalized(asof_lookup(left, validity_intervals(right, "cur", "ts", ["v"]), "cur", "ts", "cur",
                                 ["v"], bin_seconds=86_400).select("id", "v").collect())
    want = []
    for i, cur, ts in pts:
        before = [(t, v) for t, v in rates.get(cur, []) if t <= ts]
        want.append((i, max(before)[1] if before else None))
    assert got == normalized(want)


def test_binned_range_join_against_pairs(spark):
    rnd = random.Random(2)
    ranges = [(i, rnd.randrange(4), T0 + dt.timedelta(minutes=rnd.randrange(0, 5000)), rnd.randrange(0, 400))
              for i in range(150)]
    points = [(j, rnd.randrange(4), T0 + dt.timedelta(minutes=rnd.randrange(0, 5500))) for j in range(600)]
    r = spark.createDataFrame([(i, k, s, s + dt.timedelta(minutes=m)) for i, k, s, m in ranges],
                              "rid long, rk int, s timestamp, e timestamp")
    p = spark.createDataFrame(points, "pid long, pk int, ts timestamp")
    for inclusive in (False, True):
        got = normalized(binned_range_join(p, r, "pk", "ts", "rk", "s", "e", 3600, inclusive)
                         .select("rid", "pid").collect())
        want = [(i, j) for i, k, s, m in ranges for j, pk, ts in points
                if pk == k and s <= ts and (ts <= s + dt.timedelta(minutes=m) if inclusive
                                            else ts < s + dt.timedelta(minutes=m))]
        assert got == normalized(want)


def _walk(parent, v):
    seen, cur, depth = {v}, v, 0
    while parent.get(cur) is not None:
        cur = parent[cur]
        if cur in seen:
            return None, None
        seen.add(cur)
        depth += 1
    return cur, depth


def test_chains_and_downline_against_walks(spark):
    rnd = random.Random(3)
    n = 200
    ref = {}
    for v in range(n):
        x = rnd.random()
        ref[v] = None if x < 0.3 else (v if x < 0.33 else (n + 5 if x < 0.36 else rnd.randrange(n)))
    nodes = spark.createDataFrame([(v, p) for v, p in ref.items()], "id long, ref long")
    parent = {v: (p if p is not None and p in ref else None) for v, p in ref.items()}
    got = {r.id: (r.root_id, r.depth) for r in follow_chains(nodes, "id", "ref").collect()}
    assert got == {v: _walk(parent, v) for v in ref}

    down = {r.id: (r.n_direct, r.n_downline, r.levels) for r in downline(nodes, "id", "ref").collect()}
    children = {}
    for v, p in parent.items():
        if p is not None and p != v:
            children.setdefault(p, []).append(v)
    for a in ref:
        dist, frontier = {a: 0}, [a]
        while frontier:
            nxt = []
            for u in frontier:
                for c in children.get(u, []):
                    if c not in dist:
                        dist[c] = dist[u] + 1
                        nxt.append(c)
            frontier = nxt
        members = [d for v, d in dist.items() if v != a]
        assert down[a] == (len(children.get(a, [])), len(members), max(members, default=0)), a


def test_change_winners_ignore_landing_order(spark, scratch):
    rnd = random.Random(4)
    rows, cid = [], 0
    for e in range(60):
        for _ in range(rnd.randrange(1, 6)):
            cid += 1
            ts = T0 + dt.timedelta(hours=rnd.randrange(0, 10))
            rows.append((cid, e, rnd.choice(["insert", "update", "delete"]), rnd.choice(["a", "b"]), ts,
                         ts + dt.timedelta(hours=rnd.randrange(0, 100))))
    rows += rows[:15]  # re-sent copies
    schema = "change_id long, k long, op string, status string, changed_ts timestamp, ingested_ts timestamp"
    rank = {"insert": 0, "update": 1, "delete": 2}
    distinct = {r[0]: r for r in rows}.values()
    want = {}
    for r in distinct:
        key = (r[4], rank[r[2]], r[5], r[0])
        if r[1] not in want or key > want[r[1]][0]:
            want[r[1]] = (key, r)
    live = sorted((k, v[1][3]) for k, v in want.items() if v[1][2] != "delete")
    rnd.shuffle(rows)
    target = f"{scratch}/cf-prop"
    for lo in range(0, len(rows), 40):
        batch = spark.createDataFrame(rows[lo:lo + 40], schema)
        cf.merge_changes(spark, batch, target, "k", ["status"], n_buckets=4)
    got = sorted((r.k, r.status) for r in cf.read_current(spark, target).collect())
    assert got == live


def test_running_totals_match_plain_window(spark):
    from pyspark.sql import Window

    from tutorflow.operators.windows import running_totals
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 2, 2, 2, 3]), T0 + dt.timedelta(hours=rnd.choice([0, 1, 5, 30, 200, 900]) * rnd.random()),
             rnd.randrange(-500, 5000)) for i in range(400)]
    rows += [(1000 + i, 2, T0, 7) for i in range(3)]  # ties on time, broken by id
    df = spark.createDataFrame(rows, "id long, k int, ts timestamp, v long")
    got = running_totals(df, ["k"], "ts", "id", "v", bucket_seconds=3 * 3600)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
                     F.lag("v", 2).over(w).alias("l2"), F.lag("v", 1).over(w).alias("l1"))
    want_rows = {r.id: (r.s, r.c, [x for x in (r.l2, r.l1) if x is not None]) for r in want.collect()}
    got_rows = {r.id: (r.run_sum, r.run_count, list(r.prev_values)) for r in got.collect()}
    assert got_rows == want_rows
