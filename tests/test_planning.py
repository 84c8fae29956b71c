"""Link audit, capacity forecast and task difficulty."""

import random

import numpy as np
import pytest

from tests.oracle import assert_same
from tutorflow.plans import difficulty, forecasts, links
from tutorflow.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
def test_links_match_sql(spark, data_root, base):
    d = f"{data_root}/{base}"
    assert_same(links.table_link_audit(spark, d), d, links.TABLE_LINK_AUDIT_SQL)


def test_broken_values_are_listed_and_empty_tables_count(spark, scratch):
    names = {name for child, _, parent in links.LINKS for name in (child, parent)}
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in names}
    tables["learners"] = spark.sql("SELECT * FROM VALUES (1L, 1L), (2L, 9L), (3L, 9L), (4L, NULL) AS t(learner_id, referred_by)")
    path = f"{scratch}/link-states"
    links.write_link_states(tables, path)
    states = links.read_link_states(spark, path)
    missing = states.filter("state = 'missing'").select("link", "value", "n_rows").collect()
    assert [tuple(row) for row in missing] == [("learners.referred_by", 9, 2)]
    found = {row.link: tuple(row)[1:] for row in links.link_summary(states).collect()}
    assert len(found) == 15 and found.pop("learners.referred_by") == (4, 1, 2, 1)
    assert set(found.values()) == {(0, 0, 0, 0)}


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
def test_forecast_matches_sql(spark, data_root, base):
    d = f"{data_root}/{base}"
    assert_same(forecasts.cohort_capacity_forecast(spark, d), d, forecasts.COHORT_CAPACITY_FORECAST_SQL)


def test_later_changes_never_matter_to_the_forecast(spark, sf001):
    log, cohorts = read_table(spark, sf001, "enrollment_log"), read_table(spark, sf001, "cohorts")
    known = log.filter("changed_ts < TIMESTAMP '2026-01-01 00:00:00Z'")
    assert known.count() < log.count()
    assert sorted(forecasts.capacity_forecast(known, cohorts).collect()) == sorted(forecasts.capacity_forecast(log, cohorts).collect())


def solved_directly(tries):
    """Difficulties by Newton's method on all abilities and difficulties at once."""
    learners, tasks = ({v: k for k, v in enumerate(sorted({t[i] for t in tries}))} for i in (0, 1))
    a = np.array([learners[t[0]] for t in tries])
    b = np.array([len(learners) + tasks[t[1]] for t in tries])
    y = np.array([float(t[2]) for t in tries])
    x = np.zeros(len(learners) + len(tasks))
    for _ in range(50):
        p = 1 / (1 + np.exp(x[b] - x[a]))
        slope, curve = x.copy(), np.eye(len(x))
        np.add.at(slope, a, p - y)
        np.add.at(slope, b, y - p)
        for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
            np.add.at(curve, (i, j), sign * p * (1 - p))
        x -= np.linalg.solve(curve, slope)
    assert np.abs(slope).max() < 1e-9
    return {task: 1 / (1 + np.exp(x[len(learners) + k])) for task, k in tasks.items()}


def test_difficulty_equals_a_direct_solver(spark):
    # Made-up tries: learners of two courses, of which few take both; one task nobody solves, one everybody does.
    rng = random.Random(5)
    rows = []
    for learner in range(80):
        ability = rng.gauss(0, 1.5)
        for task in range(24):
            if (task < 12) == (learner < 42) or learner in (40, 41):
                for attempt in range(rng.choice([0, 1, 1, 2])):
                    right = task == 3 or task != 7 and rng.random() < 1 / (1 + np.exp((task % 12) / 3 - 2 - ability))
                    rows.append((len(rows), learner, f"T{task}", rng.randint(1, 5), rng.choice([None, "accepted" if right else "wrong_answer"])))
    first = {}
    for number, learner, task, at, verdict in sorted(rows, key=lambda r: (r[3], r[0])):
        if verdict:
            first.setdefault((learner, task), verdict == "accepted")
    tries = [(*key, solved) for key, solved in first.items()]
    table = spark.createDataFrame(rows, "submission_id bigint, learner_id bigint, task_code string, second int, verdict string")
    found = difficulty.task_difficulty(table.withColumn("submitted_ts", table.second.cast("timestamp"))).collect()
    wanted = solved_directly(tries)
    assert {r.task_code: r.n_tries for r in found} == {task: sum(t[1] == task for t in tries) for task in wanted}
    assert {r.task_code: r.n_solved for r in found} == {task: sum(t[1] == task and t[2] for t in tries) for task in wanted}
    for row in found:
        assert row.solve_chance == pytest.approx(wanted[row.task_code], rel=1e-3)


def test_difficulty_without_tries(spark):
    assert difficulty.task_difficulty(spark.createDataFrame([], SCHEMAS["submissions"])).count() == 0
