import pytest

from tutorflow.plans import dropout
from tutorflow.plans.enrollments import distinct_changes
from tutorflow.operators.changefeed import winners
from tutorflow.sources.tables import SCHEMAS, read_table

NAMES = ("enrollment_log", "attendance", "submissions")
TIMES = {"enrollment_log": "changed_ts", "attendance": "synced_ts", "submissions": "submitted_ts"}


def states_before(log, instant):
    known = distinct_changes(log.filter(f"changed_ts < TIMESTAMP '{instant}'"))
    return {r.enrollment_id: None if r.is_deleted else r.status for r in winners(known, "enrollment_id", ["status"]).collect()}


def test_risks_foretell_later_drops(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.1", name) for name in NAMES]
    risks = {r.enrollment_id: r.risk for r in dropout.dropout_risks(*tables).collect()}
    now, later = states_before(tables[0], "2026-01-01 00:00:00Z"), states_before(tables[0], "2026-01-29 00:00:00Z")
    assert set(risks) == {key for key, status in now.items() if status in ("active", "paused")}
    dropped = [risk for key, risk in risks.items() if later[key] == "dropped"]
    kept = [risk for key, risk in risks.items() if later[key] != "dropped"]
    assert len(dropped) >= 100
    right = sum((a > b) + (a == b) / 2 for a in dropped for b in kept)
    assert right / (len(dropped) * len(kept)) > 0.8
    assert abs(sum(risks.values()) / len(risks) - len(dropped) / len(risks)) < 0.02


def test_later_rows_never_matter(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in NAMES]
    known = [table.filter(f"{TIMES[name]} < TIMESTAMP '{dropout.AS_OF}'") for name, table in zip(NAMES, tables)]
    with_later, without = ({r.enrollment_id: r.risk for r in dropout.dropout_risks(*each).collect()} for each in (tables, known))
    assert with_later == pytest.approx(without, abs=1e-6) and with_later


def test_without_past_drops_and_empty(spark):
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in NAMES}
    assert dropout.dropout_risks(*empty.values()).count() == 0
    log = spark.sql("""SELECT 1L AS change_id, 5L AS enrollment_id, 'insert' AS op, 7L AS learner_id, 8L AS cohort_id, 'active' AS status,
                       TIMESTAMP '2025-12-30 00:00:00Z' AS changed_ts, TIMESTAMP '2025-12-30 00:00:00Z' AS ingested_ts""")
    assert [tuple(r) for r in dropout.dropout_risks(log, empty["attendance"], empty["submissions"]).collect()] == [(5, 7, 8, 0.5)]
