"""Jobs that write, checked by what they leave behind."""

import glob

import pytest

from quotaflow.operators import reports as rp
from quotaflow.plans import jobs
from quotaflow.plans.publish import statement_of
from quotaflow.sources import sinks
from quotaflow.sources.tables import Tables


def test_every_sync_adds_to_one_log(spark, sf0001):
    log = jobs._run_log(spark, sf0001)
    entry = jobs.sync_run_log_entry(spark, sf0001).collect()
    items = jobs.flatten_crm_items(spark, sf0001).count()
    assert [(r.kind, r.status, r.message) for r in entry] == [("manual", "success", f"{items} invoices sincronizadas")]
    before = spark.read.parquet(log).count()
    done = jobs.sync_crm_rebuild(spark, sf0001).collect()
    assert [(r.status, r.message) for r in done] == [("success", f"{items} invoices sincronizadas")]
    assert spark.read.parquet(log).count() == before + 1


def test_statement_of_a_gated_rep_comes_with_its_tests(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    named = {p.name for r in t.ledger.collect() for p in r.participants or []}
    gated = next(r.name for r in t.reps.collect() if r.unit == "UNAU" and r.name in named)
    other = next(r.name for r in t.reps.collect() if r.unit != "UNAU" and r.name in named)
    for rep in (gated, other):
        lines = statement_of(spark, t, rep, str(tmp_path / rep), jobs.POLICY).collect()
        assert {r.line_id for r in lines} == {r.line_id for r in t.ledger.collect() if rep in [p.name for p in r.participants or []]}
    tests = sinks.read_latest(spark, str(tmp_path / gated / "threshold_tests")).collect()
    want = jobs.rep_threshold_statement(spark, sf0001).where(f"rep = '{gated}'").collect()
    assert sorted(map(str, tests)) == sorted(map(str, want)) and tests
    assert not glob.glob(str(tmp_path / other / "*"))
    with pytest.raises(ValueError, match="Nobody"):
        statement_of(spark, t, "Nobody", str(tmp_path), jobs.POLICY)


def test_brief_rep_list(spark, sf0001):
    reps = Tables(spark, sf0001).reps
    got = [tuple(r) for r in rp.rep_overview(reps).collect()]
    assert got == sorted(((r.name, r.unit, r.monthly_threshold) for r in reps.collect() if r.is_leader is None), key=lambda r: r[0].encode())


def test_import_creates_and_updates_reps(spark, sf0001):
    t = Tables(spark, sf0001)
    latest = {r.name: r for r in sorted(jobs.validate_rep_import(spark, sf0001).collect(), key=lambda r: r.row_no) if r.status == "accepted"}
    old = {r.name: r for r in t.reps.collect()}
    got = {r.name: r for r in jobs.import_rep_targets(spark, sf0001).collect()}
    assert set(got) == set(old) | set(latest)
    for name, r in got.items():
        source = latest.get(name, old.get(name))
        assert (r.unit, r.monthly_target, r.threshold_pct) == (source.unit, source.monthly_target, source.threshold_pct)
        if name in latest and r.monthly_target is not None:
            assert r.monthly_threshold == pytest.approx(r.monthly_target * r.threshold_pct / 100)
            assert r.quarterly_threshold == pytest.approx(3 * r.monthly_threshold)
