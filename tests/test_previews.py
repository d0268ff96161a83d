"""Previews, issue lists and the edit-and-rebuild run, against plain Python rules."""

from collections import defaultdict

import pytest

from quotaflow.plans import jobs
from quotaflow.sources.tables import Tables


def test_rebuild_changes(spark, sf0001):
    sums = defaultdict(lambda: [0, 0, 0.0, 0.0])
    sides = (Tables(spark, sf0001).ledger, jobs.report_lines_fixed(spark, sf0001).where("rep1 is not null"))
    for side, rows in enumerate(sides):
        for r in rows.where("invoice_no is not null").select("invoice_no", "amount").collect():
            sums[r.invoice_no][side] += 1
            sums[r.invoice_no][2 + side] += r.amount if r.amount is not None and r.amount == r.amount else 0.0
    found = {r.invoice_no: r for r in jobs.rebuild_changes(spark, sf0001).collect()}
    assert found.keys() == sums.keys()
    for invoice, (old, new, before, after) in sums.items():
        change = "added" if not old else "dropped" if not new else "changed" if old != new or abs(before - after) > 0.01 else "same"
        r = found[invoice]
        assert (r.old_lines, r.new_lines, r.change) == (old, new, change)
        assert (r.old_amount, r.new_amount) == (pytest.approx(before), pytest.approx(after))


def test_report_line_issues(spark, sf0001):
    def blank(v):
        return v is None or v.strip().lower() in ("", "-", "nan")

    expected = set()
    for r in jobs.report_lines_fixed(spark, sf0001).collect():
        missing = ", ".join(c for c in ("rep1", "rep2", "order_ref", "product") if blank(r[c]))
        if missing:
            expected.add(("incomplete_rows", r.line_id, missing))
        if "Serv-" in r["product"] and (r.rep1, r.rep2) != ("Mauro Castrejón",) * 2:
            expected.add(("service_owner_audit", r.line_id, None))
    for r in jobs.reconcile_owners(spark, sf0001).where("is_issue").collect():
        expected.add(("reconcile_owners", r.line_id, None))
    found = [tuple(r) for r in jobs.report_line_issues(spark, sf0001).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_quota_import_impact(spark, sf0001):
    eligible = {r.line_id: r for r in jobs.commission_gate(spark, sf0001).collect()}
    sums = defaultdict(lambda: [0, 0])
    for r in Tables(spark, sf0001).ledger.where("year is not null and month is not null").collect():
        if r.participants and r.participants[0].name is not None:
            key = r.participants[0].name, r.year, (r.month - 1) // 3 + 1
            sums[key][0] += 1
            sums[key][1] += eligible[r.line_id].eligible
    found = jobs.quota_import_impact(spark, sf0001).collect()
    assert {(r.principal, r.year, r.quarter): [r.lines, r.eligible_before] for r in found} == dict(sums)


def test_edits_survive_a_rebuild_and_runs_are_logged(spark, sf0001):
    log = jobs._run_log(spark, sf0001)
    first = {r.invoice_no: r for r in jobs.edit_then_rebuild(spark, sf0001).collect()}
    runs = spark.read.parquet(log).count()
    edited = defaultdict(list)
    for r in jobs.apply_ledger_edits(spark, sf0001).where("manually_edited").collect():
        edited[r.line_id].append([p.name for p in r.participants or []])
    assert first
    for r in first.values():
        assert r.names in edited[r.donor_line_id]
    again = {r.invoice_no: r for r in jobs.edit_then_rebuild(spark, sf0001).collect()}
    assert again == first
    assert spark.read.parquet(log).count() == runs + 1
