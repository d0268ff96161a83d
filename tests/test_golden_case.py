"""The worked example: a rebuild from eight documents, checked value by value."""

import pytest

from quotaflow.operators import audits as au
from quotaflow.operators import reports as rp
from quotaflow.plans.rebuild import Sources, ledger_from_report, numbered_report_lines
from tests.fixtures import GOLDEN_POLICY, golden_tables


@pytest.fixture(scope="module")
def golden(spark):
    t = golden_tables(spark)
    src = Sources(t["erp_documents"], t["billing_lines"], t["order_headers"], t["crm_invoices"], t["reps"])
    report = numbered_report_lines(src, GOLDEN_POLICY).cache()
    ledger = ledger_from_report(report, t["reps"], GOLDEN_POLICY).cache()
    return t, report, ledger


def _parts(row):
    return [(p.name, round(p.share, 6), round(p.commission, 6)) for p in row.participants]


def test_ledger_rows(golden):
    _, _, ledger = golden
    rows = {r.invoice_no: r for r in ledger.collect()}
    assert sorted(rows) == ["F001-1", "F001-2", "F001-3", "F001-4", "F001-5", "F001-6", "FC01-1"]
    expected = {
        "F001-1": (1200, 0.22, 1200, True, 12, [("Ana", 0.7, 8.4), ("Beto", 0.3, 3.6)]),
        "F001-2": (500, 0.11, 250, False, 0, [("Ana", 0.7, 0.0), ("Beto", 0.3, 0.0)]),
        "F001-3": (1600, 0.22, 1600, True, 16, [("Beto", 1.0, 16.0)]),
        "F001-4": (100, 0.11, 50, True, 0.5, [("Beto", 1.0, 0.5)]),
        "F001-5": (1000, 0.11, 500, True, 5, [("Caro", 0.7, 3.5), ("Pia", 0.5, 2.5)]),
        "F001-6": (250, 0.22, 250, True, 2.5, [("Sol", 0.7, 1.75)]),
        "FC01-1": (-1000, 0.11, -500, True, -5, [("Caro", 0.7, -3.5), ("Pia", 0.3, -1.5)]),
    }
    for inv, (amount, margin, adjusted, eligible, commission, parts) in expected.items():
        r = rows[inv]
        assert r.amount == pytest.approx(amount), inv
        assert r.margin == pytest.approx(margin), inv
        assert r.adjusted == pytest.approx(adjusted), inv
        assert r.eligible is eligible, inv
        assert r.commission == pytest.approx(commission), inv
        assert _parts(r) == [(n, pytest.approx(s), pytest.approx(c)) for n, s, c in parts], inv
    assert rows["F001-5"].status == "Factura - FC01-1"
    assert rows["FC01-1"].status == "Nota Crédito"
    assert rows["F001-1"].product_family == "Brand-X"


def test_report_keeps_lines_without_rep(golden):
    _, report, _ = golden
    rows = {r.invoice_no: r for r in report.collect()}
    assert len(rows) == 8
    assert rows["FC01-2"].rep1 is None
    assert rows["FC01-2"].amount == pytest.approx(-50)
    assert rows["FC01-2"].margin == 0
    assert rows["F001-4"].rep1 == "Beto" and rows["F001-4"].backfilled
    # src_ord numbers the report consecutively in document order.
    assert sorted(r.src_ord for r in rows.values()) == list(range(1, 9))


def test_rep_commission_totals(golden):
    _, _, ledger = golden
    got = {r.rep: r for r in rp.rep_commission_totals(ledger).collect()}
    assert got["Ana"].commission_usd == pytest.approx(8.4)
    assert got["Ana"].commission_pen == pytest.approx(33.6)
    assert got["Beto"].commission_usd == pytest.approx(20.1)
    assert got["Beto"].commission_pen == pytest.approx(80.4)


def test_audits(golden):
    t, report, _ = golden
    rec = {r.invoice_no: r for r in au.reconcile_amounts(t["erp_documents"], t["billing_lines"], GOLDEN_POLICY).collect()}
    assert len(rec) == 6
    assert [k for k, r in rec.items() if r.is_issue] == ["F001-6"]
    assert rec["F001-6"].amount_diff == pytest.approx(50) and rec["F001-6"].fx_diff == pytest.approx(0.1)
    owners = {r.invoice_no: r.is_issue for r in au.reconcile_owners(report).collect()}
    assert len(owners) == 5
    assert sorted(k for k, v in owners.items() if v) == ["F001-3", "F001-5", "F001-6"]
    conflicts = au.owner_conflicts(t["crm_invoices"]).collect()
    assert sorted(r.src_ord for r in conflicts) == [1, 2]
    service = au.service_owner_audit(report, GOLDEN_POLICY).collect()
    assert [(r.invoice_no, r.is_issue) for r in service] == [("F001-6", True)]
    notes = {r.invoice_no: r for r in au.credit_note_audit(t["erp_documents"], t["billing_lines"], GOLDEN_POLICY).collect()}
    assert notes["FC01-1"].residual == 0 and notes["FC01-1"].found
    assert not notes["FC01-2"].found and notes["FC01-2"].residual is None
    missing = {r.invoice_no: r.missing_fields for r in au.incomplete_rows(report).collect()}
    assert missing == {
        "F001-4": "order_ref",
        "F001-6": "rep2",
        "FC01-1": "order_ref, product",
        "FC01-2": "rep1, rep2, order_ref, product",
    }


def test_scorecard_and_attainment(golden):
    t, _, ledger = golden
    card = {r.rep: r for r in rp.threshold_scorecard(ledger, t["reps"], GOLDEN_POLICY).collect()}
    assert (card["Ana"].m1, card["Ana"].m2, card["Ana"].m3, card["Ana"].passed) == (1200, 500, 0, True)
    assert (card["Beto"].m1, card["Beto"].m2, card["Beto"].passed) == (1600, 100, True)
    assert (card["Dani"].total, card["Dani"].passed) == (0, False)
    att = {r.rep: r for r in rp.rep_quarter_attainment(ledger, t["reps"], GOLDEN_POLICY).collect()}
    assert att["Ana"].total == pytest.approx(1700) and not att["Ana"].passed
    assert att["Beto"].total == pytest.approx(3400) and att["Beto"].passed
