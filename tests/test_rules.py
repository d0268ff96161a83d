"""Rule cases on small hand-built rows, each checked against a plain Python
statement of the rule (brute force) or an exact round trip."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.functions import (
    clean_invoice_no,
    extract_order_ref,
    fold_accents,
    is_blank,
    round_half_even,
    sanitize_numbers,
)
from quotaflow.operators import commission as cm
from quotaflow.operators import maintenance as mt
from quotaflow.operators import reports as rp
from quotaflow.policy import STANDARD_POLICY
from tests.fixtures import frame

P = "array<struct<name:string,share:double,commission:double>>"


def test_text_functions(spark):
    rows = [("Núñez  ",), ("MARBÁN",), ("straße",), (None,), (" - ",), ("NaN",), ("\tnan",), ("x",)]
    df = spark.createDataFrame(rows, "s string").select(
        fold_accents(F.col("s")).alias("f"), is_blank(F.col("s")).alias("b")
    )
    got = [(r.f, r.b) for r in df.collect()]
    assert got == [
        ("Nunez  ", False), ("MARBAN", False), ("strae", False), (None, True),
        (" - ", True), ("NaN", True), ("\tnan", True), ("x", False),
    ]


def test_keys(spark):
    rows = [("F001-1 copia", "Venta OPCI-12 y OPCI-13"), ("", "opci-5"), (None, None), ("F002-9", "OPCI-")]
    got = spark.createDataFrame(rows, "n string, t string").select(
        clean_invoice_no(F.col("n")).alias("n"), extract_order_ref(F.col("t")).alias("o")
    ).collect()
    assert [(r.n, r.o) for r in got] == [("F001-1", "OPCI-12"), ("", None), (None, None), ("F002-9", None)]


def test_round_half_even(spark):
    xs = [1.015, 2.675, 0.125, -0.125, 1.005, 12.345]
    got = [r.r for r in spark.createDataFrame([(x,) for x in xs], "x double").select(
        round_half_even(F.col("x")).alias("r")).collect()]
    assert got == [round(x * 100) / 100 for x in xs]


def test_sanitize_numbers_nested(spark):
    rows = [("a", float("nan"), [("n", float("inf"), None)]), ("b", None, None), ("c", 1.5, [])]
    df = spark.createDataFrame(rows, f"id string, x double, participants {P}")
    got = sanitize_numbers(df).collect()
    assert got[0].x == 0.0 and got[0].participants[0].share == 0.0 and got[0].participants[0].commission == 0.0
    assert got[1].x == 0.0 and got[1].participants is None
    assert got[2].x == 1.5 and got[2].participants == []


def test_renormalize_example(spark):
    rows = [("l1", 10.0, [("A", 0.7, 0.0), ("B", 0.5, 0.0)]), ("l2", float("nan"), [("A", 1.0, 3.0)]),
            ("l3", 5.0, []), ("l4", 5.0, [("A", 0.7, None)])]
    df = spark.createDataFrame(rows, f"line_id string, commission double, participants {P}")
    got = {r.line_id: r for r in cm.renormalize_shares(df, STANDARD_POLICY).collect()}
    assert [p.share for p in got["l1"].participants] == pytest.approx([7 / 12, 5 / 12])
    assert [p.commission for p in got["l1"].participants] == pytest.approx([70 / 12, 50 / 12])
    assert got["l2"].participants[0].commission == 0.0
    assert got["l3"].participants == []
    assert got["l4"].participants[0].share == 1.0  # 0.7 alone is rescaled to 1


def test_validate_edits_reasons(spark):
    ledger = spark.createDataFrame([("L1",), ("L2",)], "line_id string")
    edits = [
        (1, "L9", 5.0, None), (2, "L1", None, []), (3, "L1", None, [("A", -0.1, None)]),
        (4, "L1", None, [("A", 2.0, None), ("a", 0.0, None)]), (5, "L1", None, [("A", 2.1, None)]),
        (6, "L2", None, [("A", 0.5, None), ("A", 0.5, None)]), (7, "L2", None, None),
    ]
    df = spark.createDataFrame(
        [(i, l, a, p, dt.datetime(2026, 1, 1)) for i, l, a, p in edits], schemas.LEDGER_EDITS
    )
    got = {r.edit_id: r.reason for r in mt.validate_edits(df, ledger, STANDARD_POLICY).collect()}
    assert got == {1: "unknown_line", 2: "empty_participants", 3: "share_out_of_range", 4: None,
                   5: "share_out_of_range", 6: "repeated_name", 7: None}


def _brute_rep_changes(reps, changes):
    """The rule stated sequentially: apply each change in order to a dict."""
    table = {r[0]: dict(zip(mt.REP_COLUMNS, r)) for r in reps}
    accepted = {}
    for ch in sorted(changes, key=lambda c: (c[7], c[0])):
        cid, op, rid, name, unit, target, pct, _ = ch
        if op == "create":
            ok = name is not None and target is not None and pct is not None and all(
                v["name"] != name for v in table.values())
            if ok:
                new_id = "rpnew" + format(cid, "X").rjust(12, "0")
                m = target * pct / 100.0
                table[new_id] = dict(zip(mt.REP_COLUMNS, (new_id, name, unit, target, pct, m, 3.0 * m, m, None)))
        else:
            ok = rid in table
            if ok and op == "delete":
                del table[rid]
            elif ok:
                rec = table[rid]
                for k, v in (("unit", unit), ("monthly_target", target), ("threshold_pct", pct)):
                    if v is not None:
                        rec[k] = v
                if target is not None or pct is not None:
                    m = None if rec["monthly_target"] is None or rec["threshold_pct"] is None else (
                        rec["monthly_target"] * rec["threshold_pct"] / 100.0)
                    rec.update(monthly_threshold=m, quarterly_threshold=None if m is None else 3.0 * m, goal_threshold=m)
        accepted[cid] = ok
    return table, accepted


def test_rep_changes_match_sequential_rule(spark):
    rng = random.Random(7)
    names = ["Ana", "Beto", "Caro", "ana"]
    reps = [(f"r{i}", names[i % 4], "UNAU", 1000.0 + i, 50.0, 1.0, 3.0, 1.0, None) for i in range(6)]
    changes = []
    for cid in range(1, 41):
        op = rng.choice(["create", "update", "delete", "update"])
        when = dt.datetime(2026, 6, 1) + dt.timedelta(hours=rng.randint(0, 10))  # ties on purpose
        if op == "create":
            changes.append((cid, op, None, rng.choice(names + ["Dani", None]), "UNAI",
                            rng.choice([500.0, None]), 60.0, when))
        else:
            changes.append((cid, op, rng.choice([f"r{i}" for i in range(8)]), None,
                            rng.choice([None, "UNVA"]), rng.choice([None, 2000.0]), rng.choice([None, 70.0]), when))
    new_reps, checked = mt.apply_rep_changes(frame(spark, "reps", reps), frame(spark, "rep_changes", changes))
    table, accepted = _brute_rep_changes(reps, changes)
    got = {r.rep_id: r.asDict() for r in new_reps.collect()}
    assert set(got) == set(table)
    for rid, rec in table.items():
        for k, v in rec.items():
            assert got[rid][k] == (pytest.approx(v) if isinstance(v, float) else v), (rid, k)
    assert {r.change_id: r.accepted for r in checked.collect()} == accepted


def test_commission_gate_brute_force(spark):
    rng = random.Random(3)
    reps = [("r1", "Ana", "UNAU", 0.0, 0.0, 1000.0, 3000.0, 1000.0, None),
            ("r2", "Beto", "UNAI", 0.0, 0.0, 10.0, 30.0, 10.0, None),
            ("r3", "Lia", "UNAU", 0.0, 0.0, 10.0, 30.0, 10.0, False)]
    rows = []
    for i in range(200):
        who = rng.choice(["Ana", "Beto", "Lia", "Zed", None])
        prod = rng.choice(["Vortexa X", "vortexa y", "Other", None])
        year, month = rng.choice([(2025, 1), (2025, 2), (2025, 4), (2026, 1), (None, None)])
        amt = rng.choice([rng.uniform(-100, 900), None, float("nan"), 1000.0])
        rows.append((f"l{i}", who, prod, year, month, amt))
    df = spark.createDataFrame(rows, "line_id string, principal string, product string, year int, month int, amount double")
    got = {r.line_id: r.eligible for r in cm.commission_gate(df, frame(spark, "reps", reps), STANDARD_POLICY).collect()}
    thr = {"Ana": 1000.0}
    sums = {}
    for _, who, prod, y, m, a in rows:
        if who in thr and prod and "Vortexa" in prod and y is not None:
            v = 0.0 if a is None or a != a else a
            sums[(who, y, m)] = sums.get((who, y, m), 0.0) + v
    for lid, who, prod, y, m, a in rows:
        gated = who in thr and prod is not None and "Vortexa" in prod and y is not None
        if not gated:
            assert got[lid] is True
            continue
        q = sum(v for (w, yy, mm), v in sums.items() if w == who and yy == y and (mm - 1) // 3 == (m - 1) // 3)
        assert got[lid] == (q > 3 * thr[who] or sums[(who, y, m)] > thr[who]), lid


def test_global_positions_and_paging(spark):
    rng = random.Random(5)
    rows = [(f"id{i:04d}", rng.choice([None, dt.datetime(2025, rng.randint(1, 12), rng.randint(1, 28))]),
             f"F{i}", "c", "p", float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "line_id string, doc_date timestamp_ntz, invoice_no string, customer string, product string, amount double").repartition(7)
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1].timestamp() if r[1] else 0), r[0]))
    full = rp.page_ledger(df, skip=0, limit=0).orderBy("position").collect()
    assert [r.line_id for r in full] == [r[0] for r in expected]
    assert [r.position for r in full] == list(range(1, 501))
    page = rp.page_ledger(df, skip=20, limit=10).orderBy("position").collect()
    assert [r.line_id for r in page] == [r[0] for r in expected[20:30]]
    assert {r.total for r in page} == {500}


def test_deep_pages_gather_few_rows(spark):
    rng = random.Random(6)
    busy = dt.datetime(2025, 5, 5)
    dates = [None, busy, busy, busy + dt.timedelta(hours=3), dt.datetime(2025, 6, 1), dt.datetime(2024, 2, 29)]
    rows = [(rng.choice([None, "", "a", "é", f"id{i:04d}", f"{i:x}"]), rng.choice(dates), f"F{i}", "c", "p", 1.0) for i in range(400)]
    df = spark.createDataFrame(rows, "line_id string, doc_date timestamp_ntz, invoice_no string, customer string, product string, amount double").repartition(5)
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1].timestamp() if r[1] else 0), r[0] is not None, (r[0] or "").encode()))
    for skip in (0, 37, 150, 290, 396, 400, 1000):
        page = rp.page_ledger(df, skip=skip, limit=7, gathered=3).orderBy("position").collect()
        assert [(r.position, r.line_id, r.doc_date) for r in page] == [
            (skip + 1 + i, r[0], r[1]) for i, r in enumerate(expected[skip:skip + 7])]
    ids = [(f"{i:06d}", busy) for i in range(3000)]
    near, before = rp.rows_near_page(spark.createDataFrame(ids, "line_id string, doc_date timestamp_ntz"), 2500, 100)
    assert before <= 100 and near.count() == 500 + before


def test_source_side_donors_equal_line_side_donors(spark, sf001):
    """Backfill and margin donors computed from the sources give the same
    lines as donors aggregated over the joined lines themselves."""
    from quotaflow.operators import lines as ln
    from quotaflow.sources.tables import Tables

    t = Tables(spark, sf001)
    keyed = ln.erp_document_keys(t.erp_documents, STANDARD_POLICY)
    units = ln.business_unit_lookup(t.crm_invoices)
    base = (
        ln.document_lines(t.erp_documents, t.billing_lines, STANDARD_POLICY)
        .join(ln.order_header_lookup(t.order_headers), "order_ref", "left")
        .join(units, "invoice_no", "left")
    )
    cols = ["line_id", "rep1", "rep2", "unit", "leader", "backfilled", "raw"]
    fast = ln.backfill_by_deal(
        ln.inherit_credit_margin(base, STANDARD_POLICY, ln.margin_donors(keyed, t.billing_lines)),
        ln.deal_donors(keyed, t.billing_lines, t.order_headers, units),
    ).select(*cols)
    slow = ln.backfill_by_deal(ln.inherit_credit_margin(base, STANDARD_POLICY)).select(*cols)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_crm_rows_follow_fetch_time(spark):
    """An item fetched again later wins, also when its first fetch was on a higher page."""
    from quotaflow.operators.lines import business_unit_lookup
    from quotaflow.sources import crm_pages

    def page(no: int, hour: int, *items: tuple[int, int]) -> tuple:
        listed = [{"id": i, "title": "", "accountNumber": f"F001-{i}", "begindate": "2025-06-01T00:00:00", "ufUnitList": [unit]} for i, unit in items]
        return no, dt.datetime(2025, 7, 1, hour), json.dumps({"result": {"items": listed}})

    pages = spark.createDataFrame([page(9, 1, (1, 5101), (2, 5101)), page(2, 5, (1, 5102)), page(9, 3, (2, 5103))], schemas.CRM_PAGES)
    users = spark.createDataFrame([], "user_id long, name string")
    items = crm_pages.decoded_items(crm_pages.crm_item_observations(pages), users, dt.date(2025, 3, 1))
    export = crm_pages.crm_items_as_export(items)
    assert [(r.src_ord, r.crm_id, r.unit) for r in export.orderBy("src_ord").collect()] == [
        (1, 1, "UN AU"), (2, 2, "UN AU"), (3, 2, "UN VA"), (4, 1, "UN AI")]
    assert sorted(r.unit for r in business_unit_lookup(export).collect()) == ["UN AI", "UN VA"]
