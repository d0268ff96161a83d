"""The payout sheet, name repair and segment packs against plain Python rules."""

from collections import defaultdict

import pytest

from quotaflow.plans import jobs
from quotaflow.sources.tables import Tables


def passing(reps, rows) -> dict:
    """Whether each gated (principal, year, month) beats its threshold; ``rows`` are
    (principal, year, month, product, amount). Others are absent."""
    quota = {}
    for r in sorted(reps, key=lambda r: r.rep_id, reverse=True):
        quota[r.name] = r  # the smallest id stays
    quota = {n: r.monthly_threshold for n, r in quota.items() if r.is_leader is None and r.unit == "UNAU"}
    month, quarter = defaultdict(float), defaultdict(float)
    for name, y, m, product, amount in rows:
        if name in quota and y and m and "Vortexa" in (product or ""):
            value = amount if amount is not None and amount == amount else 0.0
            month[name, y, m] += value
            quarter[name, y, (m - 1) // 3] += value
    return {(n, y, m): s > quota[n] or quarter[n, y, (m - 1) // 3] > 3 * quota[n] for (n, y, m), s in month.items()}


def test_commission_sheet(spark, sf0001):
    lines = jobs.report_lines_fixed(spark, sf0001).where("rep1 is not null").collect()
    beats = passing(Tables(spark, sf0001).reps.collect(), [(r.rep1, r.year, r.month, r["product"], r.amount) for r in lines])
    got = {r.line_id: r for r in jobs.commission_sheet(spark, sf0001).collect()}
    assert len(got) == len(lines)
    for r in lines:
        eligible = beats.get((r.rep1, r.year, r.month), True) if "Vortexa" in r["product"] else True
        total = (None if r.adjusted is None else r.adjusted * 0.01) if eligible else 0.0
        half = r.rep2 is not None and "Ilse" in r.rep2 and "Proy" in r["product"] and r.rep1.strip() != r.rep2.strip()
        rate = r.fx_rate if r.fx_rate is not None and r.fx_rate == r.fx_rate else 0.0
        s = got[r.line_id]
        assert (s.eligible, s.label) == (eligible, "Estándar" if eligible else "Atípico")
        if total is None:
            assert s.total is s.commission1 is s.pen2 is None
        else:
            second = total * (0.5 if half else 0.3)
            assert (s.total, s.commission1, s.commission2, s.pen1, s.pen2) == pytest.approx((total, total * 0.7, second, total * 0.7 * rate, second * rate))


def test_repaired_names(spark, sf001):
    t = Tables(spark, sf001)
    reps = t.reps.collect()
    name_of = {r.rep_id: r.name for r in reps}
    meant = {r["name"]: name_of[r.similar[0]] for r in jobs.rep_name_check(spark, sf001).collect() if r.rep_id is None and len(r.similar) == 1}
    ledger, rows = t.ledger.collect(), {"before": [], "after": []}
    want = {}
    for r in ledger:
        people, merged = r.participants, {}
        for i, p in enumerate(people or []):
            key = meant.get(p.name, p.name)
            merged.setdefault(i if key is None else key, []).append(p.share)
        names = None if people is None else [k if isinstance(k, str) else None for k in merged]
        shares = None if people is None else [s[0] if len(s) == 1 else sum(x or 0 for x in s) for s in merged.values()]
        want[r.line_id] = names, shares, any(p.name in meant for p in people or [])
        for side, name in (("before", people[0].name if people else None), ("after", names[0] if names else None)):
            rows[side].append((name, r.year, r.month, r["product"], r.amount))
    beats = {side: passing(reps, found) for side, found in rows.items()}
    got = {r.line_id: r for r in jobs.repair_rep_names(spark, sf001).collect()}
    assert len(got) == len(ledger) and any(w[2] for w in want.values())
    for i, r in enumerate(ledger):
        g = got[r.line_id]
        assert (g.names, g.shares, g.repaired) == (want[r.line_id][0], pytest.approx(want[r.line_id][1]), want[r.line_id][2])
        for side in ("before", "after"):
            name, year, month, product, _ = rows[side][i]
            eligible = beats[side].get((name, year, month), True) if "Vortexa" in (product or "") else True
            assert g[f"eligible_{side}"] == eligible
            pays = eligible and r.adjusted is not None and abs(r.adjusted) < float("inf")
            assert g[f"commission_{side}"] == pytest.approx(r.adjusted * 0.01 if pays else 0.0)


def test_report_packs_of_all_segments(spark, sf0001):
    got = {(r.segment, r.dataset): r.rows for r in jobs.publish_report_pack_segments(spark, sf0001).collect()}
    assert len(got) == 9 + 5 + 3
    assert all(rows == got["all", dataset] for (_, dataset), rows in got.items())
    lines = jobs.report_lines_fixed(spark, sf0001)
    issues = jobs.report_line_issues(spark, sf0001)
    assert got["all", "report_lines"] == lines.count()
    assert got["all", "reconcile_owners"] == lines.where("order_ref is not null").count()
    assert got["all", "service_owner_audit"] == lines.where("contains(product, 'Serv-')").count()
    assert got["all", "incomplete_rows"] == issues.where("audit = 'incomplete_rows'").count()
    assert got["all", "validation_summary"] == 8
    assert got["all", "threshold_scorecard"] == jobs.threshold_scorecard(spark, sf0001).count()
