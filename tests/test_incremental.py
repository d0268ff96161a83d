"""Incremental upkeep and chained changes: equal to doing everything at once."""

import datetime as dt
import json
import threading

import pytest
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.plans import jobs
from quotaflow.sources.commits import Conflict, StoredTable, Version
from quotaflow.sources.crm_pages import crm_item_observations, crm_user_directory
from quotaflow.sources.tables import Tables
from quotaflow.streaming import incremental as inc


def test_batches_equal_a_full_rebuild(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    pages = t.crm_item_pages
    known = {r.invoice_no for r in jobs.report_lines_fixed(spark, sf0001).where("rep1 is not null and month is not null").collect()}
    item = next(i for r in pages.collect() for i in json.loads(r.body)["result"]["items"] if i["accountNumber"] in known and i["begindate"] > "2025-04")
    item["ufUnitList"] = ["5103"] if item.get("ufUnitList") != ["5103"] else ["5101"]
    # A page made up for the test: one known item, seen later in another unit.
    late = spark.createDataFrame([(9999, dt.datetime(2030, 1, 1), json.dumps({"result": {"items": [item]}}))], schemas.CRM_PAGES)
    folder, home = str(tmp_path / "pages"), str(tmp_path / "home")

    def run():
        rows = inc.run_incremental_refresh(spark, jobs._sources(t), t.crm_user_pages, folder, home, jobs.POLICY).collect()
        return sorted(map(tuple, rows), key=str)

    def full(some):
        lines = inc.ledger_lines(jobs._sources(t), jobs.POLICY)
        documents = inc.ln.erp_document_keys(t.erp_documents, jobs.POLICY).select("deal", F.col("src_ord").alias("erp_ord"), "invoice_no")
        view = inc.crm_view(lines, documents, crm_item_observations(some), crm_user_directory(t.crm_user_pages), jobs.POLICY)
        return sorted(map(tuple, view.select(*inc.COLUMNS).collect()), key=str)

    table = StoredTable(spark, f"{home}/crm_view", schemas.from_ddl(inc.STORED), "month")
    pages.repartition(1).write.parquet(folder)
    assert run() == full(pages)
    before = table.newest()
    late.write.mode("append").parquet(folder)
    assert run() == full(spark.read.parquet(folder))
    after = table.newest()
    kept = {m for m in before.parts if after.parts[m] == before.parts[m]}
    assert after.number == 2 and kept and kept != set(before.parts)
    pages.limit(1).write.mode("append").parquet(folder)  # lands twice
    assert run() == full(spark.read.parquet(folder)) and table.newest() == after
    log = spark.read.parquet(f"{home}/run_log")
    assert log.count() == 3 and log.where("status = 'success'").count() == 3


def test_view_agrees_with_the_report(spark, sf0001):
    got = {r.line_id: r for r in jobs.incremental_crm_refresh(spark, sf0001).collect()}
    lines = jobs.report_lines_fixed(spark, sf0001).where("rep1 is not null").collect()
    assert set(got) == {r.line_id for r in lines}
    assert all((got[r.line_id].rep1, got[r.line_id].rep2, got[r.line_id].order_ref) == (r.rep1, r.rep2, r.order_ref) for r in lines)


def test_no_writer_undoes_another(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "counts"), schemas.from_ddl("n long"))
    table.commit(table.newest(), table.write_parts(spark.range(1).select(F.col("id").alias("n"))))
    writers = [threading.Thread(target=table.change, args=(lambda rows: rows.select(F.col("n") + 1).toDF("n"),)) for _ in range(3)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    assert table.read(table.newest()).first().n == 3
    with pytest.raises(Conflict):
        table.commit(Version(), {})


def test_recalculation_builds_on_edits_and_new_quotas(spark, sf0001):
    got = {r.line_id: r for r in jobs.recalculate_after_changes(spark, sf0001).collect()}
    edited = {r.line_id: r for r in jobs.apply_ledger_edits(spark, sf0001).collect()}
    ledger = Tables(spark, sf0001).ledger.collect()
    assert set(got) == {k for k, r in edited.items() if r.participants and r.participants[0].name is not None}
    donors, first = {}, {}
    for r in sorted(ledger, key=lambda r: (r.src_ord, r.line_id)):
        if r.invoice_no is not None and edited[r.line_id].manually_edited:
            donors[r.invoice_no] = edited[r.line_id].participants or []
        if r.invoice_no is not None and r.line_id in got:
            first.setdefault(r.invoice_no, r.line_id)
    for r in ledger:
        if r.line_id not in got:
            continue
        g, e = got[r.line_id], edited[r.line_id]
        people = e.participants
        total = sum(p.share or 0 for p in people)
        scale = total if total > 0 and abs(total - 1) > 0.01 else 1
        takes = first.get(r.invoice_no) == r.line_id and r.invoice_no in donors
        if takes:
            people, scale = donors[r.invoice_no], 1
        assert g.names == [p.name for p in people]
        assert g.shares == pytest.approx([(p.share or 0) / scale for p in people])
        pays = g.eligible and e.adjusted is not None and abs(e.adjusted) < float("inf")
        assert g.commission == pytest.approx(e.adjusted * 0.01 if pays else 0)
        assert g.commissions == pytest.approx([g.commission * s for s in g.shares])
        assert g.manually_edited == (True if takes else e.manually_edited)
    impact = {(r.principal, r.year, r.quarter): r for r in jobs.quota_import_impact(spark, sf0001).collect()}
    assert impact
