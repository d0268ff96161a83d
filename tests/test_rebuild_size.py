"""Rebuilds of large ledgers move few lines, and give the same rows as small ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.operators import audits as au
from quotaflow.operators import commission as cm
from quotaflow.plans.publish import publish_report_pack
from quotaflow.plans.rebuild import Sources, ledger_from_report, rebuild, report_with_overrides
from quotaflow.plans.summary import validation_summary
from quotaflow.sources import sinks
from quotaflow.sources.tables import Tables
from tests.fixtures import GOLDEN_POLICY, golden_tables


def edited(ledger):
    """The ledger with the reps of F001-1 and F001-5 edited by hand (invented names)."""
    reps = F.array(F.struct(F.lit("Eva").alias("name"), F.lit(0.4).alias("share"), F.lit(0.0).alias("commission")))
    hit = F.col("invoice_no").isin("F001-1", "F001-5")
    return ledger.withColumns({"participants": F.when(hit, reps).otherwise(F.col("participants")), "manually_edited": F.when(hit, F.lit(True))})


def test_rebuild_in_place_carries_the_same_overrides(spark, tmp_path, monkeypatch):
    t = golden_tables(spark)
    src = Sources(t["erp_documents"], t["billing_lines"], t["order_headers"], t["crm_invoices"], t["reps"])
    plain = rebuild(spark, src, None, f"{tmp_path}/plain", GOLDEN_POLICY)
    previous = edited(plain.ledger)
    expected = cm.carry_overrides(ledger_from_report(plain.report, t["reps"], GOLDEN_POLICY), previous).select(plain.ledger.columns)
    small = rebuild(spark, src, previous, f"{tmp_path}/small", GOLDEN_POLICY)
    monkeypatch.setattr(sinks, "IN_PLACE_BYTES", 0)
    large = rebuild(spark, src, previous, f"{tmp_path}/large", GOLDEN_POLICY)
    rows = sorted(expected.collect(), key=lambda r: r.src_ord)
    assert [r.invoice_no for r in rows if r.manually_edited] == ["F001-1", "F001-5"]
    for built in (small, large):
        assert sorted(built.ledger.collect(), key=lambda r: r.src_ord) == rows
        assert built.report.columns == plain.report.columns
    patched = {r.invoice_no: r for r in report_with_overrides(large.marked_report, large.ledger).collect()}
    assert len(patched) == 8
    assert (patched["F001-1"].overridden, patched["F001-1"].rep1, patched["F001-1"].rep2) == (True, "Eva", None)
    assert (patched["F001-3"].overridden, patched["F001-3"].rep1, patched["F001-3"].commission1) == (False, "Beto", None)


def test_lines_written_in_place_are_not_gathered_by_month(spark, tmp_path):
    lines = spark.range(0, 80, 1, 8).select("id", F.lit(2025).alias("year"), F.lit(1).alias("month"))
    files = {}
    for in_place in (False, True):
        path = sinks.write_ledger_version(lines, f"{tmp_path}/{in_place}", in_place=in_place)
        written = spark.read.parquet(path)
        assert written.count() == 80
        files[in_place] = len(written.inputFiles())
    assert files == {False: 1, True: 8}


def test_report_pack_works_out_each_audit_once(spark, tmp_path, monkeypatch):
    for name, rows in golden_tables(spark).items():
        rows.write.parquet(f"{tmp_path}/in/{name}.parquet")
    spark.createDataFrame([], schemas.LEDGER).write.parquet(f"{tmp_path}/in/ledger.parquet")
    t = Tables(spark, f"{tmp_path}/in")
    sources = t.erp_documents, t.billing_lines
    audits = au.reconcile_amounts(*sources, GOLDEN_POLICY), au.owner_conflicts(t.crm_invoices), au.credit_note_audit(*sources, GOLDEN_POLICY)
    worked_out = []
    for name in ("reconcile_amounts", "owner_conflicts", "credit_note_audit"):
        monkeypatch.setattr(au, name, lambda *args, name=name, job=getattr(au, name): worked_out.append(name) or job(*args))
    pack = {(r.segment, r.dataset): r for r in publish_report_pack(spark, t, f"{tmp_path}/out", ("logistics", "all"), GOLDEN_POLICY).collect()}
    assert sorted(worked_out) == ["credit_note_audit", "owner_conflicts", "reconcile_amounts"]
    report = spark.read.parquet(pack["all", "report_lines"].path)
    expected = validation_summary(report, *audits, GOLDEN_POLICY).where("kind = 'rule'").drop("kind")
    for segment in ("logistics", "all"):
        assert sorted(spark.read.parquet(pack[segment, "validation_summary"].path).collect()) == sorted(expected.collect())
