"""Streaming and write jobs: replays change nothing, overrides survive a
rebuild, written tables read back whole."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.operators import commission as cm
from quotaflow.operators import maintenance as mt
from quotaflow.sources import sinks
from quotaflow.sources.crm_pages import crm_item_observations
from quotaflow.policy import STANDARD_POLICY


def _pages_dir(spark, root, n_files=3):
    """Copy the landed item pages into several files so the stream sees
    several micro-batches."""
    out = tempfile.mkdtemp(prefix="quotaflow-pages-")
    pages = spark.read.schema(schemas.CRM_PAGES).parquet(os.path.join(root, "crm_item_pages.parquet"))
    for i in range(n_files):
        pages.where(F.pmod(F.col("page_no"), F.lit(n_files)) == i).coalesce(1).write.parquet(f"{out}/part{i}")
    return out, pages


def test_versioned_table_round_trip(spark):
    root = tempfile.mkdtemp(prefix="quotaflow-versions-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sinks.write_version(df, f"{root}/t", "0001")
    sinks.write_version(df.where("k = 1"), f"{root}/t", "0002")
    assert sinks.list_versions(spark, f"{root}/t") == ["0001", "0002"]
    assert sinks.read_latest(spark, f"{root}/t").count() == 1


def test_crm_snapshot_round_trip(spark):
    root = tempfile.mkdtemp(prefix="quotaflow-snapshot-")
    rows = [(1, 10, "F001-1 copy", "Venta OPCI-1; urgente", "", "Ana", None, "01/02/2025", "Collected"),
            (2, 11, None, 'Title with "quotes"', "UN AU, UN AI", "Béto", "", "", "TBD")]
    crm = spark.createDataFrame(rows, schemas.CRM_INVOICES)
    sinks.write_crm_snapshot(crm, f"{root}/crm")
    back = sinks.read_crm_snapshot(spark, f"{root}/crm")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, crm.collect()))


def test_override_survives_rebuild_and_recalculation(spark):
    p = "array<struct<name:string,share:double,commission:double>>"
    prev = spark.createDataFrame(
        [("1:1", 1, "F1", True, [("Ann", 0.6, 1.0), ("Bob", 0.4, 1.0)]), ("1:2", 2, "F1", None, [("X", 1.0, 1.0)]),
         ("2:3", 3, "F2", None, [("Y", 1.0, 1.0)])],
        f"line_id string, src_ord bigint, invoice_no string, manually_edited boolean, participants {p}",
    )
    new = spark.createDataFrame(
        [("5:7", 10, "F1", 20.0, True, None, [("Z", 0.7, 14.0)]), ("5:8", 11, "F1", 5.0, True, None, [("Z", 0.7, 3.5)]),
         ("6:9", 12, "F2", 8.0, False, None, [("Y", 1.0, 0.0)])],
        f"line_id string, src_ord bigint, invoice_no string, commission double, eligible boolean, manually_edited boolean, participants {p}",
    )
    got = {r.line_id: r for r in cm.carry_overrides(new, prev).collect()}
    assert [(x.name, x.share, x.commission) for x in got["5:7"].participants] == [("Ann", 0.6, 12.0), ("Bob", 0.4, 8.0)]
    assert got["5:7"].manually_edited is True
    assert got["5:8"].participants[0].name == "Z" and got["5:8"].manually_edited is None
    assert got["6:9"].participants[0].name == "Y"


def test_recalculate_is_idempotent_without_overrides(spark, sf001):
    from quotaflow.sources.tables import Tables

    t = Tables(spark, sf001)
    checked = mt.validate_edits(t.ledger_edits, t.ledger, STANDARD_POLICY)
    edited = mt.apply_edits(t.ledger, checked, STANDARD_POLICY)
    assert edited.count() == t.ledger.count()
    # Restoring overrides moves an invoice's edited participants to its first
    # line, so only a ledger without overrides is a fixed point.
    plain = edited.withColumn("manually_edited", F.lit(None).cast("boolean"))
    once = cm.recalculate(plain, t.reps, STANDARD_POLICY)
    twice = cm.recalculate(once, t.reps, STANDARD_POLICY)
    a = {r.line_id: (r.commission, [(p.name, round(p.share, 9), round(p.commission, 6)) for p in r.participants])
         for r in once.collect()}
    b = {r.line_id: (r.commission, [(p.name, round(p.share, 9), round(p.commission, 6)) for p in r.participants])
         for r in twice.collect()}
    assert a == b


def test_sheet_export_and_json_reads(spark):
    from quotaflow.sources.tables import read_json_records, read_sheet_export

    root = tempfile.mkdtemp(prefix="quotaflow-sheets-")
    # Invented order sheet with two banner rows above the header.
    with open(f"{root}/orders_a.csv", "w") as fh:
        fh.write("Order sheet\nexported 2026-06-30\norder_ref,rep1,rep2,leader,currency,amount_ex_tax\n"
                 "OPCI-1,Ana,Beto,,USD,10.5\nOPCI-2,,Caro,Lead,PEN,3\n")
    with open(f"{root}/orders_b.csv", "w") as fh:
        fh.write("Order sheet\nexported 2026-06-30\norder_ref,rep1,rep2,leader,currency,amount_ex_tax\nOPCI-3,Dani,,,USD,\n")
    got = read_sheet_export(spark, root, 2, "order_headers").orderBy("src_ord").collect()
    assert [r.order_ref for r in got] == ["OPCI-1", "OPCI-2", "OPCI-3"]
    assert got[0].amount_ex_tax == 10.5 and got[1].rep1 is None and got[2].amount_ex_tax is None
    assert len({r.src_ord for r in got}) == 3
    with open(f"{root}/erp.json", "w") as fh:
        fh.write('[{"src_ord": 1, "series": "F001", "doc_no": "0001", "doc_type": "01", "currency_code": "01", "net_value": 10.0}]')
    erp = read_json_records(spark, f"{root}/erp.json", "erp_documents", multiline=True).collect()
    assert erp[0].doc_no == "0001" and erp[0].currency_code == "01"
