"""Pairing documents with billing lines takes no task more than its share."""

from __future__ import annotations

import pytest

from quotaflow.operators import lines as ln
from quotaflow.plans import jobs
from quotaflow.policy import STANDARD_POLICY
from tests.fixtures import d, frame, golden_tables


@pytest.fixture
def shuffled(spark):
    """Joins that shuffle, as they do on large tables, over eight partitions."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def document(n: int, doc_no: str | None) -> tuple:
    return (n, "F001", doc_no, "01", d(2025, 1, 1 + n % 28), "02", 100.0, 4.0, None, None, "Cust", None)


def test_margins_of_lines_that_cancel_nothing_are_spread(shuffled):
    erp = frame(shuffled, "erp_documents", [document(n, str(n)) for n in range(400)])
    billing = frame(shuffled, "billing_lines", [(n, f"F001-{n}", None, "USD", 100.0, 4.0, "Paid", "Pump", 0.1) for n in range(400)])
    sizes = ln.margin_adjusted_lines(erp, billing, STANDARD_POLICY).rdd.glom().map(len).collect()
    assert sum(sizes) == 400
    assert max(sizes) < 200


def test_documents_without_billing_lines_make_one_line_each(shuffled):
    # 5 and 2005 share an empty line; 7 has no number; 9 is billed twice.
    erp = frame(shuffled, "erp_documents", [document(5, "5"), document(2005, "2005"), document(7, None), document(9, "9")])
    billing = frame(shuffled, "billing_lines", [(n, i, None, "USD", 1.0, 4.0, "Paid", "Pump", 0.1) for n, i in ((1, "F001-9"), (2, "F001-9"), (3, None), (4, "F001-8"))])
    got = ln.invoice_lines(erp, billing, STANDARD_POLICY).select("line_id", "amount").collect()
    assert sorted(map(tuple, got)) == [("2005:", None), ("5:", None), ("7:", None), ("9:1", 1.0), ("9:2", 1.0)]


# Jobs that read the report lines without storing them first.
REPORT_JOBS = ["report_lines_fixed", "commission_sheet", "incomplete_rows", "participant_lists", "report_line_issues", "rep_commission_totals_from_rebuild", "validation_summary"]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_documents_are_not_listed_to_find_those_without_billing_lines(shuffled, tmp_path, name):
    for table, rows in golden_tables(shuffled).items():
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    plan = getattr(jobs, name)(shuffled, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan
