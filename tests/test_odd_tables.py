"""Every read-only job runs on the odd tables (nulls, repeated rows and keys)
and keeps its row-count rules."""

import os

import pytest

from quotaflow.plans import jobs
from quotaflow.sources.tables import Tables

READ_ONLY = [
    "erp_document_keys", "billing_totals", "crm_export_keys", "business_unit_lookup", "crm_owner_lookup",
    "credit_note_links", "invoice_lines", "document_totals", "margin_adjusted_lines", "report_lines",
    "deal_backfill", "participant_lists", "reconcile_amounts", "material_mismatches", "owner_conflicts",
    "credit_note_audit", "reconcile_owners", "service_owner_audit", "incomplete_rows", "validation_summary",
    "ledger_quality_checks", "review_flags", "dashboard_rows", "search_ledger", "invoice_by_id", "list_reps",
    "rep_statement", "display_amounts", "rep_thresholds", "sanitize_ledger_numbers", "commission_gate",
    "renormalize_shares", "gated_sales_pivot", "threshold_scorecard", "rep_product_summary",
    "rep_quarter_attainment", "rep_threshold_statement", "rep_commission_totals", "rep_dashboard",
    "filter_facets", "run_statistics", "page_ledger", "latest_run", "crm_user_directory",
    "validate_rep_import",
]


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", READ_ONLY)
def test_runs_on_odd_tables(spark, odd, name):
    getattr(jobs, name)(spark, odd).collect()


def test_row_preserving_jobs(spark, odd):
    t = Tables(spark, odd)
    n_ledger = t.ledger.count()
    assert jobs.review_flags(spark, odd).count() == n_ledger
    assert jobs.display_amounts(spark, odd).count() == n_ledger
    assert jobs.commission_gate(spark, odd).count() == n_ledger
    assert jobs.erp_document_keys(spark, odd).count() == t.erp_documents.count()
    # Lookups never change the number of report lines.
    assert jobs.report_lines(spark, odd).count() == jobs.invoice_lines(spark, odd).count()
