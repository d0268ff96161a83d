"""Ready-to-run jobs: each takes a Spark session and the folder holding the
input tables (``<root>/<table>.parquet``) and returns a DataFrame.

Read-only jobs return a lazy plan. Jobs that write (rebuilds, new table
versions, quarantines, run-log entries, published reports) write under the
engine's warehouse folder (see ``quotaflow.session.warehouse_dir``) and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.functions import sanitize_numbers, zero_if_missing
from quotaflow.operators import audits as au
from quotaflow.operators import commission as cm
from quotaflow.operators import lines as ln
from quotaflow.operators import maintenance as mt
from quotaflow.operators import payouts as po
from quotaflow.operators import previews as pv
from quotaflow.operators import reports as rp
from quotaflow.plans.rebuild import Sources, audited_rebuild, numbered_report_lines, rebuild, report_with_overrides as _patch_report
from quotaflow.policy import STANDARD_POLICY, Policy
from quotaflow.session import new_run_id, warehouse_dir
from quotaflow.sources import crm_pages, sinks
from quotaflow.sources.tables import Tables

POLICY: Policy = STANDARD_POLICY


def _sources(t: Tables) -> Sources:
    return Sources(t.erp_documents, t.billing_lines, t.order_headers, t.crm_invoices, t.reps)


def _run_dir(spark: SparkSession, job: str) -> str:
    return f"{warehouse_dir(spark)}/{job}/{new_run_id()}"


def _home(spark: SparkSession, job: str, root: str) -> str:
    """One home per job and input folder, where a later run goes on."""
    return f"{warehouse_dir(spark)}/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def _run_log(spark: SparkSession, root: str) -> str:
    """The run log of the ledger built from an input folder; every run adds to it."""
    return f"{_home(spark, 'run_log', root)}/entries"


# ------------------------------------------------------------------ keys and lookups


def erp_document_keys(spark: SparkSession, root: str) -> DataFrame:
    """ERP documents keyed by invoice and referenced-invoice number, with USD net value and period."""
    return ln.erp_document_keys(Tables(spark, root).erp_documents, POLICY).select(
        "src_ord", "invoice_no", "ref_invoice_no", "doc_type", "net_usd", "year", "month", "quarter", "period"
    )


def billing_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per billed invoice: USD total, first known status and rate, line count."""
    return ln.billing_totals(Tables(spark, root).billing_lines, POLICY)


def crm_export_keys(spark: SparkSession, root: str) -> DataFrame:
    """CRM export rows keyed by cleaned invoice number and order reference."""
    return ln.crm_export_keys(Tables(spark, root).crm_invoices)


def business_unit_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Business unit of the last CRM row per cleaned invoice number."""
    return ln.business_unit_lookup(Tables(spark, root).crm_invoices)


def crm_owner_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Both CRM owners of the last CRM row per order reference."""
    return ln.crm_owner_lookup(Tables(spark, root).crm_invoices)


def credit_note_links(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice number, the last cancelling credit note and the status shown."""
    t = Tables(spark, root)
    return ln.credit_note_links(t.erp_documents, t.billing_lines, POLICY)


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """ERP documents joined to billing lines with signed USD amounts."""
    t = Tables(spark, root)
    return ln.invoice_lines(t.erp_documents, t.billing_lines, POLICY)


def document_totals(spark: SparkSession, root: str) -> DataFrame:
    """Signed USD total and line count per invoice number."""
    t = Tables(spark, root)
    return ln.document_totals(ln.document_lines(t.erp_documents, t.billing_lines, POLICY))


def margin_adjusted_lines(spark: SparkSession, root: str) -> DataFrame:
    """Effective margin and margin-adjusted amount per invoice line."""
    t = Tables(spark, root)
    return ln.margin_adjusted_lines(t.erp_documents, t.billing_lines, POLICY)


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The report sheet: every document-by-billing-line row, with or without a rep."""
    return numbered_report_lines(_sources(Tables(spark, root)), POLICY).drop("line_ord")


def _report(spark: SparkSession, root: str) -> DataFrame:
    return ln.report_lines(
        ln.enriched_lines(*[getattr(_sources(Tables(spark, root)), k) for k in ("erp", "billing", "headers", "crm")], POLICY),
        POLICY,
    )


REPORT_SHEET = [
    "line_id", "invoice_no", "doc_type", "order_ref", "product", "amount", "year", "month", "period", "status", "customer",
    "deal", "fx_rate", "unit", "rep1", "rep2", "leader", "shared_deal", "margin", "adjusted", "difference",
]


def report_lines_fixed(spark: SparkSession, root: str) -> DataFrame:
    """The report sheet in a fixed set of columns, one row per document and billing line."""
    return _report(spark, root).select(*REPORT_SHEET)


def report_line_issues(spark: SparkSession, root: str) -> DataFrame:
    """Every report line that fails an audit of its reps or fields, per audit."""
    return au.report_line_issues(_report(spark, root), POLICY)


def deal_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Report lines with rep 1, rep 2, unit and leader filled from their deal."""
    return _report(spark, root).select(
        "line_id", "invoice_no", "deal", "order_ref", "rep1", "rep2", "unit", "leader", "backfilled"
    )


def participant_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger line's ordered participants with shares and commissions."""
    from quotaflow.plans.rebuild import commission_lines

    t = Tables(spark, root)
    rows = commission_lines(_report(spark, root), t.reps, POLICY)
    return rows.select(
        "line_id", "invoice_no", "rep1", "rep2", "eligible", "commission", "share1", "share2", "participants"
    )


# ------------------------------------------------------------------------- audits


def reconcile_amounts(spark: SparkSession, root: str) -> DataFrame:
    """ERP documents against billing totals: amount and rate differences, flagged."""
    t = Tables(spark, root)
    return au.reconcile_amounts(t.erp_documents, t.billing_lines, POLICY)


def material_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Amount mismatches above one cent on non-negative billing totals."""
    return au.material_mismatches(reconcile_amounts(spark, root), POLICY)


def owner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """CRM rows of orders whose rows disagree on an owner."""
    return au.owner_conflicts(Tables(spark, root).crm_invoices)


def credit_note_audit(spark: SparkSession, root: str) -> DataFrame:
    """Credit-note lines against the total of the invoice they cancel."""
    t = Tables(spark, root)
    return au.credit_note_audit(t.erp_documents, t.billing_lines, POLICY)


def reconcile_owners(spark: SparkSession, root: str) -> DataFrame:
    """Filled reps of each report line against the CRM owners of its order."""
    return au.reconcile_owners(_report(spark, root))


def service_owner_audit(spark: SparkSession, root: str) -> DataFrame:
    """Service lines whose reps are not both the service owner."""
    return au.service_owner_audit(_report(spark, root), POLICY)


def incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Report lines with missing reps, margin, order reference or product."""
    return au.incomplete_rows(_report(spark, root))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts of every audit beside the validation rule catalogue."""
    from quotaflow.plans.summary import validation_summary as summary

    audits = reconcile_amounts(spark, root), owner_conflicts(spark, root), credit_note_audit(spark, root)
    return summary(_report(spark, root), *audits, POLICY)


def ledger_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Stored ledger rows failing the six data checks."""
    return au.ledger_quality_checks(Tables(spark, root).ledger)


def review_flags(spark: SparkSession, root: str) -> DataFrame:
    """Review flags per stored ledger row."""
    return au.review_flags(Tables(spark, root).ledger, POLICY)


# ---------------------------------------------------------------------- reporting


def dashboard_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard rows of one rep in the second quarter of 2025, all products."""
    return rp.dashboard_rows(Tables(spark, root).ledger, rep="Mauro Castrejón", product="Todas", quarter=2, year=2025)


def search_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Free-text search of the ledger for 'marbán'."""
    return rp.search_ledger(Tables(spark, root).ledger, "marbán")


def invoice_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows for the line ids named by the manual edits."""
    t = Tables(spark, root)
    return rp.invoice_by_id(t.ledger, t.ledger_edits)


def list_reps(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary sales reps with quotas and thresholds."""
    return rp.list_reps(Tables(spark, root).reps)


def rep_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every rep's statement lines, both reps side by side."""
    return rp.rep_statement_lines(Tables(spark, root).ledger)


def display_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Report and statement amounts per ledger row."""
    return rp.display_amounts(Tables(spark, root).ledger, POLICY)


def rep_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed thresholds per rep, flagging stale stored values."""
    return rp.rep_thresholds(Tables(spark, root).reps)


def sanitize_ledger_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's numbers with NaN, infinity and null as 0, at any depth."""
    ledger = Tables(spark, root).ledger.select(
        "line_id", "amount", "margin", "adjusted", "difference", "fx_rate", "commission", "amount_ex_tax",
        "net_usd", "participants",
    )
    return sanitize_numbers(ledger)


def commission_gate(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed eligibility of stored ledger rows."""
    t = Tables(spark, root)
    rows = t.ledger.withColumn("principal", cm.principal_of())
    return cm.commission_gate(rows, t.reps, POLICY).select("line_id", "principal", "eligible")


def renormalize_shares(spark: SparkSession, root: str) -> DataFrame:
    """Participant shares rescaled to 1 and commissions repriced."""
    rows = Tables(spark, root).ledger.where(F.col("participants").isNotNull())
    return cm.renormalize_shares(rows, POLICY).select(
        "line_id", zero_if_missing(F.col("commission")).alias("commission"), "participants"
    )


def gated_sales_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Gated-brand sales per principal and quarter, by month."""
    return rp.gated_sales_pivot(Tables(spark, root).ledger, POLICY)


def threshold_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Gated-unit reps against thresholds for the begun quarters of the as-of year."""
    t = Tables(spark, root)
    return rp.threshold_scorecard(t.ledger, t.reps, POLICY)


def rep_product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per rep, product family by month of each quarter."""
    t = Tables(spark, root)
    return rp.rep_product_summary(t.ledger, t.reps)


def rep_quarter_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Gated-unit reps' gated sales per quarter against stored thresholds."""
    t = Tables(spark, root)
    return rp.rep_quarter_attainment(t.ledger, t.reps, POLICY)


def rep_threshold_statement(spark: SparkSession, root: str) -> DataFrame:
    """Month and total rows per gated-unit rep and begun quarter."""
    t = Tables(spark, root)
    return rp.rep_threshold_statement(t.ledger, t.reps, POLICY)


def rep_commission_totals(spark: SparkSession, root: str) -> DataFrame:
    """Commission per participant name and quarter in USD and PEN."""
    return rp.rep_commission_totals(Tables(spark, root).ledger)


def rep_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per rep and quarter: sales, gated sales, pass and commissions."""
    t = Tables(spark, root)
    return rp.rep_dashboard(t.ledger, t.reps, POLICY)


def filter_facets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product families, participants and years for dashboard filters."""
    return rp.filter_facets(Tables(spark, root).ledger, POLICY)


def run_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Ledger row count and single-participant full-share rows."""
    return rp.run_statistics(Tables(spark, root).ledger)


def page_ledger(spark: SparkSession, root: str) -> DataFrame:
    """First page of 100 ledger rows, newest first, with the total."""
    return rp.page_ledger(Tables(spark, root).ledger, skip=0, limit=100)


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """The most recent refresh attempt."""
    return rp.latest_run(Tables(spark, root).run_log)


def commission_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The payout sheet of a rebuild: gate verdict and both reps' commissions in USD and PEN."""
    return po.commission_sheet(_report(spark, root), Tables(spark, root).reps, POLICY)


def commission_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Commission per rep that is paid, due on collected invoices, and open."""
    t = Tables(spark, root)
    return po.commission_payouts(t.ledger, t.crm_invoices, t.erp_documents, POLICY)


def recalculate_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """Manual edits, the quota sheet and a recalculation, each on the version before."""
    from quotaflow.plans.maintain import recalculate_after_changes as job

    return job(spark, Tables(spark, root), _run_dir(spark, "recalculate_after_changes"), POLICY)


def repair_rep_names(spark: SparkSession, root: str) -> DataFrame:
    """Misspelt rep names replaced in a new ledger version, and what that changes in commission."""
    from quotaflow.plans.maintain import repair_rep_names as job

    return job(spark, Tables(spark, root), _run_dir(spark, "name_repair"), POLICY)


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice number traced through ERP, billing, CRM and ledger."""
    t = Tables(spark, root)
    return au.source_coverage(t.erp_documents, t.billing_lines, t.order_headers, t.crm_invoices, t.ledger, POLICY)


# -------------------------------------------------------------------- CRM pages


def crm_user_directory(spark: SparkSession, root: str) -> DataFrame:
    """CRM user id to display name from the landed user pages."""
    return crm_pages.crm_user_directory(Tables(spark, root).crm_user_pages)


def _flatten(t: Tables) -> DataFrame:
    users = crm_pages.crm_user_directory(t.crm_user_pages)
    return crm_pages.flatten_crm_items(t.crm_item_pages, users, POLICY.crm_since)


def flatten_crm_items(spark: SparkSession, root: str) -> DataFrame:
    """Landed CRM item pages as export rows, saved as the CRM snapshot."""
    flat = _flatten(Tables(spark, root))
    path = f"{_run_dir(spark, 'crm_snapshot')}/snapshot"
    flat.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sync_run_log_entry(spark: SparkSession, root: str) -> DataFrame:
    """The run-log entry of a manual sync, appended to the run log."""
    from quotaflow.plans.sync import sync_log_entry

    return sync_log_entry(spark, _flatten(Tables(spark, root)), _run_dir(spark, "sync"), _run_log(spark, root))


def load_crm_export(spark: SparkSession, root: str) -> DataFrame:
    """Landed CRM export files read by header name and saved as the CRM snapshot; damaged ones quarantined."""
    from quotaflow.plans.sync import load_crm_export as job

    return job(spark, Tables(spark, root).crm_export_files, _home(spark, "crm_export", root))


# --------------------------------------------------------------- maintenance jobs


def validate_edits(spark: SparkSession, root: str) -> DataFrame:
    """Each manual edit accepted or rejected; rejected ones quarantined."""
    t = Tables(spark, root)
    checked = mt.validate_edits(t.ledger_edits, t.ledger, POLICY)
    path = f"{_run_dir(spark, 'edit_checks')}"
    checked.write.mode("overwrite").parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{path}/quarantine")
    return checked.select("edit_id", "line_id", "accepted", "reason")


def apply_ledger_edits(spark: SparkSession, root: str) -> DataFrame:
    """Accepted manual edits applied; the edited ledger written as a new version."""
    from quotaflow.plans.maintain import apply_ledger_edits as job

    return job(spark, Tables(spark, root), _run_dir(spark, "ledger_edits"), POLICY)


def validate_rep_import(spark: SparkSession, root: str) -> DataFrame:
    """Quota-sheet rows skipped, rejected with a reason, or accepted."""
    return mt.validate_rep_import(Tables(spark, root).rep_import)


def import_rep_targets(spark: SparkSession, root: str) -> DataFrame:
    """Quota import upserted into reps; rejected rows quarantined; ledger recalculated."""
    from quotaflow.plans.maintain import import_rep_targets as job

    return job(spark, Tables(spark, root), _run_dir(spark, "rep_import"), POLICY)


def apply_rep_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rep creates, updates and deletes applied in order; rejections quarantined."""
    from quotaflow.plans.maintain import apply_rep_changes as job

    return job(spark, Tables(spark, root), _run_dir(spark, "rep_changes"))


def recalculate_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stored ledger re-gated and repriced after quota changes, as a new version."""
    t = Tables(spark, root)
    out = cm.recalculate(t.ledger, t.reps, POLICY).select(*[f.name for f in schemas.LEDGER.fields])
    path = sinks.write_ledger_version(out, f"{_run_dir(spark, 'recalculate')}/ledger")
    return sinks.read_ledger(spark, path)


# ---------------------------------------------------------------------- rebuilds


def build_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild: report lines and a new ledger version with overrides carried, and a run-log entry."""
    t = Tables(spark, root)
    return audited_rebuild(spark, _sources(t), t.ledger, _run_dir(spark, "rebuild"), _run_log(spark, root), POLICY).ledger


def edit_then_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Manual edits applied, then a rebuild on top: the overridden reps and shares that live on."""
    from quotaflow.plans.maintain import edit_then_rebuild as job

    return job(spark, Tables(spark, root), _run_dir(spark, "edit_then_rebuild"), _run_log(spark, root), POLICY)


def rebuild_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice, what a rebuild would add to, drop from or change in the stored ledger."""
    return pv.rebuild_changes(Tables(spark, root).ledger, _report(spark, root))


def quota_import_impact(spark: SparkSession, root: str) -> DataFrame:
    """Eligible lines and commission per principal and quarter, before and after a quota import."""
    t = Tables(spark, root)
    return pv.quota_import_impact(t.ledger, t.reps, t.rep_import, POLICY)


def carry_overrides(spark: SparkSession, root: str) -> DataFrame:
    """A rebuilt ledger with the stored ledger's manual overrides carried in."""
    from quotaflow.plans.rebuild import ledger_with_overrides

    t = Tables(spark, root)
    return ledger_with_overrides(numbered_report_lines(_sources(t), POLICY, t.ledger), t.reps, t.ledger, POLICY)


def report_with_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt report lines patched with the overrides the rebuilt ledger carries."""
    t = Tables(spark, root)
    run = _run_dir(spark, "report_overrides")
    result = rebuild(spark, _sources(t), t.ledger, run, POLICY)
    return _patch_report(result.marked_report, result.ledger)


def sync_crm_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """CRM pages flattened and saved as the snapshot, ledger rebuilt from it, run logged."""
    from quotaflow.plans.sync import sync_crm_rebuild as job

    return job(spark, Tables(spark, root), _run_dir(spark, "sync"), _run_log(spark, root), POLICY)


def publish_report_pack(spark: SparkSession, root: str) -> DataFrame:
    """All datasets of a rebuild published, one table each."""
    from quotaflow.plans.publish import publish_report_pack as job

    return job(spark, Tables(spark, root), _run_dir(spark, "report_pack"), ("all",), POLICY).drop("segment")


def publish_report_pack_segments(spark: SparkSession, root: str) -> DataFrame:
    """The datasets of logistics, billing and all, each published as a table, with row counts."""
    from quotaflow.plans.publish import publish_report_pack as job

    packs = job(spark, Tables(spark, root), _run_dir(spark, "report_pack"), ("all", "logistics", "billing"), POLICY)
    return packs.drop("path")


def export_rep_statements(spark: SparkSession, root: str) -> DataFrame:
    """One statement folder per rep, with threshold tests."""
    from quotaflow.plans.publish import export_rep_statements as job

    return job(spark, Tables(spark, root), _run_dir(spark, "statements"), POLICY)


def crm_item_latest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming upsert of the latest state of every CRM item."""
    from quotaflow.streaming.crm_latest import run_crm_item_latest

    return run_crm_item_latest(spark, f"{root.rstrip('/')}/crm_item_pages.parquet", _home(spark, "crm_latest", root))


def refresh_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Streaming refresh: per new CRM page batch, rebuild and version the ledger."""
    from quotaflow.streaming.refresh import run_refresh_on_arrival

    return run_refresh_on_arrival(spark, Tables(spark, root), root, _home(spark, "refresh", root), POLICY)


def incremental_crm_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Unit and CRM owners of every ledger line, kept current as item pages land."""
    from quotaflow.streaming.incremental import run_incremental_refresh

    t = Tables(spark, root)
    return run_incremental_refresh(
        spark, _sources(t), t.crm_user_pages, f"{root.rstrip('/')}/crm_item_pages.parquet", _home(spark, "crm_view", root), POLICY)


def rep_commission_totals_from_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Commission per rep and quarter in USD and PEN, computed on a ledger
    rebuilt from the raw sources (without writing it)."""
    from quotaflow.plans.rebuild import ledger_from_report

    t = Tables(spark, root)
    ledger = ledger_from_report(_report(spark, root).withColumn("src_ord", F.lit(None).cast("bigint")), t.reps, POLICY)
    return rp.rep_commission_totals(ledger)


def rep_statement_one(spark: SparkSession, root: str, rep: str = "Ilse Marbán") -> DataFrame:
    """The statement of one named rep, with threshold tests for a rep of the gated unit; no lines is an error."""
    from quotaflow.plans.publish import statement_of

    return statement_of(spark, Tables(spark, root), rep, _run_dir(spark, "rep_statement"), POLICY)


def rep_name_check(spark: SparkSession, root: str) -> DataFrame:
    """Participant names of the ledger looked up among reps and leaders."""
    t = Tables(spark, root)
    return rp.rep_name_check(t.ledger, t.reps)
