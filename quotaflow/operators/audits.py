"""Audits of the sources against each other, and data-quality checks.

Audits that a person reviews return every row with an ``is_issue`` flag
rather than only the issues, so that a reviewer can see the clean rows too;
counts come from the flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import (
    extract_order_ref,
    fold_name,
    is_blank,
    money,
    nan_to_null,
    round_half_even,
    zero_if_missing,
)
from quotaflow.operators.lines import (
    billing_totals, billing_usd, crm_export_keys, document_lines, document_totals, erp_document_keys,
)
from quotaflow.policy import Policy


def reconcile_amounts(erp: DataFrame, billing: DataFrame, policy: Policy) -> DataFrame:
    """Each ERP row that has billing lines, beside its billing totals: amount
    and rate differences rounded to cents (halves to even) and an issue flag."""
    docs = erp_document_keys(erp, policy).select(
        "src_ord", "invoice_no", F.col("net_usd").alias("erp_usd"), nan_to_null(F.col("fx_rate")).alias("erp_fx")
    )
    totals = billing_totals(billing, policy).select(
        "invoice_no", F.col("usd_total").alias("billing_usd"), nan_to_null(F.col("rate")).alias("billing_fx")
    )
    out = docs.join(totals, "invoice_no", "inner").withColumns(
        {
            "amount_diff": round_half_even(F.abs(F.abs("erp_usd") - F.abs("billing_usd"))),
            "fx_diff": round_half_even(F.abs(F.col("erp_fx") - F.col("billing_fx"))),
        }
    )
    issue = F.coalesce(F.col("amount_diff") > 0, F.lit(False)) | F.coalesce(F.col("fx_diff") > 0, F.lit(False))
    return out.select(
        "src_ord", "invoice_no", "erp_usd", "billing_usd", "erp_fx", "billing_fx", "amount_diff", "fx_diff",
        issue.alias("is_issue"),
    )


def material_mismatches(reconciled: DataFrame, policy: Policy) -> DataFrame:
    """Amount mismatches above the tolerance on non-negative billing totals;
    rate differences alone never qualify."""
    return reconciled.where(
        (zero_if_missing(F.col("amount_diff")) > F.lit(policy.mismatch_tolerance))
        & (zero_if_missing(F.col("billing_usd")) >= 0)
    ).select("src_ord", "invoice_no", "erp_usd", "billing_usd", "amount_diff")


def owner_conflicts(crm: DataFrame) -> DataFrame:
    """Every CRM row of an order whose rows hold more than one distinct
    non-null principal owner, or second owner (exact text; '' is a value).

    ``min != max`` detects a second distinct value with a partial aggregate,
    so an order with a third of all rows costs no more than any other."""
    with_ref = crm.select(
        "src_ord", extract_order_ref(F.col("title")).alias("order_ref"), "crm_invoice_no", "owner1", "owner2"
    ).where(F.col("order_ref").isNotNull())
    conflicted = (
        with_ref.groupBy("order_ref")
        .agg(
            (F.min("owner1") != F.max("owner1")).alias("c1"),
            (F.min("owner2") != F.max("owner2")).alias("c2"),
        )
        .where(F.coalesce(F.col("c1"), F.lit(False)) | F.coalesce(F.col("c2"), F.lit(False)))
        .select("order_ref")
    )
    return with_ref.join(conflicted, "order_ref", "left_semi").select(
        "src_ord", "order_ref", "crm_invoice_no", "owner1", "owner2"
    )


def credit_note_audit(erp: DataFrame, billing: DataFrame, policy: Policy) -> DataFrame:
    """Each credit-note line against the signed total of the invoice it
    cancels: residual rounded to cents, and whether that invoice exists.
    Partial notes are checked one by one, never added together."""
    lines = document_lines(erp, billing, policy)
    totals = document_totals(lines).select(F.col("invoice_no").alias("_ref"), F.col("total").alias("_total"))
    notes = lines.where(F.col("doc_type") == F.lit(policy.credit_note_type))
    out = notes.join(totals, F.col("ref_invoice_no") == F.col("_ref"), "left")
    found = F.col("_ref").isNotNull()
    residual = F.when(found & F.col("amount").isNotNull(), round_half_even(F.abs(F.col("_total") + F.col("amount"))))
    return out.select(
        "line_id", "invoice_no", "ref_invoice_no", "amount", found.alias("found"), residual.alias("residual"),
    ).withColumn("is_issue", ~F.col("found") | F.coalesce(F.col("residual") > 0, F.lit(False)))


def owner_matches():
    """(rep 1 matches CRM owner 1, rep 2 matches CRM owner 2), ignoring case,
    accents and surrounding white space; null compares as ''."""
    return (
        fold_name(F.col("rep1")) == fold_name(F.col("crm_owner1")),
        fold_name(F.col("rep2")) == fold_name(F.col("crm_owner2")),
    )


def is_service_line(policy: Policy):
    return F.coalesce(F.col("product").contains(policy.service_token), F.lit(False))


def service_owner_ok(policy: Policy):
    owner = F.lit(policy.service_owner)
    return F.col("rep1").eqNullSafe(owner) & F.col("rep2").eqNullSafe(owner)


def reconcile_owners(report: DataFrame) -> DataFrame:
    """Report lines with an order reference: the two filled reps beside the
    two CRM owners of the order, compared by position ignoring case, accents
    and surrounding white space (null compares as '')."""
    rows = report.where(F.col("order_ref").isNotNull())
    m1, m2 = owner_matches()
    return rows.select(
        "line_id", "year", "month", "doc_date", "invoice_no", "order_ref", "rep1", "rep2",
        "crm_owner1", "crm_owner2", m1.alias("rep1_matches"), m2.alias("rep2_matches"),
        (~m1 | ~m2).alias("is_issue"),
    )


def service_owner_audit(report: DataFrame, policy: Policy) -> DataFrame:
    """Service lines; an issue unless both reps are the designated service
    owner (a missing rep is an issue)."""
    rows = report.where(is_service_line(policy))
    ok = service_owner_ok(policy)
    return rows.select(
        "line_id", "year", "month", "doc_date", "invoice_no", "product", "order_ref", "rep1", "rep2",
        "leader", (~ok).alias("is_issue"),
    )


# Fields whose absence makes a report line incomplete, in report order.
INCOMPLETE_FIELDS = ("rep1", "rep2", "margin", "order_ref", "product")


def field_missing(name: str):
    """Whether an incomplete-row field is missing on a report line."""
    return _blank(name)


def _blank(name: str):
    c = F.col(name)
    if name == "margin":
        return c.isNull() | F.isnan(c)
    return is_blank(c)


def incomplete_rows(report: DataFrame) -> DataFrame:
    """Report lines missing rep 1, rep 2, margin, order reference or product
    (null, or '', '-' or 'nan' once stripped), with the missing field names
    joined by ', '. The unit column is not part of this view."""
    missing = F.concat_ws(", ", *[F.when(_blank(c), F.lit(c)) for c in INCOMPLETE_FIELDS])
    any_missing = F.lit(False)
    for c in INCOMPLETE_FIELDS:
        any_missing = any_missing | _blank(c)
    cols = [c for c in report.columns if c not in ("unit", "line_ord")]
    return report.where(any_missing).select(*cols, missing.alias("missing_fields"))


def report_line_issues(report: DataFrame, policy: Policy) -> DataFrame:
    """One row per report line and audit that it fails: owners unlike the CRM's,
    a service line without the service owner, or missing fields (named in
    ``missing``). All audits share one pass over the lines. A margin is never
    missing here, as none counts as 0."""
    m1, m2 = owner_matches()
    fields = [c for c in INCOMPLETE_FIELDS if c != "margin"]
    missing = F.concat_ws(", ", *[F.when(is_blank(F.col(c)), F.lit(c)) for c in fields])
    failed = {
        "reconcile_owners": F.col("order_ref").isNotNull() & (~m1 | ~m2),
        "service_owner_audit": is_service_line(policy) & ~service_owner_ok(policy),
        "incomplete_rows": missing != "",
    }
    nothing = F.lit(None).cast("string")
    issues = [
        F.when(test, F.struct(F.lit(name).alias("audit"), (missing if name == "incomplete_rows" else nothing).alias("missing")))
        for name, test in failed.items()
    ]
    return report.select("line_id", F.explode(F.array_compact(F.array(*issues))).alias("issue")).select(
        "issue.audit", "line_id", "issue.missing"
    )


def review_flags(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Flags a reviewer looks at: negative amount, adjusted amount or
    difference; zero or under-target margin; project and service products
    (ignoring case). A missing operand leaves its flag false."""
    def lt0(c):
        return F.coalesce(F.when(~F.isnan(c), c < 0), F.lit(False))

    m = F.col("margin")
    flags = {
        "neg_amount": lt0(F.col("amount")),
        "neg_adjusted": lt0(F.col("adjusted")),
        "neg_difference": lt0(F.col("difference")),
        "zero_margin": F.coalesce(F.when(~F.isnan(m), m == 0), F.lit(False)),
        "under_target": F.coalesce(F.when(~F.isnan(m), m < F.lit(policy.margin_target)), F.lit(False)),
        "project": F.coalesce(F.lower("product").contains(policy.project_token.lower() + "-"), F.lit(False)),
        "service": F.coalesce(F.lower("product").contains(policy.service_token.lower()), F.lit(False)),
    }
    out = ledger.select("line_id", *[v.alias(k) for k, v in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.withColumn("any_flag", any_flag)


# Stored-ledger checks, in report order.
LEDGER_CHECKS = (
    "no_participants", "no_amount", "no_product", "no_margin", "no_order_ref", "no_participants_no_order_ref",
)


def ledger_quality_checks(ledger: DataFrame) -> DataFrame:
    """One row per stored ledger row and check it fails, from a single scan:
    the failed check names are collected per row and exploded."""
    no_parts = F.coalesce(F.size("participants") <= 0, F.lit(True))
    amount = F.col("amount")
    no_amount = amount.isNull() | F.isnan(amount) | (amount == 0)
    no_product = F.col("product").isNull() | F.col("product").isin("", "-")
    no_margin = F.col("margin").isNull() | F.isnan("margin")
    no_ref = F.col("order_ref").isNull() | F.col("order_ref").isin("", "-")
    tests = [no_parts, no_amount, no_product, no_margin, no_ref, no_parts & no_ref]
    failed = F.array_compact(F.array(*[F.when(t, F.lit(name)) for name, t in zip(LEDGER_CHECKS, tests)]))
    return (
        ledger.select(
            F.explode(failed).alias("check"),
            "line_id", "invoice_no", "customer", "product", "order_ref", "amount", "month", "year",
        )
    )


def source_coverage(erp: DataFrame, billing: DataFrame, headers: DataFrame, crm: DataFrame, ledger: DataFrame, policy: Policy) -> DataFrame:
    """Every invoice number of ERP, billing, CRM and ledger: its rows in each, the
    sources that lack it, billing lines without a known order, and the money at
    stake. Each source is counted per number first; the counts then meet in one
    shuffle."""
    orders = headers.where(F.col("order_ref").isNotNull()).select(F.col("order_ref").alias("_order")).distinct()
    lines = billing_usd(billing, policy).join(orders, F.col("order_ref") == F.col("_order"), "left")
    sides = {
        "erp": erp_document_keys(erp, policy).select("invoice_no"),
        "billing": lines.select("invoice_no", F.col("_order").isNull().cast("long").alias("no_order"), money(F.col("line_usd")).alias("billed")),
        "crm": crm_export_keys(crm).select("invoice_no"),
        "ledger": ledger.select("invoice_no", money(F.col("commission")).alias("earned")),
    }
    stacked = None
    for name, rows in sides.items():
        rows = rows.withColumn("side", F.lit(name))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    counts = {name: F.count_if(F.col("side") == name).alias(f"{name}_rows") for name in sides}
    found = stacked.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        *counts.values(), F.coalesce(F.sum("no_order"), F.lit(0)).alias("no_order"),
        F.coalesce(F.sum("billed").cast("double"), F.lit(0.0)).alias("billed_usd"),
        F.coalesce(F.sum("earned").cast("double"), F.lit(0.0)).alias("commission"))
    missing = F.concat_ws(", ", *[F.when(F.col(f"{name}_rows") == 0, name) for name in sides])
    return found.select("invoice_no", *[f"{name}_rows" for name in sides], F.nullif(missing, F.lit("")).alias("missing"), "no_order", "billed_usd", "commission")
