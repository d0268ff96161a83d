"""Validation summary: issue counts of every audit beside the catalogue of
validation rules that tells a commercial assistant who corrects what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.operators import audits as au
from quotaflow.policy import Policy

# The eight validation rules: the audit that counts them, what is wrong with a
# row that breaks the rule, the team that owns the data, and what it should do.
RULE_CATALOGUE = [
    ("order_owner_conflict", "CRM rows of the order name different deal owners", "logistics", "agree on one pair of owners in the CRM"),
    ("owner_mismatch", "A rep of the line is not a CRM owner of its order", "logistics", "align the order sheet with the CRM"),
    ("order_not_found", "The line has no order reference", "logistics", "enter the order reference"),
    ("margin_missing", "The line has no gross margin", "logistics", "enter the margin, or no commission is due"),
    ("product_missing", "The line has no product", "billing", "enter the product on the billing line"),
    ("amount_difference", "Billing lines do not add up to the ERP value", "billing", "correct the billed amounts"),
    ("rate_difference", "Billing used another exchange rate than the ERP", "billing", "take over the ERP rate"),
    ("wrong_service_owner", "A service line is paid to a rep outside services", "sales management", "name the service owner as rep"),
]

_RULE_COLS = "rule string, meaning string, owner string, action string"


def audit_counts(report: DataFrame, amounts: DataFrame, conflicts: DataFrame, notes: DataFrame, policy: Policy) -> DataFrame:
    """One row per (rule, issues). The report-line audits are counted in a
    single pass over the report lines; the source audits in one aggregate each."""
    rec = amounts.agg(
        F.count_if(F.col("amount_diff") > 0).alias("amount_difference"),
        F.count_if(F.col("fx_diff") > 0).alias("rate_difference"),
        F.count_if("is_issue").alias("erp_vs_billing_any"),
    )
    m1, m2 = au.owner_matches()
    missing = {c: au.field_missing(c) for c in au.INCOMPLETE_FIELDS}
    any_missing = F.lit(False)
    for cond in missing.values():
        any_missing = any_missing | cond
    on_report = report.agg(
        F.count_if(F.col("order_ref").isNotNull() & (~m1 | ~m2)).alias("owner_mismatch"),
        F.count_if(au.is_service_line(policy) & ~au.service_owner_ok(policy)).alias("wrong_service_owner"),
        F.count_if(missing["order_ref"]).alias("order_not_found"),
        F.count_if(missing["product"]).alias("product_missing"),
        F.count_if(missing["margin"]).alias("margin_missing"),
        F.count_if(any_missing).alias("incomplete_rows"),
    )
    conflicts = conflicts.agg(F.count(F.lit(1)).alias("order_owner_conflict"))
    notes = notes.agg(F.count_if("is_issue").alias("credit_note_residual"))
    stacked = None
    for p in (rec, on_report, conflicts, notes):
        long = p.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in p.columns]), F.array(*[F.col(c) for c in p.columns])
        )).alias("rule", "issues"))
        stacked = long if stacked is None else stacked.unionByName(long)
    return stacked


def validation_summary(report: DataFrame, amounts: DataFrame, conflicts: DataFrame, notes: DataFrame, policy: Policy) -> DataFrame:
    """Issue count of every audit; those of the rule catalogue (kind 'rule')
    with meaning, owner and action. Each audit is counted once. ``amounts``,
    ``conflicts`` and ``notes`` are the results of ``reconcile_amounts``,
    ``owner_conflicts`` and ``credit_note_audit``."""
    catalogue = report.sparkSession.createDataFrame(RULE_CATALOGUE, _RULE_COLS)
    counts = audit_counts(report, amounts, conflicts, notes, policy)
    kind = F.when(F.col("owner").isNull(), "audit").otherwise("rule")
    return counts.join(F.broadcast(catalogue), "rule", "left").select(kind.alias("kind"), "rule", "meaning", "owner", "action", "issues")
