"""The full rebuild: raw sources to report lines, audits and a new ledger version.

``report_lines`` is the one wide intermediate that every branch (audits,
commissions, overrides) reads, so a rebuild writes it once and reads the
written table back: that cuts the lineage, and each branch scans Parquet
instead of recomputing the joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.operators import audits as au
from quotaflow.operators import commission as cm
from quotaflow.operators import lines as ln
from quotaflow.operators.reports import global_positions
from quotaflow.policy import Policy
from quotaflow.sources import sinks


@dataclass
class Sources:
    erp: DataFrame
    billing: DataFrame
    headers: DataFrame
    crm: DataFrame
    reps: DataFrame


def numbered_report_lines(src: Sources, policy: Policy, previous: DataFrame | None = None) -> DataFrame:
    """Report lines with ``src_ord``: their consecutive position in line order
    (ERP order, then billing order). They are put in order before most of their
    columns are derived, which halves what is shuffled. With a ``previous`` ledger,
    ``edited_before`` marks the lines of invoices that were edited in it by hand."""
    edited = None if previous is None else cm.edited_rows(previous).select("invoice_no").distinct()
    lines = ln.source_lines(src.erp, src.billing, src.headers, src.crm, policy, edited)
    placed = global_positions(lines, [F.col("src_ord").asc(), F.col("bill_ord").asc_nulls_first()], "line_position")
    marks = [] if previous is None else ["edited_before"]
    return ln.report_lines(ln.derived_columns(placed, policy), policy, "line_position", *marks).withColumnRenamed("line_position", "src_ord")


def product_family(policy: Policy):
    """Any product naming the gated brand collapses to the brand."""
    p = F.col("product")
    return F.when(F.coalesce(p.contains(policy.gated_product), F.lit(False)), F.lit(policy.gated_product)).otherwise(p)


def commission_lines(report: DataFrame, reps: DataFrame, policy: Policy) -> DataFrame:
    """Report lines with a first rep, gated, priced and split into participants."""
    rows = report.where(F.col("rep1").isNotNull()).withColumn("principal", F.col("rep1"))
    rows = cm.commission_gate(rows, reps, policy)
    rows = cm.base_commission(rows, policy)
    rows = cm.split_shares(rows, policy)
    return cm.build_participants(rows)


def ledger_from_report(report: DataFrame, reps: DataFrame, policy: Policy, *more: str) -> DataFrame:
    """The stored ledger shape: one row per report line that has a first rep;
    ``more`` names further columns to keep."""
    rows = commission_lines(report, reps, policy).withColumns(
        {
            "product_family": product_family(policy),
            "manually_edited": F.lit(None).cast("boolean"),
            "src_ord": F.col("src_ord").cast("bigint"),
            "year": F.col("year").cast("int"),
            "month": F.col("month").cast("int"),
        }
    )
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LEDGER.fields], *more)


def report_with_overrides(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report lines patched with the overridden participants of edited ledger
    lines: the first two names and commissions (a missing one is null and 0).
    Only lines marked ``edited_before`` can have any; the others pass by."""
    marked, others = report.where("edited_before").drop("edited_before"), report.where(~F.col("edited_before")).drop("edited_before")
    edited = ledger.where(F.col("manually_edited") == F.lit(True)).select(
        F.col("line_id").alias("_lid"), "participants"
    )
    p0, p1 = F.get(F.col("participants"), 0), F.get(F.col("participants"), 1)
    patched = marked.join(edited, F.col("line_id") == F.col("_lid"), "left")
    hit = F.col("_lid").isNotNull()
    patched = patched.withColumns(
        {
            "overridden": hit,
            "rep1": F.when(hit, p0["name"]).otherwise(F.col("rep1")),
            "rep2": F.when(hit, p1["name"]).otherwise(F.col("rep2")),
            "commission1": F.when(hit, F.coalesce(p0["commission"], F.lit(0.0))),
            "commission2": F.when(hit, F.coalesce(p1["commission"], F.lit(0.0))),
        }
    ).drop("_lid", "participants")
    nothing = F.lit(None).cast("double")
    return patched.unionByName(others.withColumns({"overridden": F.lit(False), "commission1": nothing, "commission2": nothing}))


def ledger_with_overrides(report: DataFrame, reps: DataFrame, previous: DataFrame, policy: Policy) -> DataFrame:
    """The ledger of a report with the overrides of the previous ledger carried in.
    Only lines marked ``edited_before`` are joined for it; all others stay where they are."""
    ledger = ledger_from_report(report, reps, policy, "edited_before")
    overrides = cm.overrides_for(report.where(F.col("edited_before") & F.col("rep1").isNotNull()), previous)
    marked = cm.apply_overrides(ledger.where("edited_before"), overrides).hint("rebalance", F.col("year"), F.col("month"))
    return marked.unionByName(ledger.where(~F.col("edited_before"))).drop("edited_before")


@dataclass
class RebuildResult:
    report_path: str
    ledger_path: str
    report: DataFrame
    marked_report: DataFrame
    ledger: DataFrame


def rebuild(
    spark: SparkSession,
    src: Sources,
    previous_ledger: DataFrame | None,
    warehouse: str,
    policy: Policy,
    version: str | None = None,
) -> RebuildResult:
    """Write report lines and a new ledger version (overrides of the previous
    ledger carried over); return both, read back from storage."""
    version = version or sinks.new_version()
    report = numbered_report_lines(src, policy, previous_ledger).drop("line_ord")
    report_path = sinks.write_version(report, f"{warehouse}/report_lines", version)
    report = spark.read.parquet(report_path)
    if previous_ledger is None:
        ledger = ledger_from_report(report, src.reps, policy)
    else:
        ledger = ledger_with_overrides(report, src.reps, previous_ledger, policy)
    ledger_path = sinks.write_ledger_version(ledger, f"{warehouse}/ledger", version, sinks.is_large(spark, report_path))
    return RebuildResult(report_path, ledger_path, report.drop("edited_before"), report, sinks.read_ledger(spark, ledger_path))


def audited_rebuild(
    spark: SparkSession, src: Sources, previous_ledger: DataFrame, warehouse: str, log_root: str, policy: Policy
) -> RebuildResult:
    """Rebuild, write the issues of the report lines under ``report_line_issues``,
    and add one row to the run log at ``log_root``, also when the rebuild fails."""
    try:
        result = rebuild(spark, src, previous_ledger, warehouse, policy)
        sinks.write_version(au.report_line_issues(result.report, policy), f"{warehouse}/report_line_issues")
    except Exception as error:
        sinks.append_run_log(sinks.run_log_entry(spark, "manual", "error", F.lit(str(error))), log_root)
        raise
    done = F.lit(f"ledger rebuilt: {result.ledger_path}")
    sinks.append_run_log(sinks.run_log_entry(spark, "manual", "success", done), log_root)
    return result
