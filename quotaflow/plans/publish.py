"""Publishing: the report pack of a rebuild and per-rep statements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.operators import audits as au
from quotaflow.operators import reports as rp
from quotaflow.plans.rebuild import Sources, rebuild
from quotaflow.plans.summary import validation_summary
from quotaflow.policy import Policy
from quotaflow.sources import sinks
from quotaflow.sources.tables import Tables

# Datasets each segment publishes; any other segment publishes all of them.
SEGMENTS = {
    "logistics": ("reconcile_owners", "owner_conflicts", "service_owner_audit", "incomplete_rows", "validation_summary"),
    "billing": ("reconcile_amounts", "credit_note_audit", "validation_summary"),
}
ALL_DATASETS = (
    "report_lines", "reconcile_amounts", "reconcile_owners", "owner_conflicts", "service_owner_audit",
    "credit_note_audit", "incomplete_rows", "validation_summary", "threshold_scorecard",
)


def segment_datasets(segment: str) -> tuple[str, ...]:
    return SEGMENTS.get(segment, ALL_DATASETS)


def publish_report_pack(spark: SparkSession, t: Tables, run_dir: str, segments: tuple[str, ...], policy: Policy) -> DataFrame:
    """Rebuild, work out each dataset once from the written report lines and
    ledger, and write it as a table of its own for every segment that shows it.
    Returns (segment, dataset, path, rows)."""
    src = Sources(t.erp_documents, t.billing_lines, t.order_headers, t.crm_invoices, t.reps)
    built = rebuild(spark, src, t.ledger, f"{run_dir}/build", policy)
    report = built.report
    datasets = {
        "report_lines": report,
        "reconcile_amounts": au.reconcile_amounts(t.erp_documents, t.billing_lines, policy),
        "reconcile_owners": au.reconcile_owners(report),
        "owner_conflicts": au.owner_conflicts(t.crm_invoices),
        "service_owner_audit": au.service_owner_audit(report, policy),
        "credit_note_audit": au.credit_note_audit(t.erp_documents, t.billing_lines, policy),
        "incomplete_rows": au.incomplete_rows(report),
        "threshold_scorecard": rp.threshold_scorecard(built.ledger, t.reps, policy),
    }
    first: dict[str, str] = {}

    def table(name: str) -> DataFrame:
        """A dataset, read back if it is written already. The summary counts the
        audits from their written tables too."""
        if name in first:
            return spark.read.parquet(first[name])
        if name != "validation_summary":
            return datasets[name]
        audits = [table(audit) for audit in ("reconcile_amounts", "owner_conflicts", "credit_note_audit")]
        return validation_summary(report, *audits, policy).where(F.col("kind") == "rule").drop("kind")

    listed = []
    for segment in segments:
        for name in segment_datasets(segment):
            path = f"{run_dir}/pack/{segment}/{name}"
            table(name).write.mode("overwrite").option("compression", "zstd").parquet(path)
            first.setdefault(name, path)
            listed.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(segment).alias("segment"), F.lit(name).alias("dataset"), F.lit(path).alias("path"), "rows"))
    return reduce(DataFrame.unionByName, listed)


def statement_threshold_tests(ledger: DataFrame, reps: DataFrame, policy: Policy) -> DataFrame:
    """Per gated-unit rep, year and month with a ledger line of the rep: gated
    sales (0 if none), tested on the monthly threshold, and the quarter's sales
    tested on the quarterly threshold."""
    directory = rp.rep_directory(reps, unit=policy.gated_unit)
    gated = F.lower("product").contains(policy.gated_product.lower())
    counted = ledger.withColumn("amount", F.when(gated, F.col("amount")).otherwise(0.0))
    monthly = (
        rp.rows_per_rep(counted, directory.select("rep", "monthly_threshold", "quarterly_threshold"))
        .groupBy("rep", "year", "month")
        .agg(
            rp.sum0(F.col("amount")).alias("month_sales"),
            F.first("monthly_threshold").alias("monthly_threshold"),
            F.first("quarterly_threshold").alias("quarterly_threshold"),
        )
    )
    q = Window.partitionBy("rep", "year", rp.quarter_of(F.col("month")))
    return monthly.withColumn("quarter_sales", F.sum("month_sales").over(q)).withColumns(
        {
            "month_passed": F.col("month_sales") > F.coalesce(F.col("monthly_threshold"), F.lit(0.0)),
            "quarter_passed": F.col("quarter_sales") > F.coalesce(F.col("quarterly_threshold"), F.lit(0.0)),
        }
    )


def statement_of(spark: SparkSession, t: Tables, rep: str, run_dir: str, policy: Policy) -> DataFrame:
    """One rep's statement lines. For a rep of the gated unit the threshold tests of
    all begun quarters are written beside them, under ``<run_dir>/threshold_tests``."""
    lines = rp.rep_statement_one(t.ledger, rep)
    if not t.reps.where((F.col("name") == rep) & (F.col("unit") == policy.gated_unit)).isEmpty():
        sinks.write_version(rp.rep_threshold_statement(t.ledger, t.reps, policy).where(F.col("rep") == rep), f"{run_dir}/threshold_tests")
    return lines


def export_rep_statements(spark: SparkSession, t: Tables, run_dir: str, policy: Policy) -> DataFrame:
    """Write every rep's statement lines, with threshold tests, as one folder
    per rep (``rep=<name>``). Reps without lines are reported as errors.
    Returns (rep, lines, error)."""
    lines = rp.rep_statement_lines(t.ledger)
    tests = statement_threshold_tests(t.ledger, t.reps, policy)
    statements = lines.join(tests, ["rep", "year", "month"], "left")
    path = f"{run_dir}/statements"
    # Adaptive execution splits a rep with very many lines over several writers.
    statements.hint("rebalance", F.col("rep")).write.mode("overwrite").partitionBy("rep").parquet(path)
    written = spark.read.parquet(path).groupBy("rep").agg(F.count(F.lit(1)).alias("lines"))
    reps = t.reps.select(F.col("name").alias("rep")).distinct()
    out = reps.join(written, "rep", "full_outer").withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)))
    return out.withColumn("error", F.when(F.col("lines") == 0, F.lit("rep has no ledger lines")))
