"""Maintenance runs: each validates a change set, quarantines what it
rejects, and writes the next version of the table it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.operators import commission as cm
from quotaflow.operators import maintenance as mt
from quotaflow.operators import payouts as po
from quotaflow.operators.previews import carried_overrides
from quotaflow.plans.rebuild import Sources, audited_rebuild
from quotaflow.policy import Policy
from quotaflow.sources import sinks
from quotaflow.sources.commits import StoredTable
from quotaflow.sources.tables import Tables, table_path

_EDIT_OUTPUT = ["line_id", "amount", "adjusted", "difference", "commission", "participants", "manually_edited"]


def edited_ledger(spark: SparkSession, t: Tables, run_dir: str, policy: Policy) -> DataFrame:
    """Validate the manual edits, quarantine the rejected ones with their
    reason, apply the accepted ones and write the edited ledger as a new
    version of ``<run_dir>/ledger``. Returns that version, read back."""
    checked_path = f"{run_dir}/edit_checks"
    mt.validate_edits(t.ledger_edits, t.ledger, policy).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    checked.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{run_dir}/quarantine")
    edited = mt.apply_edits(t.ledger, checked, policy).select(*[f.name for f in schemas.LEDGER.fields])
    path = sinks.write_ledger_version(edited, f"{run_dir}/ledger", in_place=sinks.is_large(spark, table_path(t.root, "ledger")))
    return sinks.read_ledger(spark, path)


def apply_ledger_edits(spark: SparkSession, t: Tables, run_dir: str, policy: Policy) -> DataFrame:
    """The ledger after the manual edits, in the columns that edits can change."""
    return edited_ledger(spark, t, run_dir, policy).select(*_EDIT_OUTPUT)


def edit_then_rebuild(spark: SparkSession, t: Tables, run_dir: str, log_root: str, policy: Policy) -> DataFrame:
    """Apply the manual edits, then rebuild the ledger from the raw sources on top
    of the edited version, so that its overrides live on in the next one.
    Returns the overrides that the rebuilt ledger carries."""
    edited = edited_ledger(spark, t, run_dir, policy)
    src = Sources(t.erp_documents, t.billing_lines, t.order_headers, t.crm_invoices, t.reps)
    rebuilt = audited_rebuild(spark, src, edited, run_dir, log_root, policy)
    return carried_overrides(rebuilt.ledger, edited)


def import_rep_targets(spark: SparkSession, t: Tables, run_dir: str, policy: Policy) -> DataFrame:
    """Validate the quota sheet, quarantine rejected rows (row number and
    reason), upsert the accepted ones into a new reps version, record the
    created / updated / rejected counts, and recalculate the ledger against
    the new quotas. Returns the new reps table."""
    checked_path = f"{run_dir}/import_checks"
    mt.validate_rep_import(t.rep_import).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    checked.where(F.col("status") == "rejected").select("row_no", "reason").write.mode("overwrite").parquet(
        f"{run_dir}/quarantine"
    )
    new_reps, counts = mt.upsert_rep_targets(t.reps, checked)
    reps_path = sinks.write_version(new_reps, f"{run_dir}/reps")
    reps = spark.read.schema(schemas.REPS).parquet(reps_path)
    counts.write.mode("overwrite").parquet(f"{run_dir}/counts")
    recalculated = cm.recalculate(t.ledger, reps, policy).select(*[f.name for f in schemas.LEDGER.fields])
    sinks.write_ledger_version(recalculated, f"{run_dir}/ledger")
    return reps.select(*mt.REP_COLUMNS)


def apply_rep_changes(spark: SparkSession, t: Tables, run_dir: str) -> DataFrame:
    """Apply rep creates, updates and deletes in request order, quarantine
    the rejected requests with their reason and write the new reps version.
    Returns the new reps table. (Recalculating the ledger is the caller's
    choice, as updates and deletes do not trigger it.)"""
    new_reps, checked = mt.apply_rep_changes(t.reps, t.rep_changes)
    checked_path = f"{run_dir}/change_checks"
    checked.write.mode("overwrite").parquet(checked_path)
    spark.read.parquet(checked_path).where(~F.col("accepted")).write.mode("overwrite").parquet(f"{run_dir}/quarantine")
    reps_path = sinks.write_version(new_reps, f"{run_dir}/reps")
    return spark.read.schema(schemas.REPS).parquet(reps_path).select(*mt.REP_COLUMNS)


def recalculate_after_changes(spark: SparkSession, t: Tables, run_dir: str, policy: Policy) -> DataFrame:
    """Manual edits, then the quota sheet, then a recalculation, each on the version
    that the step before it wrote. Rejected edits and sheet rows are set aside with
    their reasons. Returns every remaining line's eligibility, shares and
    commissions; the recalculation starts over if another writer changes the ledger
    meanwhile."""
    ledger = StoredTable(spark, f"{run_dir}/stored_ledger", schemas.LEDGER)
    ledger.commit(ledger.newest(), ledger.write_parts(edited_ledger(spark, t, run_dir, policy)))
    checked = spark.read.parquet(sinks.write_version(mt.validate_rep_import(t.rep_import), f"{run_dir}/import_checks"))
    sinks.write_version(checked.where(F.col("status") == "rejected").select("row_no", "reason"), f"{run_dir}/rejected_targets")
    changed, _ = mt.upsert_rep_targets(po.first_of_each_name(t.reps), checked)
    reps = spark.read.schema(schemas.REPS).parquet(sinks.write_version(changed, f"{run_dir}/reps"))

    def recalculated(edited: DataFrame) -> DataFrame:
        led = edited.where(cm.principal_of().isNotNull())
        shared = F.transform("participants", lambda p: p.withField("share", F.coalesce(p["share"], F.lit(0.0))))
        priced = F.transform("participants", lambda p: p.withField("commission", F.col("commission") * p["share"]))
        return cm.recalculate(led, reps, policy, previous=edited).withColumn("participants", shared).withColumn("participants", priced)

    return ledger.read(ledger.change(recalculated)).select(
        "line_id", "invoice_no", "eligible", "commission", F.col("participants.name").alias("names"), F.col("participants.share").alias("shares"),
        F.col("participants.commission").alias("commissions"), "manually_edited")


def repair_rep_names(spark: SparkSession, t: Tables, run_dir: str, policy: Policy) -> DataFrame:
    """Replace misspelt participant names by the reps they mean, write the repaired
    ledger as a new version, and list the names that stay without a rep under
    ``<run_dir>/unrepaired``. Returns eligibility and commission of every line under
    the old names and the new."""
    repairs = spark.read.parquet(sinks.write_version(po.name_repairs(t.ledger, t.reps), f"{run_dir}/repairs"))
    sinks.write_version(repairs.where(F.col("meant").isNull()).select("name", "lines"), f"{run_dir}/unrepaired")
    marked = po.repaired_participants(t.ledger, repairs)
    path = sinks.write_version(marked, f"{run_dir}/repaired_rows")
    repaired = spark.read.parquet(path)
    sinks.write_ledger_version(repaired.select(*[f.name for f in schemas.LEDGER.fields]), f"{run_dir}/ledger")
    return po.repair_impact(t.ledger, repaired, t.reps, policy)
