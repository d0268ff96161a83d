"""Manual CRM synchronisation: flatten landed CRM pages, save them as the
latest CRM snapshot, rebuild the ledger from it and log the outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.plans.rebuild import Sources, rebuild
from quotaflow.policy import Policy
from quotaflow.sources import crm_exports, crm_pages, sinks
from quotaflow.sources.tables import Tables


def load_crm_export(spark: SparkSession, files: DataFrame, home: str) -> DataFrame:
    """Read landed CRM export files, set damaged files and records aside under
    ``<home>/quarantine`` with a reason, and save the others as the newest version
    of ``<home>/crm_snapshot``. Returns the accepted records."""
    version = sinks.new_version()
    checked = spark.read.parquet(sinks.write_version(crm_exports.checked_exports(files), f"{home}/checked", version))
    rejected = checked.where(F.col("reason").isNotNull()).select("file_no", "record_no", "reason", "record")
    sinks.write_version(rejected, f"{home}/quarantine", version)
    accepted = checked.where(F.col("reason").isNull())
    sinks.write_version(crm_exports.export_rows(accepted), f"{home}/crm_snapshot", version)
    return accepted.select("file_no", "record_no", *crm_exports.HEADERS)


def sync_message(n_col):
    """Run-log text of a successful sync: '<n> invoices sincronizadas'."""
    return F.concat(n_col.cast("string"), F.lit(" invoices sincronizadas"))


def logged(spark: SparkSession, entry: DataFrame, run_dir: str, log_root: str) -> DataFrame:
    """Store a run's entry, add the same row to the run log and return it."""
    entry = spark.read.parquet(sinks.write_version(entry, f"{run_dir}/entry"))
    sinks.append_run_log(entry, log_root)
    return entry


def sync_log_entry(spark: SparkSession, flat: DataFrame, run_dir: str, log_root: str, kind: str = "manual") -> DataFrame:
    """Count the flattened items, append the success entry to the run log and
    return it."""
    n = flat.agg(F.count(F.lit(1)).alias("n"))
    entry = n.select(
        F.current_timestamp().alias("ts"), F.lit(kind).alias("kind"), F.lit("success").alias("status"),
        sync_message(F.col("n")).alias("message"),
    )
    return logged(spark, entry, run_dir, log_root)


def sync_crm_rebuild(spark: SparkSession, t: Tables, run_dir: str, log_root: str, policy: Policy, kind: str = "manual") -> DataFrame:
    """Flatten the landed pages into the CRM snapshot (the export's own text
    layout), rebuild from it with the stored ledger's overrides, and log
    success with the item count, or the error text on failure. Returns the
    run-log entry of this run."""
    try:
        users = crm_pages.crm_user_directory(t.crm_user_pages)
        items = crm_pages.decoded_items(crm_pages.crm_item_observations(t.crm_item_pages), users, policy.crm_since)
        snapshot = f"{run_dir}/crm_snapshot"
        sinks.write_crm_snapshot(crm_pages.crm_items_as_export(items), snapshot)
        crm = sinks.read_crm_snapshot(spark, snapshot)
        src = Sources(t.erp_documents, t.billing_lines, t.order_headers, crm, t.reps)
        rebuild(spark, src, t.ledger, run_dir, policy)
        return sync_log_entry(spark, crm, run_dir, log_root, kind)
    except Exception as exc:  # the failure itself is the logged outcome
        entry = sinks.run_log_entry(spark, kind, "error", F.lit(str(exc)))
        return logged(spark, entry, run_dir, log_root)
