"""Keeping the CRM's part of every ledger line current as item pages land.

Units and owners of a line come from the CRM items of its invoice, its deal and
its order. A batch of pages therefore concerns the lines of the invoices and
orders that its items name, now or in an earlier state, and of the same deals.
Only those are worked out again, and only months in which one of them changed are
written; all others stay in the files where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.functions import clean_invoice_no, extract_order_ref
from quotaflow.operators import lines as ln
from quotaflow.operators.audits import owner_matches
from quotaflow.plans.rebuild import Sources
from quotaflow.policy import Policy
from quotaflow.sources import crm_pages, sinks
from quotaflow.sources.commits import StoredTable
from quotaflow.streaming.crm_latest import page_stream

COLUMNS = ["line_id", "invoice_no", "order_ref", "unit", "rep1", "rep2", "owner1", "owner2", "owners_differ"]
STORED = "line_id string, invoice_no string, order_ref string, unit string, rep1 string, rep2 string, owner1 string, owner2 string, owners_differ boolean, month string"
ITEM_ORDER = ("fetched_at", "page_no", "item_pos")


def latest_states(observations: DataFrame) -> DataFrame:
    """Each item as its newest page shows it."""
    newest = observations.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(F.struct(*observations.columns), F.struct(*ITEM_ORDER)).alias("o"))
    return newest.select("o.*")


def crm_view(lines: DataFrame, documents: DataFrame, items: DataFrame, users: DataFrame, policy: Policy) -> DataFrame:
    """``lines`` with unit, owners and whether the owners differ from the reps, by
    the newest states of ``items``. ``documents(deal, erp_ord, invoice_no)`` give a
    line without a unit that of its deal."""
    decoded = crm_pages.decoded_items(latest_states(items), users, policy.crm_since)
    crm = decoded.withColumn("src_ord", F.struct(*ITEM_ORDER))
    units = ln.business_unit_lookup(crm)
    usable = F.col("unit").isNotNull() & (F.col("unit") != "")
    donors = documents.where(F.col("deal").isNotNull()).join(units.where(usable), "invoice_no").groupBy("deal").agg(F.min_by("unit", "erp_ord").alias("_deal_unit"))
    full = lines.join(units, "invoice_no", "left").join(ln.crm_owner_lookup(crm), "order_ref", "left").join(donors, "deal", "left")
    first, second = owner_matches()
    differ = F.col("order_ref").isNotNull() & (~first | ~second)
    named = full.withColumns({"unit": F.coalesce("unit", "_deal_unit"), "crm_owner1": F.col("owner1"), "crm_owner2": F.col("owner2")})
    return named.withColumn("owners_differ", F.coalesce(differ, F.lit(False))).select(*COLUMNS, "month")


def ledger_lines(src: Sources, policy: Policy) -> DataFrame:
    """What no CRM page can change about the lines that have a first rep."""
    lines = ln.enriched_lines(src.erp, src.billing, src.headers, src.crm.limit(0), policy).where(F.col("rep1").isNotNull())
    month = F.coalesce(F.date_format("doc_date", "yyyy-MM"), F.lit("undated"))
    return lines.select("line_id", "invoice_no", "order_ref", "deal", "rep1", "rep2", month.alias("month"))


def concerned(lines: DataFrame, documents: DataFrame, seen: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The lines that the items of ``batch`` concern, the documents of their deals,
    and all observations of items that have a say in them. ``seen`` holds every
    observation so far, the batch included."""
    keyed = seen.withColumns({"_invoice": clean_invoice_no(F.coalesce("accountNumber", F.lit(""))), "_order": extract_order_ref(F.col("title"))})
    touched = keyed.join(batch.select("id").distinct(), "id", "left_semi")
    invoices, orders = touched.select(F.col("_invoice").alias("invoice_no")).distinct(), touched.select(F.col("_order").alias("order_ref")).distinct()
    deals = documents.join(invoices, "invoice_no", "left_semi").select("deal").distinct()
    keys = [lines.join(some, on, "left_semi").select("line_id") for some, on in ((invoices, "invoice_no"), (orders, "order_ref"), (deals, "deal"))]
    ids = keys[0].unionAll(keys[1]).unionAll(keys[2]).distinct()
    few = lines.join(ids, "line_id", "left_semi")
    related = documents.join(few.select("deal").distinct(), "deal", "left_semi")
    wanted = few.select(F.col("invoice_no").alias("_invoice")).unionAll(related.select("invoice_no")).distinct()
    voices = keyed.join(wanted, "_invoice", "left_semi").select("id").unionAll(
        keyed.join(few.select(F.col("order_ref").alias("_order")).distinct(), "_order", "left_semi").select("id")).distinct()
    return few, related, seen.join(voices, "id", "left_semi")


def refresh_batch(table: StoredTable, lines: DataFrame, documents: DataFrame, seen: DataFrame, batch: DataFrame, users: DataFrame, policy: Policy) -> list[str]:
    """Bring the stored lines up to date with a batch; returns the months written.
    A batch that was worked in before changes nothing."""
    base = table.newest()
    if not base.parts:
        parts = table.write_parts(crm_view(lines, documents, seen, users, policy))
        return sorted(table.commit(base, parts).parts)
    few, related, items = concerned(lines, documents, seen, batch)
    fresh, stored = crm_view(few, related, items, users, policy), table.read(base)
    changed = fresh.exceptAll(stored.join(few.select("line_id"), "line_id", "left_semi").select(*fresh.columns))
    changed = table.spark.read.parquet(sinks.write_version(changed, f"{table.root}/changes"))
    months = {r["month"] for r in changed.select("month").distinct().collect()}
    if months:
        rest = table.read(base, months).join(changed.select("line_id"), "line_id", "left_anti")
        table.commit(base, base.parts | table.write_parts(rest.unionByName(changed)))
    return sorted(months)


def run_incremental_refresh(spark: SparkSession, src: Sources, user_pages: DataFrame, pages_path: str, home: str, policy: Policy) -> DataFrame:
    """Work in all pages that have landed since the last run and return the lines.
    Every attempt adds a row to ``<home>/run_log``; one that failed stays there, and
    the next start takes up its batch again. Lines without their CRM part are worked
    out once per ``home``, so changed documents need a new one."""
    fixed = f"{home}/lines"
    if not sinks.list_versions(spark, fixed):
        sinks.write_version(ledger_lines(src, policy), fixed)
    lines, users = sinks.read_latest(spark, fixed), crm_pages.crm_user_directory(user_pages)
    documents = ln.erp_document_keys(src.erp, policy).select("deal", F.col("src_ord").alias("erp_ord"), "invoice_no")
    table = StoredTable(spark, f"{home}/crm_view", schemas.from_ddl(STORED), "month")

    def work_in(pages: DataFrame, batch_id: int) -> None:
        def log(status: str, message: str) -> None:
            sinks.append_run_log(sinks.run_log_entry(spark, "auto", status, F.lit(f"batch {batch_id}: {message}")), f"{home}/run_log")

        try:
            own = f"{home}/items/batch={batch_id:012d}"
            crm_pages.crm_item_observations(pages).write.mode("overwrite").parquet(own)
            batch = spark.read.parquet(own)
            seen = spark.read.schema(batch.schema).parquet(f"{home}/items").where(F.col("id").isNotNull())
            months = refresh_batch(table, lines, documents, seen, batch, users, policy)
        except Exception as error:
            log("error", str(error))
            raise
        log("success", f"{len(months)} months written: {', '.join(months)}")

    page_stream(spark, pages_path).writeStream.option("checkpointLocation", f"{home}/checkpoint").foreachBatch(work_in).trigger(
        availableNow=True).start().awaitTermination()
    return table.read(table.newest()).select(*COLUMNS)
