"""What reps are paid: the payout sheet, what is due on collected invoices, and
the repair of misspelt names that escape the quota gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import clean_invoice_no, join_key, nan_to_null, sum0, zero_if_missing
from quotaflow.operators import commission as cm
from quotaflow.operators.reports import rep_name_check
from quotaflow.policy import Policy

PAID_STAGE = "Commision Paid to Salesman"
DUE_STAGE = "Collected"


def first_of_each_name(reps: DataFrame) -> DataFrame:
    """One record per exact name: that of the smallest rep id."""
    return reps.groupBy(F.col("name").alias("_name")).agg(
        F.min_by(F.struct(*reps.columns), F.coalesce("rep_id", F.lit(""))).alias("_rep")).select("_rep.*")


def commission_sheet(report: DataFrame, reps: DataFrame, policy: Policy) -> DataFrame:
    """Every report line with a first rep: whether the quota gate lets it count,
    and both reps' commissions in USD and, at the line's rate, in PEN."""
    rows = report.where(F.col("rep1").isNotNull()).withColumn("principal", F.col("rep1"))
    rows = cm.commission_gate(rows, first_of_each_name(reps), policy)
    rows = cm.split_shares(cm.base_commission(rows, policy), policy)
    rate = F.coalesce(nan_to_null(F.col("fx_rate")), F.lit(0.0))
    return rows.select(
        "line_id", "rep1", "rep2", "eligible", F.when(F.col("eligible"), "Estándar").otherwise("Atípico").alias("label"),
        F.col("commission").alias("total"), "commission1", "commission2",
        (F.col("commission1") * rate).alias("pen1"), (F.col("commission2") * rate).alias("pen2"))


def commission_payouts(ledger: DataFrame, crm: DataFrame, erp: DataFrame, policy: Policy) -> DataFrame:
    """Per participant name, the ledger commission already paid, due now (the CRM
    shows the invoice as collected) and still open. A credit note follows the
    invoice that it cancels."""
    stages = crm.select(clean_invoice_no(F.col("crm_invoice_no")).alias("_billed"), "stage", "src_ord").where(
        F.col("_billed").isNotNull()).groupBy("_billed").agg(F.max_by("stage", "src_ord").alias("stage"))
    cancels = erp.select(
        "src_ord", join_key(F.col("series"), F.col("doc_no")).alias("invoice_no"), join_key(F.col("ref_series"), F.col("ref_doc_no")).alias("_ref")
    ).where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(F.max_by("_ref", "src_ord").alias("_ref"))
    note = F.col("doc_type") == policy.credit_note_type
    rows = ledger.select("invoice_no", "doc_type", "fx_rate", "participants")
    # Only credit notes need the ERP; the rest goes to the CRM at once.
    notes = rows.where(note).join(cancels, "invoice_no", "left").withColumn("_looked_up", F.col("_ref")).drop("_ref")
    others = rows.where(~F.coalesce(note, F.lit(False))).withColumn("_looked_up", F.col("invoice_no"))
    entries = notes.unionByName(others).join(stages, F.col("_looked_up") == F.col("_billed"), "left").select(
        "stage", "fx_rate", F.explode("participants").alias("p")).where(F.col("p.name").isNotNull())
    earned = zero_if_missing(F.col("p.commission"))
    stage = F.coalesce("stage", F.lit(""))

    def at(test: Column, value: Column = earned) -> Column:
        return sum0(F.when(test, value))

    return entries.groupBy(F.col("p.name").alias("rep")).agg(
        at(stage == PAID_STAGE).alias("paid"), at(stage == DUE_STAGE).alias("due"), at(~stage.isin(PAID_STAGE, DUE_STAGE)).alias("open"),
        at(stage == DUE_STAGE, earned * F.coalesce(nan_to_null(F.col("fx_rate")), F.lit(0.0))).alias("due_pen"))


def name_repairs(ledger: DataFrame, reps: DataFrame) -> DataFrame:
    """Participant names without a rep record, their number of ledger lines, and
    the one rep that each can mean; null where there is none, or more than one."""
    unknown = rep_name_check(ledger, reps).where(F.col("rep_id").isNull())
    meant = reps.groupBy("rep_id").agg(F.min("name").alias("meant"))
    only = F.when(F.size("similar") == 1, F.get("similar", F.lit(0)))
    return unknown.select("name", "lines", only.alias("rep_id")).join(meant, "rep_id", "left").select("name", "lines", "meant")


def repaired_participants(ledger: DataFrame, repairs: DataFrame) -> DataFrame:
    """``ledger`` with misspelt names replaced and ``repaired`` where one was. People
    who then stand twice in a row become one, with their shares added up."""
    fixes = repairs.where(F.col("meant").isNotNull()).select("name", "meant")
    rows = ledger.select("line_id", F.posexplode("participants").alias("at", "p"))
    touched = rows.join(fixes, F.col("p.name") == F.col("name")).groupBy("line_id").agg(
        F.map_from_entries(F.array_distinct(F.collect_list(F.struct("name", "meant")))).alias("_fixes"))
    renamed = F.transform("participants", lambda p: p.withField("name", F.coalesce(F.element_at("_fixes", p["name"]), p["name"])))
    joined = ledger.join(touched, "line_id", "left").withColumn("repaired", F.col("_fixes").isNotNull())
    joined = joined.withColumn("_new", F.when(F.col("repaired"), renamed).otherwise(F.col("participants")))

    def share(p: Column) -> Column:
        return F.coalesce(p["share"], F.lit(0.0))

    def merged(p: Column) -> Column:
        same = F.filter("_new", lambda q: q["name"] == p["name"])
        total = F.aggregate(same, F.lit(0.0), lambda a, q: a + share(q))
        return F.when(F.size(same) > 1, p.withField("share", total)).otherwise(p)

    first = F.filter("_new", lambda p, i: p["name"].isNull() | (F.array_position(F.transform("_new", lambda q: q["name"]), p["name"]) == i + 1))
    return joined.withColumn("participants", F.transform(first, merged)).drop("_fixes", "_new")


def repair_impact(ledger: DataFrame, repaired: DataFrame, reps: DataFrame, policy: Policy) -> DataFrame:
    """Every row's participants after the repair, with eligibility and commission
    under the names before and after it."""
    quotas = first_of_each_name(reps)

    def gated(rows: DataFrame, side: str) -> DataFrame:
        rows = cm.commission_gate(rows.withColumn("principal", cm.principal_of()), quotas, policy)
        return cm.base_commission(rows, policy, scrub=True).withColumnsRenamed({"eligible": f"eligible_{side}", "commission": f"commission_{side}"})

    before = gated(ledger, "before").select("line_id", "eligible_before", "commission_before")
    return gated(repaired, "after").join(before, "line_id").select(
        "line_id", F.col("participants.name").alias("names"), F.col("participants.share").alias("shares"), "repaired",
        "eligible_before", "eligible_after", "commission_before", "commission_after")
