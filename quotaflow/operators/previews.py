"""What a change would do to the stored ledger, worked out before it is made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import zero_if_missing
from quotaflow.operators import commission as cm
from quotaflow.operators import maintenance as mt
from quotaflow.operators.payouts import first_of_each_name
from quotaflow.operators.reports import quarter_of
from quotaflow.policy import Policy

AMOUNT_TOLERANCE = 0.01


def rebuild_changes(ledger: DataFrame, report: DataFrame) -> DataFrame:
    """Per invoice number, lines and amount of the stored ledger and of a rebuild
    from ``report``, and whether the invoice is added, dropped, changed or the
    same. Both sides are stacked and summed in one shuffle."""
    old, new = F.col("side") == "old", F.col("side") == "new"
    amount = F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0))
    both = ledger.select("invoice_no", "amount", F.lit("old").alias("side")).unionByName(
        report.where(F.col("rep1").isNotNull()).select("invoice_no", "amount", F.lit("new").alias("side"))
    )
    sums = both.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.count_if(old).alias("old_lines"),
        F.count_if(new).alias("new_lines"),
        F.sum(F.when(old, amount).otherwise(0.0)).alias("old_amount"),
        F.sum(F.when(new, amount).otherwise(0.0)).alias("new_amount"),
    )
    differs = (F.col("old_lines") != F.col("new_lines")) | (F.abs(F.col("old_amount") - F.col("new_amount")) > AMOUNT_TOLERANCE)
    change = (
        F.when(F.col("old_lines") == 0, "added").when(F.col("new_lines") == 0, "dropped").when(differs, "changed").otherwise("same")
    )
    return sums.withColumn("change", change)


def quota_import_impact(ledger: DataFrame, reps: DataFrame, rep_import: DataFrame, policy: Policy) -> DataFrame:
    """Per principal and quarter, eligible lines and commission under the stored
    quotas (``before``) and under those of the import sheet (``after``). Of
    several reps of one name the one with the smallest id counts. Nothing is
    written."""
    known = first_of_each_name(reps)
    imported, _ = mt.upsert_rep_targets(known, mt.validate_rep_import(rep_import))
    rows = ledger.select("year", "month", "product", "amount", "adjusted", cm.principal_of().alias("principal"))
    for side, quotas in (("before", known), ("after", imported)):
        rows = cm.base_commission(cm.commission_gate(rows, quotas, policy), policy, scrub=True)
        rows = rows.withColumnsRenamed({"eligible": f"_eligible_{side}", "commission": f"_commission_{side}"})
    counted = rows.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("principal").isNotNull())
    return counted.groupBy("principal", "year", quarter_of(F.col("month")).alias("quarter")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(f"_eligible_{side}").alias(f"eligible_{side}") for side in ("before", "after")],
        *[F.sum(zero_if_missing(F.col(f"_commission_{side}"))).alias(f"commission_{side}") for side in ("before", "after")],
    )


def carried_overrides(rebuilt: DataFrame, edited: DataFrame) -> DataFrame:
    """Per overridden invoice of a ``rebuilt`` ledger: the line that carries the
    override, the line of the ``edited`` ledger that gave it, names and shares."""
    donors = edited.where(F.col("manually_edited") & F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.max_by("line_id", F.struct("src_ord", "line_id")).alias("donor_line_id")
    )
    return rebuilt.where("manually_edited").join(donors, "invoice_no").select(
        "invoice_no", "line_id", "donor_line_id", F.col("participants.name").alias("names"), F.col("participants.share").alias("shares")
    )
