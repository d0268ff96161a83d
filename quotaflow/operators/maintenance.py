"""Table maintenance as batch change sets: manual ledger edits, quota
imports and rep creates / updates / deletes.

A change set and a snapshot give the next snapshot; invalid requests become
rejected rows with a reason instead of errors. Requests that must apply in
order are reduced per key (line id, rep id, rep name) with ordered
aggregates, so a batch is one distributed job whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import strip_ws
from quotaflow.policy import Policy

_PARTICIPANTS_T = "array<struct<name:string,share:double,commission:double>>"


# ---------------------------------------------------------------- ledger edits


def validate_edits(edits: DataFrame, ledger: DataFrame, policy: Policy) -> DataFrame:
    """Each edit accepted, or rejected with the first failing reason:
    unknown_line, empty_participants, share_out_of_range, repeated_name."""
    wanted = edits.select("line_id").distinct()
    # Only the ids the edits name are looked up, so the ledger is probed, not shuffled.
    known = ledger.select("line_id").join(wanted, "line_id", "left_semi").withColumn("_known", F.lit(True))
    e = edits.join(known, "line_id", "left")
    parts = F.col("participants")
    names = F.filter(F.transform(parts, lambda x: x["name"]), lambda n: n.isNotNull())
    bad_share = F.exists(
        parts, lambda x: x["share"].isNull() | (x["share"] < F.lit(0.0)) | (x["share"] > F.lit(policy.max_share))
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_line"))
        .when(parts.isNotNull() & (F.size(parts) == 0), F.lit("empty_participants"))
        .when(parts.isNotNull() & bad_share, F.lit("share_out_of_range"))
        .when(parts.isNotNull() & (F.size(F.array_distinct(names)) < F.size(names)), F.lit("repeated_name"))
    )
    return e.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_known")


def apply_edits(ledger: DataFrame, checked_edits: DataFrame, policy: Policy) -> DataFrame:
    """Apply accepted edits in ``edited_at`` order (ties by edit id); each sets
    only its non-null fields. A changed row gets a recomputed adjusted amount
    (when its amount was set), commission, participant commissions and
    difference, and is marked as edited. The gate is not re-run."""
    ok = checked_edits.where("accepted")
    order = F.struct("edited_at", "edit_id")
    per_line = ok.groupBy(F.col("line_id").alias("_lid")).agg(
        F.max_by("amount", F.when(F.col("amount").isNotNull(), order)).alias("_amount"),
        F.max_by("participants", F.when(F.col("participants").isNotNull(), order)).alias("_parts"),
    ).where(F.col("_amount").isNotNull() | F.col("_parts").isNotNull())
    rows = ledger.join(per_line, F.col("line_id") == F.col("_lid"), "left")
    changed = F.col("_lid").isNotNull()
    target = F.lit(policy.margin_target)
    margin = F.coalesce(F.col("margin"), F.lit(0.0))
    new_amount = F.coalesce(F.col("_amount"), F.col("amount"))
    new_adjusted = F.when(
        F.col("_amount").isNotNull(),
        F.when(margin >= target, F.col("_amount")).otherwise(F.col("_amount") * margin / target),
    ).otherwise(F.col("adjusted"))
    rows = rows.withColumns(
        {
            "amount": F.when(changed, new_amount).otherwise(F.col("amount")),
            "adjusted": F.when(changed, new_adjusted).otherwise(F.col("adjusted")),
        }
    )
    commission = F.when(
        F.coalesce(F.col("eligible"), F.lit(True)), F.col("adjusted") * F.lit(policy.commission_rate)
    ).otherwise(F.lit(0.0))
    rows = rows.withColumn("commission", F.when(changed, commission).otherwise(F.col("commission")))
    repriced = F.transform(
        F.coalesce(F.col("_parts"), F.col("participants")),
        lambda x: F.struct(
            x["name"].alias("name"), x["share"].alias("share"), (F.col("commission") * x["share"]).alias("commission")
        ),
    )
    return rows.withColumns(
        {
            "participants": F.when(changed, repriced).otherwise(F.col("participants")),
            "difference": F.when(changed, F.col("adjusted") - F.col("amount")).otherwise(F.col("difference")),
            "manually_edited": F.when(changed, F.lit(True)).otherwise(F.col("manually_edited")),
        }
    ).drop("_lid", "_amount", "_parts")


# --------------------------------------------------------------- rep targets


def thresholds_from(target: Column, pct: Column) -> dict[str, Column]:
    """Monthly threshold = target x percentage / 100; quarterly = 3 x monthly;
    goal = monthly."""
    monthly = target * pct / F.lit(100.0)
    return {
        "monthly_threshold": monthly,
        "quarterly_threshold": F.lit(3.0) * monthly,
        "goal_threshold": monthly,
    }


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def validate_rep_import(raw: DataFrame) -> DataFrame:
    """Each quota-sheet row skipped (no name), rejected ('incomplete' or
    'not_numeric') or accepted with trimmed name, unit (department, '-' when
    blank), target and percentage (a fraction <= 1 is scaled to percent)."""
    name = strip_ws(F.col("name"))
    dept = strip_ws(F.col("department"))
    target_txt, thr_txt = strip_ws(F.col("monthly_target")), strip_ws(F.col("threshold"))
    skipped = F.col("name").isNull() | (name == "")
    incomplete = F.col("monthly_target").isNull() | F.col("threshold").isNull()
    not_numeric = ~target_txt.rlike(_NUMBER) | ~thr_txt.rlike(_NUMBER)
    status = F.when(skipped, F.lit("skipped")).when(incomplete | not_numeric, F.lit("rejected")).otherwise(F.lit("accepted"))
    reason = F.when(~skipped & incomplete, F.lit("incomplete")).when(~skipped & not_numeric, F.lit("not_numeric"))
    thr = thr_txt.cast("double")
    accepted = F.col("status") == "accepted"
    return (
        raw.withColumns({"status": status, "reason": reason})
        .select(
            "row_no", "status", "reason",
            F.when(~skipped, name).alias("name"),
            F.when(accepted, F.when(F.col("department").isNull() | (dept == ""), F.lit("-")).otherwise(dept)).alias("unit"),
            F.when(accepted, target_txt.cast("double")).alias("monthly_target"),
            F.when(accepted, F.when(thr <= 1, thr * F.lit(100.0)).otherwise(thr)).alias("threshold_pct"),
        )
    )


def fresh_rep_id(prefix: str, key: Column) -> Column:
    """A new rep id derived from the request that creates it, so reruns of
    the same batch give the same ids."""
    digits = F.hex(key)
    return F.concat(F.lit(prefix), F.when(F.length(digits) < 12, F.lpad(digits, 12, "0")).otherwise(digits))


REP_COLUMNS = [
    "rep_id", "name", "unit", "monthly_target", "threshold_pct", "monthly_threshold",
    "quarterly_threshold", "goal_threshold", "is_leader",
]


def upsert_rep_targets(reps: DataFrame, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert accepted import rows into reps by exact name (the highest row
    number wins for a repeated name). Returns the new reps table and the
    counts (created, updated, rejected, skipped)."""
    acc = checked.where(F.col("status") == "accepted")
    latest = acc.groupBy(F.col("name").alias("_n")).agg(
        F.max_by(F.struct("unit", "monthly_target", "threshold_pct"), "row_no").alias("_v"),
        F.max("row_no").alias("_row"),
    )
    matched = reps.join(latest, F.col("name") == F.col("_n"), "left")
    touched = F.col("_n").isNotNull()
    updated = matched.withColumns(
        {
            "unit": F.when(touched, F.col("_v.unit")).otherwise(F.col("unit")),
            "monthly_target": F.when(touched, F.col("_v.monthly_target")).otherwise(F.col("monthly_target")),
            "threshold_pct": F.when(touched, F.col("_v.threshold_pct")).otherwise(F.col("threshold_pct")),
        }
    )
    th = thresholds_from(F.col("monthly_target"), F.col("threshold_pct"))
    updated = updated.withColumns({k: F.when(touched, v).otherwise(F.col(k)) for k, v in th.items()})
    created = latest.join(reps.select(F.col("name").alias("_n")), "_n", "left_anti").select(
        F.concat(F.lit("rpimp"), F.md5(F.encode("_n", "UTF-8"))).alias("rep_id"),
        F.col("_n").alias("name"),
        F.col("_v.unit").alias("unit"),
        F.col("_v.monthly_target").alias("monthly_target"),
        F.col("_v.threshold_pct").alias("threshold_pct"),
        *[v.alias(k) for k, v in thresholds_from(F.col("_v.monthly_target"), F.col("_v.threshold_pct")).items()],
        F.lit(None).cast("boolean").alias("is_leader"),
    )
    new_reps = updated.select(*REP_COLUMNS).unionByName(created)
    existing = reps.select(F.col("name").alias("_n")).distinct().withColumn("_exists", F.lit(True))
    counts = (
        checked.join(existing, F.col("name") == F.col("_n"), "left")
        .agg(
            F.count_if((F.col("status") == "accepted") & F.col("_exists").isNull()).alias("_acc_new"),
            F.count_distinct(F.when((F.col("status") == "accepted") & F.col("_exists").isNull(), F.col("name"))).alias("created"),
            F.count_if(F.col("status") == "rejected").alias("rejected"),
            F.count_if(F.col("status") == "skipped").alias("skipped"),
            F.count_if(F.col("status") == "accepted").alias("_acc"),
        )
        .select(
            "created",
            (F.col("_acc") - F.col("created")).alias("updated"),
            "rejected",
            "skipped",
        )
    )
    return new_reps, counts


def apply_rep_changes(reps: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply creates, partial updates and deletes in ``requested_at`` order
    (ties by change id), each against the table as left by earlier ones.

    Per rep id, the first delete ends the rep: earlier updates apply, later
    requests are rejected as unknown. Per name, a create succeeds only once
    every existing rep of that name has been deleted before it, and only the
    first such create succeeds. Returns (new reps, checked changes)."""
    order = F.struct("requested_at", "change_id")
    ch = changes.withColumn("_ord", order)
    deletes = (
        ch.where(F.col("op") == "delete")
        .join(reps.select("rep_id"), "rep_id", "left_semi")
        .groupBy("rep_id")
        .agg(F.min("_ord").alias("_del"))
    )
    known = reps.select("rep_id", "name").join(deletes, "rep_id", "left")

    id_checked = ch.where(F.col("op").isin("update", "delete")).alias("c").join(
        known.alias("k"), F.col("c.rep_id") == F.col("k.rep_id"), "left"
    ).select(
        "c.*",
        F.col("k.rep_id").isNotNull().alias("_exists"),
        F.col("k._del").alias("_del"),
    )
    alive = F.col("_exists") & (F.col("_del").isNull() | (F.col("_ord") <= F.col("_del")))
    id_checked = id_checked.withColumn("reason", F.when(~alive, F.lit("unknown_rep")))

    gone_at = known.groupBy(F.col("name").alias("_n")).agg(
        F.max("_del").alias("_gone"),
        F.max(F.col("_del").isNull().cast("int")).alias("_forever"),
    )
    creates = ch.where(F.col("op") == "create").join(gone_at, F.col("name") == F.col("_n"), "left")
    complete = F.col("name").isNotNull() & F.col("monthly_target").isNotNull() & F.col("threshold_pct").isNotNull()
    free = F.col("_n").isNull() | ((F.col("_forever") == 0) & (F.col("_ord") > F.col("_gone")))
    creates = creates.withColumn("_cand", complete & free)
    first_ok = creates.where("_cand").groupBy(F.col("name").alias("_fn")).agg(F.min("_ord").alias("_first"))
    creates = creates.join(first_ok, F.col("name") == F.col("_fn"), "left").withColumn(
        "reason",
        F.when(~complete, F.lit("incomplete"))
        .when(~free | (F.col("_ord") != F.col("_first")), F.lit("name_exists")),
    )
    other = ch.where(~F.col("op").isin("create", "update", "delete")).withColumn("reason", F.lit("unknown_op"))

    base_cols = [c for c in changes.columns] + ["reason"]
    checked = (
        id_checked.select(*base_cols)
        .unionByName(creates.select(*base_cols))
        .unionByName(other.select(*base_cols))
        .withColumn("accepted", F.col("reason").isNull())
    )

    ok_updates = id_checked.where(F.col("reason").isNull() & (F.col("op") == "update"))
    upd = ok_updates.groupBy(F.col("rep_id").alias("_rid")).agg(
        *[
            F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_ord"))).alias(f"_u_{c}")
            for c in ("unit", "monthly_target", "threshold_pct")
        ],
        F.max((F.col("monthly_target").isNotNull() | F.col("threshold_pct").isNotNull()).cast("int")).alias("_reprice"),
    )
    survivors = reps.join(deletes, "rep_id", "left_anti").join(upd, F.col("rep_id") == F.col("_rid"), "left")
    survivors = survivors.withColumns(
        {c: F.coalesce(F.col(f"_u_{c}"), F.col(c)) for c in ("unit", "monthly_target", "threshold_pct")}
    )
    reprice = F.coalesce(F.col("_reprice") == 1, F.lit(False))
    th = thresholds_from(F.col("monthly_target"), F.col("threshold_pct"))
    survivors = survivors.withColumns({k: F.when(reprice, v).otherwise(F.col(k)) for k, v in th.items()})
    created = creates.where(F.col("reason").isNull()).select(
        fresh_rep_id("rpnew", F.col("change_id")).alias("rep_id"),
        "name", "unit", "monthly_target", "threshold_pct",
        *[v.alias(k) for k, v in thresholds_from(F.col("monthly_target"), F.col("threshold_pct")).items()],
        F.lit(None).cast("boolean").alias("is_leader"),
    )
    return survivors.select(*REP_COLUMNS).unionByName(created), checked
