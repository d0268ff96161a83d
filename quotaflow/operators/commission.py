"""Commission dataflow: quota gate, base commission, share split, participant
lists, share renormalisation and carrying manual overrides across rebuilds.

The gate needs each principal's monthly and quarterly sales of the gated
brand. Those are aggregated to one row per (principal, year, month) first,
so the quarter window runs over that small table, never over the lines, and
a principal with a third of all sales is still one partial aggregate per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions import money, strip_ws, zero_if_missing
from quotaflow.policy import Policy


def gate_reps(reps: DataFrame, policy: Policy) -> DataFrame:
    """Reps whose gated-brand sales must beat their threshold: ordinary reps
    (no leader field) of the gated unit, one row per exact name."""
    return (
        reps.where(F.col("is_leader").isNull() & (F.col("unit") == F.lit(policy.gated_unit)))
        .groupBy(F.col("name").alias("_gate_name"))
        .agg(F.max_by("monthly_threshold", "rep_id").alias("_monthly"))
    )


def _quarter_of(month_col):
    return ((month_col - F.lit(1)) / F.lit(3)).cast("int") + F.lit(1)


def commission_gate(
    rows: DataFrame,
    reps: DataFrame,
    policy: Policy,
    principal: str = "principal",
    product: str = "product",
    amount: str = "amount",
) -> DataFrame:
    """Adds ``eligible``. A gated row (gated brand, case-sensitive, and a gated
    principal) with a known year and month is eligible when the principal's
    gated sales in that quarter exceed three monthly thresholds, or those of
    that month exceed one (strict). Every other row is eligible."""
    gate = gate_reps(reps, policy)
    year_key = F.col("year") if policy.gate_by_year else F.lit(0)
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    brand = F.coalesce(F.col(product).contains(policy.gated_product), F.lit(False))
    tagged = rows.join(gate.select("_gate_name"), F.col(principal) == F.col("_gate_name"), "left").withColumns(
        {"_gated": brand & F.col("_gate_name").isNotNull() & dated, "_gyear": year_key}
    )
    monthly = (
        tagged.where("_gated")
        .groupBy(
            F.col(principal).alias("_p"), F.col("_gyear").alias("_y"), F.col("month").alias("_m")
        )
        .agg(F.sum(money(F.col(amount))).alias("_s"))
        .withColumn("_s", F.coalesce(F.col("_s"), F.lit(0).cast("decimal(38,10)")))
    )
    quarter_w = Window.partitionBy("_p", "_y", _quarter_of(F.col("_m")))
    flags = (
        monthly.withColumn("_q", F.sum("_s").over(quarter_w))
        .join(gate, F.col("_p") == F.col("_gate_name"), "left")
        .select(
            "_p", "_y", "_m",
            F.coalesce(
                (F.col("_q").cast("double") > F.lit(3.0) * F.col("_monthly"))
                | (F.col("_s").cast("double") > F.col("_monthly")),
                F.lit(False),
            ).alias("_pass"),
        )
    )
    cond = (
        (F.col(principal) == F.col("_p"))
        & (F.col("_gyear") == F.col("_y"))
        & (F.col("month") == F.col("_m"))
        & F.col("_gated")
    )
    # One row per gated rep and month, however many lines there are; told so, Spark
    # needn't shuffle the lines to find out.
    out = tagged.join(F.broadcast(flags), cond, "left")
    return out.withColumn(
        "eligible", F.when(F.col("_gated"), F.coalesce(F.col("_pass"), F.lit(False))).otherwise(F.lit(True))
    ).drop("_gate_name", "_gated", "_gyear", "_p", "_y", "_m", "_pass")


def base_commission(rows: DataFrame, policy: Policy, scrub: bool = False) -> DataFrame:
    """``commission`` = adjusted x rate when eligible (or unknown), else 0.
    With ``scrub``, a NaN, infinite or null result becomes 0."""
    c = F.when(F.coalesce(F.col("eligible"), F.lit(True)), F.col("adjusted") * F.lit(policy.commission_rate)).otherwise(
        F.lit(0.0)
    )
    return rows.withColumn("commission", zero_if_missing(c) if scrub else c)


def split_shares(rows: DataFrame, policy: Policy) -> DataFrame:
    """Shares of the two reps: the principal takes the primary share; the
    second rep the secondary share, or the premium share on a project deal
    with the premium partner as a distinct second rep (so shares may total
    more than 1). Commissions follow the shares."""
    premium = (
        F.coalesce(F.col("rep2").contains(policy.premium_partner or "\u0000"), F.lit(False))
        & F.coalesce(F.col("product").contains(policy.project_token), F.lit(False))
        & F.coalesce(strip_ws(F.col("rep1")) != strip_ws(F.col("rep2")), F.lit(True))
    )
    return rows.withColumns(
        {
            "share1": F.lit(policy.primary_share),
            "share2": F.when(premium, F.lit(policy.premium_share)).otherwise(F.lit(policy.secondary_share)),
        }
    ).withColumns(
        {
            "commission1": F.col("commission") * F.col("share1"),
            "commission2": F.col("commission") * F.col("share2"),
        }
    )


def build_participants(rows: DataFrame) -> DataFrame:
    """Ordered participant list from the two reps: blank names are left out,
    names are trimmed, and two names equal ignoring case merge into the first
    spelling with shares and commissions added."""
    n1, n2 = strip_ws(F.col("rep1")), strip_ws(F.col("rep2"))
    has1 = F.col("rep1").isNotNull() & (n1 != F.lit(""))
    has2 = F.col("rep2").isNotNull() & (n2 != F.lit(""))
    same = has1 & has2 & (F.lower(n1) == F.lower(n2))

    def p(name, share, commission):
        return F.struct(name.alias("name"), share.alias("share"), commission.alias("commission"))

    p1 = p(n1, F.col("share1"), F.col("commission1"))
    p2 = p(n2, F.col("share2"), F.col("commission2"))
    merged = p(n1, F.col("share1") + F.col("share2"), F.col("commission1") + F.col("commission2"))
    lst = (
        F.when(same, F.array(merged))
        .when(has1 & has2, F.array(p1, p2))
        .when(has1, F.array(p1))
        .when(has2, F.array(p2))
        .otherwise(F.array().cast("array<struct<name:string,share:double,commission:double>>"))
    )
    return rows.withColumn("participants", lst)


def renormalize_shares(rows: DataFrame, policy: Policy) -> DataFrame:
    """Shares that miss 1 by more than the tolerance (and sum to more than 0)
    are divided by their sum; every participant's commission is then the
    row's commission (missing as 0) times its share."""
    total = zero_if_missing(F.col("commission"))
    s = F.aggregate(
        "participants", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["share"], F.lit(0.0))
    )
    rescale = (s > 0) & (F.abs(s - F.lit(1.0)) > F.lit(policy.share_tolerance))
    shares = F.transform(
        "participants",
        lambda x: x.withField("share", F.when(rescale, x["share"] / s).otherwise(x["share"])),
    )
    priced = F.transform("_shares", lambda x: x.withField("commission", total * x["share"]))
    return rows.withColumn("_shares", shares).withColumn("participants", priced).drop("_shares")


def carry_overrides(new: DataFrame, previous: DataFrame) -> DataFrame:
    """Manually edited participant names and shares of the previous ledger,
    carried into ``new`` by invoice number (a line id does not survive a
    rebuild). The donor is the last edited row of that invoice in stored
    order; the first row of the invoice in ``new`` receives it, repriced on
    its own commission (0 when not eligible) and marked as edited."""
    return apply_overrides(new, overrides_for(new, previous))


def edited_rows(ledger: DataFrame) -> DataFrame:
    """Manually edited rows that have an invoice number to carry them on."""
    return ledger.where((F.col("manually_edited") == F.lit(True)) & F.col("invoice_no").isNotNull())


def overrides_for(new: DataFrame, previous: DataFrame) -> DataFrame:
    """The lines of ``new`` that receive an override of ``previous``, with the names
    and shares kept."""
    donors = (
        edited_rows(previous)
        .groupBy(F.col("invoice_no").alias("_inv"))
        .agg(
            F.max_by(
                F.transform("participants", lambda x: F.struct(x["name"].alias("name"), x["share"].alias("share"))),
                F.struct("src_ord", "line_id"),
            ).alias("_kept")
        )
    )
    return (
        new.where(F.col("invoice_no").isNotNull())
        .groupBy(F.col("invoice_no").alias("_inv"))
        .agg(F.min_by("line_id", F.struct("src_ord", "line_id")).alias("_first"))
        .join(donors, "_inv", "inner")
    )


def apply_overrides(new: DataFrame, overrides: DataFrame) -> DataFrame:
    """``new`` with the rows of ``overrides_for`` applied."""
    joined = new.join(
        overrides, (F.col("invoice_no") == F.col("_inv")) & (F.col("line_id") == F.col("_first")), "left"
    )
    receives = F.col("_first").isNotNull()
    pays = F.coalesce(F.col("eligible"), F.lit(True))
    repriced = F.transform(
        F.coalesce(F.col("_kept"), F.array().cast("array<struct<name:string,share:double>>")),
        lambda x: F.struct(
            x["name"].alias("name"),
            x["share"].alias("share"),
            F.when(pays, F.col("commission") * x["share"]).otherwise(F.lit(0.0)).alias("commission"),
        ),
    )
    return joined.withColumns(
        {
            "participants": F.when(receives, repriced).otherwise(F.col("participants")),
            "manually_edited": F.when(receives, F.lit(True)).otherwise(F.col("manually_edited")),
        }
    ).drop("_inv", "_first", "_kept")


def principal_of(participants_col: str = "participants"):
    """Name of the first participant; null for a null or empty list."""
    return F.get(F.col(participants_col), 0)["name"]


def recalculate(ledger: DataFrame, reps: DataFrame, policy: Policy, previous: DataFrame | None = None) -> DataFrame:
    """Re-run the gate, base commission, share renormalisation and override
    restore on stored amounts, with participant 0 as principal. Rows with no
    participants are dropped. Overrides come from ``previous``, if given, which
    may hold edited rows that ``ledger`` leaves out."""
    rows = ledger.where(F.size("participants") > 0).withColumn("principal", principal_of())
    rows = commission_gate(rows, reps, policy)
    rows = base_commission(rows, policy, scrub=True)
    rows = renormalize_shares(rows, policy)
    rows = carry_overrides(rows.drop("principal"), ledger if previous is None else previous)
    return rows
