"""Dashboard and reporting queries over the stored ledger.

All per-rep reports explode each ledger row to the distinct names of its
participants and join the (roster-sized) reps table, so every rep is
answered by one distributed aggregate rather than one query per rep.
Quarter columns m1, m2, m3 are conditional sums in a single aggregate.
"""

from __future__ import annotations

import datetime as dt
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions import finite_or_null, fold_accents, nan_to_null, sum0
from quotaflow.operators.commission import principal_of
from quotaflow.policy import Policy
from quotaflow.session import checkpoint_dir, new_run_id


def quarter_of(month: Column) -> Column:
    return ((month - F.lit(1)) / F.lit(3)).cast("int") + F.lit(1)


def month_in_quarter(month: Column) -> Column:
    return ((month - F.lit(1)) % F.lit(3)) + F.lit(1)


def quarter_months(amount: Column, month: Column | None = None) -> list[Column]:
    """m1, m2, m3 aggregates: sums of ``amount`` (missing as 0) in the first,
    second and third month of the quarter."""
    pos = month_in_quarter(F.col("month") if month is None else month)
    return [sum0(F.when(pos == F.lit(i), amount)).alias(f"m{i}") for i in (1, 2, 3)]


def with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", F.col("m1") + F.col("m2") + F.col("m3"))


def participant_names(col: str = "participants") -> Column:
    """Distinct participant names of a row (a name listed twice counts once)."""
    return F.array_distinct(F.transform(F.col(col), lambda x: x["name"]))


def rep_directory(reps: DataFrame, leaders: bool = True, unit: str | None = None) -> DataFrame:
    """One row per exact rep name with its unit and stored thresholds."""
    r = reps
    if not leaders:
        r = r.where(F.col("is_leader").isNull())
    if unit is not None:
        r = r.where(F.col("unit") == F.lit(unit))
    cols = ["unit", "monthly_threshold", "quarterly_threshold", "goal_threshold"]
    return (
        r.groupBy(F.col("name").alias("rep"))
        .agg(F.max_by(F.struct(*cols), "rep_id").alias("r"))
        .select("rep", *[F.col(f"r.{c}").alias("rep_unit" if c == "unit" else c) for c in cols])
    )


def rows_per_rep(ledger: DataFrame, reps: DataFrame) -> DataFrame:
    """Each dated ledger row once per rep named among its participants."""
    rows = ledger.where(F.col("year").isNotNull() & F.col("month").isNotNull()).withColumn(
        "rep", F.explode(participant_names())
    )
    return rows.join(reps, "rep", "inner")


def gated_sales_pivot(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Gated-brand sales (stored, unadjusted amounts; credit notes subtract)
    per principal, year and quarter, by month of the quarter."""
    rows = ledger.where(
        F.coalesce(F.lower("product").contains(policy.gated_product.lower()), F.lit(False))
        & (F.size("participants") > 0)
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
    ).withColumn("principal", principal_of())
    return with_total(
        rows.groupBy("principal", "year", quarter_of(F.col("month")).alias("quarter")).agg(
            *quarter_months(F.col("amount"))
        )
    )


def _begun_quarters(as_of: dt.date) -> Column:
    return F.sequence(F.lit(1), F.lit((as_of.month - 1) // 3 + 1))


def threshold_scorecard(ledger: DataFrame, reps: DataFrame, policy: Policy) -> DataFrame:
    """Every ordinary gated-unit rep, with or without sales, for every quarter
    of the as-of year begun by the as-of date: gated sales as principal by
    month, thresholds, and pass on the quarter or on any month."""
    year = policy.as_of.year
    grid = rep_directory(reps, leaders=False, unit=policy.gated_unit).select(
        "rep", "monthly_threshold", F.lit(year).alias("year"), F.explode(_begun_quarters(policy.as_of)).alias("quarter")
    )
    sales = (
        ledger.where(
            (F.col("year") == F.lit(year))
            & F.col("month").isNotNull()
            & F.coalesce(F.lower("product").contains(policy.gated_product.lower()), F.lit(False))
        )
        .withColumn("rep", principal_of())
        .groupBy("rep", quarter_of(F.col("month")).alias("quarter"))
        .agg(*quarter_months(F.col("amount")))
    )
    out = grid.join(sales, ["rep", "quarter"], "left").fillna(0.0, subset=["m1", "m2", "m3"])
    out = with_total(out).withColumn("monthly", F.coalesce(F.col("monthly_threshold"), F.lit(0.0)))
    out = out.withColumn("quarterly", F.lit(3.0) * F.col("monthly"))
    passed = (
        (F.col("total") > F.col("quarterly"))
        | (F.col("m1") > F.col("monthly"))
        | (F.col("m2") > F.col("monthly"))
        | (F.col("m3") > F.col("monthly"))
    )
    return out.select(
        "rep", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        "m1", "m2", "m3", "total", "monthly", "quarterly", passed.alias("passed"),
    )


def rep_product_summary(ledger: DataFrame, reps: DataFrame) -> DataFrame:
    """For every rep, product family by month of each quarter at the full line
    amount, over the lines where the rep is any participant."""
    rows = rows_per_rep(ledger, rep_directory(reps).select("rep", F.col("rep_unit").alias("_rep_unit")))
    return with_total(
        rows.groupBy("rep", F.col("_rep_unit").alias("unit"), "year", quarter_of(F.col("month")).alias("quarter"), "product_family").agg(
            *quarter_months(F.col("amount"))
        )
    ).select("rep", "unit", "year", "quarter", "product_family", "m1", "m2", "m3", "total")


def rep_quarter_attainment(ledger: DataFrame, reps: DataFrame, policy: Policy) -> DataFrame:
    """Gated-unit reps (leaders included) for every quarter present in the
    ledger: gated-family sales where the rep participates, by month, against
    the stored thresholds; passes on the quarterly threshold only."""
    directory = rep_directory(reps, unit=policy.gated_unit)
    quarters = (
        ledger.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .select(F.struct("year", quarter_of(F.col("month")).alias("quarter")).alias("yq"))
        .agg(F.array_sort(F.collect_set("yq")).alias("yqs"))
    )
    # The set of quarters is tiny (four per year); it reaches every rep as a
    # scalar subquery, not through a join.
    grid = directory.withColumn("yq", F.explode(quarters.scalar())).select("*", "yq.year", "yq.quarter").drop("yq")
    sales = (
        rows_per_rep(
            ledger.where(F.col("product_family") == F.lit(policy.gated_product)), directory.select("rep")
        )
        .groupBy("rep", "year", quarter_of(F.col("month")).alias("quarter"))
        .agg(*quarter_months(F.col("amount")))
    )
    out = with_total(grid.join(sales, ["rep", "year", "quarter"], "left").fillna(0.0, subset=["m1", "m2", "m3"]))
    return out.select(
        "rep", "year", "quarter", "m1", "m2", "m3", "total", "monthly_threshold", "quarterly_threshold",
        "goal_threshold", F.coalesce(F.col("total") > F.col("quarterly_threshold"), F.lit(False)).alias("passed"),
    )


def rep_threshold_statement(ledger: DataFrame, reps: DataFrame, policy: Policy) -> DataFrame:
    """Per gated-unit rep (leaders included) and begun quarter of the as-of
    year: one row per month tested on the monthly threshold and a total row
    tested on the quarterly threshold."""
    year = policy.as_of.year
    directory = rep_directory(reps, unit=policy.gated_unit)
    last_month = ((policy.as_of.month - 1) // 3 + 1) * 3
    grid = directory.select(
        "rep", "monthly_threshold", "quarterly_threshold", F.explode(F.sequence(F.lit(1), F.lit(last_month))).alias("month")
    )
    counted = ledger.where(
        (F.col("year") == F.lit(year))
        & F.coalesce(F.lower("product").contains(policy.gated_product.lower()), F.lit(False))
    )
    sales = (
        rows_per_rep(counted, directory.select("rep")).groupBy("rep", "month").agg(sum0(F.col("amount")).alias("amount"))
    )
    months = (
        grid.join(sales, ["rep", "month"], "left")
        .withColumn("amount", F.coalesce(F.col("amount"), F.lit(0.0)))
        .withColumn("quarter", quarter_of(F.col("month")))
    )
    month_rows = months.select(
        "rep", "quarter", F.col("month").cast("int").alias("month"), F.lit(False).alias("is_total"), "amount",
        F.coalesce(F.col("monthly_threshold"), F.lit(0.0)).alias("threshold"),
    )
    total_rows = months.groupBy("rep", "quarter").agg(
        F.lit(None).cast("int").alias("month"),
        F.lit(True).alias("is_total"),
        sum0(F.col("amount")).alias("amount"),
        F.coalesce(F.first("quarterly_threshold"), F.lit(0.0)).alias("threshold"),
    )
    out = month_rows.unionByName(total_rows)
    return out.select(
        "rep", F.lit(year).alias("year"), F.col("quarter").cast("int").alias("quarter"), "month", "is_total",
        "amount", "threshold", (F.col("amount") > F.col("threshold")).alias("passed"),
    )


def rep_commission_totals(ledger: DataFrame) -> DataFrame:
    """Commission per participant name and quarter in USD and in PEN at each
    line's rate; every participant entry counts."""
    entries = ledger.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "year", quarter_of(F.col("month")).alias("quarter"), "fx_rate", F.inline("participants")
    )
    c = finite_or_null(F.col("commission"))
    return (
        entries.where(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("rep"), "year", "quarter")
        .agg(
            sum0(c).alias("commission_usd"),
            sum0(c * F.coalesce(nan_to_null(F.col("fx_rate")), F.lit(0.0))).alias("commission_pen"),
        )
    )


def rep_dashboard(ledger: DataFrame, reps: DataFrame, policy: Policy) -> DataFrame:
    """One row per rep and quarter: sales and gated sales where the rep
    participates, quota pass for gated-unit reps, and the rep's own
    commission in USD and PEN."""
    directory = rep_directory(reps)
    rows = rows_per_rep(
        ledger, directory.select("rep", "rep_unit", F.col("quarterly_threshold").alias("_rep_quarterly"))
    )
    own = F.filter("participants", lambda x: x["name"] == F.col("rep"))
    fx = F.coalesce(nan_to_null(F.col("fx_rate")), F.lit(0.0))
    rows = rows.withColumns(
        {
            "_c_usd": F.aggregate(own, F.lit(0.0), lambda a, x: a + F.coalesce(finite_or_null(x["commission"]), F.lit(0.0))),
            "_c_any": F.exists(own, lambda x: finite_or_null(x["commission"]).isNotNull()),
        }
    ).withColumn("_c_pen", F.col("_c_usd") * fx)
    out = rows.groupBy("rep", "year", quarter_of(F.col("month")).alias("quarter")).agg(
        sum0(F.col("amount")).alias("sales"),
        sum0(F.when(F.col("product_family") == F.lit(policy.gated_product), F.col("amount"))).alias("gated_sales"),
        F.first("rep_unit").alias("rep_unit"),
        F.first("_rep_quarterly").alias("quarterly_threshold"),
        sum0(F.when(F.col("_c_any"), F.col("_c_usd"))).alias("commission_usd"),
        sum0(F.when(F.col("_c_any"), F.col("_c_pen"))).alias("commission_pen"),
    )
    passed = F.when(
        F.col("rep_unit") == F.lit(policy.gated_unit), F.col("gated_sales") > F.col("quarterly_threshold")
    )
    return out.select(
        "rep", "year", "quarter", "sales", "gated_sales", passed.alias("passed"), "commission_usd", "commission_pen"
    )


def filter_facets(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Distinct product families, participant names and years of the ledger,
    as (facet, value). With no year at all, the as-of year and the one before."""
    spark = ledger.sparkSession
    products = ledger.select(F.lit("product").alias("facet"), F.col("product_family").alias("value"))
    names = ledger.select(F.lit("participant").alias("facet"), F.explode(participant_names()).alias("value"))
    years = ledger.where(F.col("year").isNotNull()).select(
        F.lit("year").alias("facet"), F.col("year").cast("string").alias("value")
    )
    fallback_years = spark.createDataFrame(
        [("year", str(policy.as_of.year)), ("year", str(policy.as_of.year - 1))], "facet string, value string"
    ).where(years.select(F.count(F.lit(1))).scalar() == F.lit(0))
    facets = products.unionByName(names).where(F.col("value").isNotNull() & (F.col("value") != ""))
    return facets.unionByName(years).unionByName(fallback_years).distinct()


def run_statistics(ledger: DataFrame) -> DataFrame:
    """Row count and rows with a single participant holding the full share."""
    single = (F.size("participants") == 1) & (F.get(F.col("participants"), 0)["share"] == F.lit(1.0))
    return ledger.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(single, F.lit(False))).alias("single_full")
    )


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Consecutive 1-based positions in ``order`` without a single-partition
    window: range-partition and sort, number rows within each partition, and
    add the row counts of the partitions before it (a table with one row per
    partition)."""
    ranked = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranked = ranked.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    ranked = ranked.withColumn("_k", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    # Partition ids and row numbers must come from one materialisation: the
    # counts and the rows below read the same files.
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/positions-{new_run_id()}"
    ranked = ranked.drop("_mid")
    ranked.write.option("compression", "zstd").parquet(path)
    ranked = df.sparkSession.read.schema(ranked.schema).parquet(path)
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_k") + F.lit(1))
        .drop("_pid", "_k", "_off")
    )


def listing_order() -> list[Column]:
    return [F.col("doc_date").desc_nulls_last(), F.col("line_id").asc()]


def rows_near_page(rows: DataFrame, skip: int, gathered: int) -> tuple[DataFrame, int]:
    """In listing order, the rows from shortly before position ``skip + 1`` on,
    and how many of them still come before it: at most ``gathered``, unless more
    rows than that share one date and line id.

    The place is found from row counts: per day, then per time of that day, then
    per beginning of the line id, each within the group found before."""
    same, later, nothing = F.lit(True), F.lit(False), F.lit(False)
    day = F.col("doc_date").cast("date")
    ids = (F.substring("line_id", 1, letters) for letters in count(2, 2))
    for level, key in enumerate(chain([day, F.col("doc_date")], ids)):
        if skip <= gathered:
            break
        newest_first = level < 2
        order = F.col("key").desc_nulls_last() if newest_first else F.col("key").asc_nulls_first()
        groups = rows.where(same).groupBy(key.alias("key")).agg(F.count("*").alias("n"))
        # One row per group, not per ledger row, goes through this window.
        upto = groups.withColumn("upto", F.sum("n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)))
        found = upto.where(F.col("upto") > skip).orderBy("upto").first()
        if found is None:
            return rows.limit(0), 0
        value, skip = found["key"], skip - (found["upto"] - found["n"])
        if newest_first:
            beyond = nothing if value is None else key.isNull() | (key < F.lit(value))
        else:
            beyond = key.isNotNull() if value is None else key > F.lit(value)
        later, same = later | (same & F.coalesce(beyond, nothing)), same & key.eqNullSafe(F.lit(value))
        if level == 0 and value is not None:
            # Says nothing new, but a scan can skip files and row groups by it.
            next_day = F.lit(value + dt.timedelta(days=1)).cast("timestamp_ntz")
            rows = rows.where(F.col("doc_date").isNull() | (F.col("doc_date") < next_day))
        if not newest_first and len(value or "") < 2 * (level - 1):
            break
    return rows.where(later | same), skip


def page_ledger(rows: DataFrame, skip: int = 0, limit: int = 100, gathered: int = 10_000) -> DataFrame:
    """Newest documents first (null dates last, ties by line id); rows
    ``skip+1`` .. ``skip+limit`` with their position and the total count.
    ``limit`` 0 means all rows. However deep the page lies, only about
    ``gathered + limit`` rows are brought together to order it."""
    cols = ["line_id", "doc_date", "invoice_no", "customer", "product", "amount"]
    total = rows.select(F.count(F.lit(1))).scalar()
    if limit and limit > 0:
        near, before = rows_near_page(rows.select(*cols), skip, gathered)
        top = near.orderBy(*listing_order()).limit(before + limit)
        paged = top.withColumn("position", F.row_number().over(Window.orderBy(*listing_order())) + F.lit(skip - before))
    else:
        paged = global_positions(rows.select(*cols), listing_order())
    return (
        paged.where(F.col("position") > F.lit(skip))
        .select(F.col("position").cast("int").alias("position"), *cols)
        .withColumn("total", total)
    )


def latest_run(run_log: DataFrame) -> DataFrame:
    """The newest run-log entry; a missing kind or status reads 'unknown'. An
    empty log gives one row of nulls."""
    last = run_log.agg(F.max_by(F.struct("ts", "kind", "status", "message"), "ts").alias("r"))
    known = F.col("r").isNotNull()
    return last.select(
        F.col("r.ts").alias("ts"),
        F.when(known, F.coalesce(F.col("r.kind"), F.lit("unknown"))).alias("kind"),
        F.when(known, F.coalesce(F.col("r.status"), F.lit("unknown"))).alias("status"),
        F.col("r.message").alias("message"),
    )


_DASHBOARD_COLS = [
    "line_id", "shared_deal", "product", "product_family", "customer", "amount", "month", "doc_date",
    "participants", "year",
]


def dashboard_rows(
    ledger: DataFrame, rep: str | None = "Todas", product: str | None = "Todas",
    quarter: int | None = 0, year: int | None = None,
) -> DataFrame:
    """Ledger rows for the dashboard: rep as any participant (exact name),
    product family, quarter and year, ANDed; 'Todas' or None disables the rep
    and product filters, quarter 0 or None the quarter filter."""
    if quarter not in (None, 0, 1, 2, 3, 4):
        raise ValueError(f"quarter must be 0-4, got {quarter!r}")
    rows = ledger
    if rep not in (None, "Todas"):
        rows = rows.where(F.exists("participants", lambda x: x["name"] == F.lit(rep)))
    if product not in (None, "Todas"):
        rows = rows.where(F.col("product_family") == F.lit(product))
    if quarter:
        rows = rows.where(F.col("month").isin([3 * (quarter - 1) + i for i in (1, 2, 3)]))
    if year is not None:
        rows = rows.where(F.col("year") == F.lit(year))
    return rows.select(*_DASHBOARD_COLS)


def search_ledger(
    ledger: DataFrame, text: str, product: str | None = None, rep: str | None = None,
    month: int | None = None, year: int | None = None,
) -> DataFrame:
    """Case-insensitive regular-expression search (Unicode case folding, no
    accent removal) over customer, participant names, shared flag, product,
    invoice and order numbers, ANDed with exact filters; with the match count."""
    pattern = "(?iu)" + text
    hit = F.lit(False)
    for c in ("customer", "shared_deal", "product", "invoice_no", "order_ref"):
        hit = hit | F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    hit = hit | F.coalesce(F.exists("participants", lambda x: x["name"].rlike(pattern)), F.lit(False))
    rows = ledger.where(hit)
    if product:
        rows = rows.where(F.col("product_family") == F.lit(product))
    if rep:
        rows = rows.where(F.exists("participants", lambda x: x["name"] == F.lit(rep)))
    if month:
        rows = rows.where(F.col("month") == F.lit(month))
    if year:
        rows = rows.where(F.col("year") == F.lit(year))
    rows = rows.select("line_id", "doc_date", "invoice_no", "customer", "product", "order_ref")
    return rows.withColumn("total", rows.select(F.count(F.lit(1))).scalar())


def invoice_by_id(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored rows for a batch of line ids, with ``found`` false (and null
    fields) for ids the ledger does not hold."""
    wanted = ids.select("line_id").where(F.col("line_id").isNotNull()).distinct()
    hits = ledger.join(wanted, "line_id", "left_semi").select(
        "line_id", F.lit(True).alias("found"), "invoice_no", "customer", "amount", "commission", "participants"
    )
    out = wanted.join(hits, "line_id", "left")
    return out.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def list_reps(reps: DataFrame) -> DataFrame:
    """Ordinary reps (no leader field) with stored quotas and thresholds."""
    return reps.where(F.col("is_leader").isNull()).select(
        "rep_id", "name", "unit", "monthly_target", "threshold_pct", "monthly_threshold",
        "quarterly_threshold", "goal_threshold",
    )


def rep_overview(reps: DataFrame) -> DataFrame:
    """The brief list of ordinary reps, by name: unit and monthly threshold."""
    return list_reps(reps).select("name", "unit", "monthly_threshold").orderBy("name")


def rep_thresholds(reps: DataFrame) -> DataFrame:
    """Thresholds recomputed from target and percentage, and whether the
    stored ones are stale."""
    monthly = F.col("monthly_target") * F.col("threshold_pct") / F.lit(100.0)
    out = reps.withColumn("monthly", monthly).withColumns(
        {"quarterly": F.lit(3.0) * F.col("monthly"), "goal": F.col("monthly")}
    )

    def stale(stored: str, new: str) -> Column:
        s, n = F.col(stored), F.col(new)
        differs = F.abs(s - n) > F.lit(1e-9) * F.abs(n)
        return F.coalesce(differs, F.lit(False)) | (s.isNull() & n.isNotNull())

    return out.select(
        "rep_id", "name", "monthly", "quarterly", "goal",
        (stale("monthly_threshold", "monthly") | stale("quarterly_threshold", "quarterly") | stale("goal_threshold", "goal")).alias("stale"),
    )


def display_amounts(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The amount a row shows in the report sheet and in the rep statement."""
    amt = nan_to_null(F.col("amount_ex_tax"))
    rate = nan_to_null(F.col("fx_rate"))
    net = nan_to_null(F.col("net_usd"))
    usd = F.when(F.col("currency") == F.lit(policy.billing_usd_currency), amt).when(
        rate.isNull() | (rate == 0), amt
    ).otherwise(amt / rate)
    blank_status = F.col("status").isNull() | (F.col("status") == "")
    report = (
        F.when(blank_status, net)
        .when(
            F.col("doc_type") == F.lit(policy.credit_note_type),
            F.when(amt.isNull() | (amt == 0), -F.abs(net)).otherwise(-F.abs(usd)),
        )
        .otherwise(usd)
    )
    statement = (
        F.when(F.coalesce(F.col("status").contains("Nota Crédito"), F.lit(False)), -F.abs(net))
        .when(blank_status, net)
        .otherwise(usd)
    )
    return ledger.select("line_id", report.alias("report_amount"), statement.alias("statement_amount"))


def rep_statement_lines(ledger: DataFrame) -> DataFrame:
    """Every rep's ledger lines as flat statements: the first two participants
    side by side. A sole participant with the full share fills both name
    columns; the second commission is then 0 so that the row adds up."""
    rows = ledger.withColumn("rep", F.explode(participant_names())).where(F.col("rep").isNotNull())
    p0, p1 = F.get(F.col("participants"), 0), F.get(F.col("participants"), 1)
    sole_full = (F.size("participants") == 1) & (p0["share"] == F.lit(1.0))
    return rows.select(
        "rep", "line_id", "year", "month", "period", "doc_date", "status", "invoice_no", "customer",
        "deal", "order_ref", "product", "product_family", "unit", "shared_deal", "leader", "currency",
        "amount", "margin", "adjusted", "difference", "fx_rate", "eligible", "commission",
        p0["name"].alias("rep1"),
        F.when(sole_full, p0["name"]).otherwise(p1["name"]).alias("rep2"),
        p0["share"].alias("share1"), p1["share"].alias("share2"),
        p0["commission"].alias("commission1"),
        F.coalesce(p1["commission"], F.lit(0.0)).alias("commission2"),
        (p0["commission"] * F.coalesce(F.col("fx_rate"), F.lit(0.0))).alias("commission1_pen"),
        (F.coalesce(p1["commission"], F.lit(0.0)) * F.coalesce(F.col("fx_rate"), F.lit(0.0))).alias("commission2_pen"),
        "manually_edited",
    )


def rep_statement_one(ledger: DataFrame, rep: str) -> DataFrame:
    """The stored ledger lines that name ``rep`` exactly, with the first two
    participants side by side. Fails if there are none."""
    own = ledger.where(F.exists("participants", lambda x: F.coalesce(x["name"] == F.lit(rep), F.lit(False))))
    if own.isEmpty():
        raise ValueError(f"no ledger line names the rep {rep!r}")
    p0, p1 = F.get("participants", F.lit(0)), F.get("participants", F.lit(1))
    sole_full = (F.size("participants") == 1) & F.coalesce(p0["share"] == 1.0, F.lit(False))
    return own.select(
        "line_id", "invoice_no", "doc_date", "year", "month", "status", "customer", "order_ref", "product",
        "amount", "margin", "adjusted", "fx_rate", "eligible",
        p0["name"].alias("rep1"), p0["share"].alias("share1"), p0["commission"].alias("commission1"),
        F.when(sole_full, p0["name"]).otherwise(p1["name"]).alias("rep2"),
        F.when(sole_full, 0.0).otherwise(p1["share"]).alias("share2"),
        F.when(sole_full, 0.0).otherwise(p1["commission"]).alias("commission2"),
    )


def rep_name_check(ledger: DataFrame, reps: DataFrame) -> DataFrame:
    """Every participant name with its number of ledger lines and its record
    among ``reps``; a name without one gets the ids of reps whose names are equal
    but for accents, case and white space."""
    def folded(name: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(fold_accents(name)), r"\s+", " "))

    names = ledger.select(F.explode(F.array_distinct(F.transform("participants", lambda p: p["name"]))).alias("name")).where(
        F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("lines"))
    exact = reps.groupBy("name").agg(F.min(F.struct("rep_id", "unit", "is_leader")).alias("r"))
    alike = reps.select(folded(F.col("name")).alias("folded"), "rep_id").where(F.col("folded") != "").groupBy("folded").agg(
        F.array_sort(F.collect_list("rep_id")).alias("alike"))
    none = F.array().cast("array<string>")
    return (
        names.join(exact, "name", "left").withColumn("folded", folded(F.col("name"))).join(alike, "folded", "left")
        .select("name", "lines", "r.rep_id", "r.unit", "r.is_leader",
                F.when(F.col("r").isNull(), F.coalesce("alike", none)).otherwise(none).alias("similar"))
    )
