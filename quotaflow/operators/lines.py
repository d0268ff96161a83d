"""From raw ERP, billing, order and CRM rows to keyed invoice lines.

The chain is one lazy plan: key the documents, join them to their billing
lines, attach order headers and CRM lookups, link credit notes, fill missing
reps from the deal, and derive margins and margin-adjusted amounts. Every
lookup is aggregated to one row per key *before* it is joined, so no join
multiplies rows, and the "last row wins" rules of the source systems are
stated as ``max_by(value, src_ord)``.

Row order matters for those rules. A line is ordered by ``line_ord`` =
(ERP ``src_ord``, billing ``src_ord``), the order in which the ERP export
lists documents and the billing workbook lists their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import (
    clean_invoice_no,
    extract_order_ref,
    join_key,
    nan_to_null,
    safe_divide,
    sum0,
)
from quotaflow.policy import Policy


def _calendar(date_col: str = "doc_date") -> dict:
    d = F.col(date_col)
    year, month, quarter = F.year(d), F.month(d), F.quarter(d)
    return {
        "year": year,
        "month": month,
        "quarter": quarter,
        "period": F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string")),
    }


def erp_document_keys(erp: DataFrame, policy: Policy) -> DataFrame:
    """ERP documents keyed by ``invoice_no`` (series-doc_no) and
    ``ref_invoice_no`` (the document a credit note cancels), with the net value
    in USD and the calendar period. Repeated documents stay repeated."""
    net = nan_to_null(F.col("net_value"))
    net_usd = F.when(
        F.col("currency_code") == F.lit(policy.erp_local_currency_code),
        safe_divide(net, F.col("fx_rate")),
    ).otherwise(net)
    return erp.withColumns(
        {
            "invoice_no": join_key(F.col("series"), F.col("doc_no")),
            "ref_invoice_no": join_key(F.col("ref_series"), F.col("ref_doc_no")),
            "net_usd": net_usd,
            **_calendar(),
        }
    )


def billing_usd(billing: DataFrame, policy: Policy) -> DataFrame:
    """Billing lines with ``line_usd``: the amount at the billing rate when the
    line is in soles, else as billed; null when unknown."""
    amount = nan_to_null(F.col("amount_ex_tax"))
    usd = F.when(
        F.col("currency") == F.lit(policy.billing_local_currency),
        safe_divide(amount, F.col("billing_fx")),
    ).otherwise(amount)
    return billing.withColumn("line_usd", usd)


def _first_known(value: str, order: str = "src_ord"):
    """Value of the lowest-``order`` row whose value is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def billing_totals(billing: DataFrame, policy: Policy) -> DataFrame:
    """Per billed invoice: USD total at the billing rate, first known status,
    first known rate and the number of lines."""
    return (
        billing_usd(billing, policy)
        .where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            sum0(F.col("line_usd")).alias("usd_total"),
            _first_known("billing_status").alias("status"),
            _first_known("billing_fx").alias("rate"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def crm_export_keys(crm: DataFrame) -> DataFrame:
    """Each CRM export row keyed by its cleaned invoice number and the order
    reference named in its title."""
    return crm.select(
        "src_ord",
        clean_invoice_no(F.col("crm_invoice_no")).alias("invoice_no"),
        extract_order_ref(F.col("title")).alias("order_ref"),
        "unit",
        "owner1",
        "owner2",
    )


def business_unit_lookup(crm: DataFrame) -> DataFrame:
    """Unit of the last CRM row per cleaned invoice number (even if blank)."""
    return (
        crm_export_keys(crm)
        .where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.max_by("unit", "src_ord").alias("unit"))
    )


def crm_owner_lookup(crm: DataFrame) -> DataFrame:
    """Both owners of the last CRM row per order reference, taken together."""
    return (
        crm_export_keys(crm)
        .where(F.col("order_ref").isNotNull())
        .groupBy("order_ref")
        .agg(F.max_by(F.struct("owner1", "owner2"), "src_ord").alias("o"))
        .select("order_ref", F.col("o.owner1").alias("owner1"), F.col("o.owner2").alias("owner2"))
    )


def order_header_lookup(headers: DataFrame) -> DataFrame:
    """One header per order: an order listed twice takes its later row, as a
    keyed lookup would. (Joining every copy would pay a line twice.)"""
    return (
        headers.where(F.col("order_ref").isNotNull())
        .groupBy("order_ref")
        .agg(F.max_by(F.struct("rep1", "rep2", "leader"), "src_ord").alias("h"))
        .select("order_ref", "h.rep1", "h.rep2", "h.leader")
    )


def credit_note_refs(erp_keyed: DataFrame, policy: Policy) -> DataFrame:
    """Per referenced invoice number, the last credit note that cancels it."""
    return (
        erp_keyed.where(
            (F.col("doc_type") == F.lit(policy.credit_note_type)) & F.col("ref_invoice_no").isNotNull()
        )
        .groupBy(F.col("ref_invoice_no").alias("invoice_no"))
        .agg(F.max_by("invoice_no", "src_ord").alias("credit_note_no"))
    )


def status_label(credit_note_no, doc_type, billing_status, policy: Policy):
    """Status shown in reports: 'Factura - <credit note>' for a cancelled
    document, 'Nota Crédito' for a credit note, else the billing status."""
    return (
        F.when(
            credit_note_no.isNotNull() & (credit_note_no != F.lit("")),
            F.concat(F.lit("Factura - "), credit_note_no),
        )
        .when(doc_type == F.lit(policy.credit_note_type), F.lit("Nota Crédito"))
        .otherwise(billing_status)
    )


def credit_note_links(erp: DataFrame, billing: DataFrame, policy: Policy) -> DataFrame:
    """Per ERP invoice number: the last credit note cancelling it, the type of
    its last ERP row and the status shown in reports."""
    keyed = erp_document_keys(erp, policy)
    docs = (
        keyed.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.max_by("doc_type", "src_ord").alias("doc_type"))
    )
    first_status = (
        billing.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(_first_known("billing_status").alias("billing_status"))
    )
    out = docs.join(credit_note_refs(keyed, policy), "invoice_no", "left").join(
        first_status, "invoice_no", "left"
    )
    return out.select(
        "invoice_no",
        "doc_type",
        "credit_note_no",
        status_label(F.col("credit_note_no"), F.col("doc_type"), F.col("billing_status"), policy).alias(
            "status"
        ),
    )


def attach(rows: DataFrame, lookup: DataFrame, key: str, order: str = "src_ord") -> DataFrame:
    """Left join with a lookup whose first column holds each ``key`` once. Rows
    without a key match nothing; ``order`` spreads them over all tasks. The lookup
    is hashed and the rows stream past it, so a key with very many rows takes no
    more memory than any other."""
    return rows.withColumn("_key", _spread_key(key, order)).join(
        lookup.withColumnRenamed(lookup.columns[0], "_key").hint("shuffle_hash"), "_key", "left"
    ).drop("_key")


def _spread_key(key: str, order: str):
    return F.coalesce(F.col(key), F.concat(F.lit("\0"), F.coalesce(F.col(order).cast("string"), F.lit(""))))


def billing_columns(billing: DataFrame) -> DataFrame:
    return billing.select(
        F.col("src_ord").alias("bill_ord"), "invoice_no", "order_ref", "currency", "amount_ex_tax", "billing_fx",
        "billing_status", "product", "raw_margin",
    )


def document_lines(erp: DataFrame, billing: DataFrame, policy: Policy) -> DataFrame:
    """Every ERP document paired with every billing line of its invoice number,
    or alone when it has none; each line with its signed USD amount."""
    docs = attach(erp_document_keys(erp, policy), billed_invoices(billing), "invoice_no")
    return pair_lines(docs, billing_columns(billing), policy)


def billed_invoices(billing: DataFrame) -> DataFrame:
    """Every invoice number that has billing lines, with ``billed`` true."""
    return billing.where(F.col("invoice_no").isNotNull()).select("invoice_no").distinct().withColumn("billed", F.lit(True))


# Documents without billing lines share this many empty ones.
_EMPTY_LINES = 1000


def pair_lines(docs: DataFrame, bill: DataFrame, policy: Policy) -> DataFrame:
    """``document_lines`` of documents and billing columns, either with further
    columns that it passes on. ``billed`` tells which documents have billing lines."""
    return _line_columns(_joined_lines(docs, bill), policy)


def _joined_lines(docs: DataFrame, bill: DataFrame) -> DataFrame:
    """Every document beside each of its billing lines, or alone without any.

    Documents that aren't ``billed`` are paired with one of a fixed number of empty lines. So one inner
    join makes all lines, and adaptive execution may split a hot invoice on either
    side: an outer join cannot split its outer side's partner."""
    def empty_key(number: Column) -> Column:
        return F.concat(F.lit("\0"), number.cast("string"))

    spare = empty_key(F.coalesce(F.pmod("src_ord", F.lit(_EMPTY_LINES)), F.lit(0)))
    empty = bill.sparkSession.range(0, _EMPTY_LINES, 1, 1).select(empty_key(F.col("id")).alias("_key"))
    bill = bill.where(F.col("invoice_no").isNotNull()).withColumnRenamed("invoice_no", "_key")
    keyed = docs.withColumn("_key", F.when(F.col("billed"), F.col("invoice_no")).otherwise(spare)).drop("billed")
    return keyed.join(bill.unionByName(empty, allowMissingColumns=True), "_key").drop("_key")


def _line_columns(lines: DataFrame, policy: Policy) -> DataFrame:
    """Signed USD ``amount``, ``line_id`` and ``line_ord`` of joined lines."""
    billed = nan_to_null(F.col("amount_ex_tax"))
    amount = F.when(F.col("currency") == F.lit(policy.billing_usd_currency), billed).otherwise(
        safe_divide(billed, F.col("fx_rate"))
    )
    is_cn = F.col("doc_type") == F.lit(policy.credit_note_type)
    signed = (
        F.when(is_cn & F.col("_amount").isNotNull() & (F.col("_amount") != 0), -F.abs("_amount"))
        .when(is_cn, -F.abs("net_usd"))
        .otherwise(F.col("_amount"))
    )
    return (
        lines.withColumn("_amount", amount)
        .withColumn("amount", signed)
        .drop("_amount")
        .withColumns(
            {
                "erp_ord": F.col("src_ord"),
                "line_id": F.concat(
                    F.col("src_ord").cast("string"), F.lit(":"), F.coalesce(F.col("bill_ord").cast("string"), F.lit(""))
                ),
                "line_ord": F.struct(F.col("src_ord").alias("erp_ord"), F.col("bill_ord")),
            }
        )
        .drop("src_ord")
    )


def invoice_lines(erp: DataFrame, billing: DataFrame, policy: Policy) -> DataFrame:
    """The base of the ledger in its published shape."""
    return document_lines(erp, billing, policy).select(
        "line_id", "invoice_no", "doc_type", "order_ref", "product", "amount", "net_usd",
        "year", "month", "period",
    )


def document_totals(lines: DataFrame) -> DataFrame:
    """Signed USD total and line count per invoice number."""
    return (
        lines.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(sum0(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("lines"))
    )


def margin_donors(erp_keyed: DataFrame, billing: DataFrame) -> DataFrame:
    """Raw margin of the last line of every ERP invoice number. The last line
    of an invoice pairs its last ERP row with its last billing line, so the
    donor is the raw margin of the invoice's highest-``src_ord`` billing line
    (null when it has none); invoices absent from the ERP have no lines and
    so no donor. Computed from the two sources, not from the joined lines."""
    last_raw = (
        billing.where(F.col("invoice_no").isNotNull())
        .groupBy(F.col("invoice_no").alias("_ref"))
        .agg(F.max_by(nan_to_null(F.col("raw_margin")), "src_ord").alias("_donor_raw"))
    )
    invoices = erp_keyed.where(F.col("invoice_no").isNotNull()).select(F.col("invoice_no").alias("_ref")).distinct()
    return invoices.join(last_raw, "_ref", "left").withColumn("_has_donor", F.lit(True))


def attach_margin_donors(erp_keyed: DataFrame, billing: DataFrame, policy: Policy) -> DataFrame:
    """Documents with the raw margin of the invoice that they cancel. Only credit
    notes are joined for it; all other documents pass by."""
    cancels = F.coalesce(F.col("doc_type") == F.lit(policy.credit_note_type), F.lit(False)) & F.col("ref_invoice_no").isNotNull()
    notes = attach(erp_keyed.where(cancels), margin_donors(erp_keyed, billing), "ref_invoice_no")
    return notes.unionByName(erp_keyed.where(~cancels), allowMissingColumns=True)


def inherit_credit_margin(lines: DataFrame, policy: Policy, donors: DataFrame | None = None) -> DataFrame:
    """``raw`` margin per line (NaN as null). A credit note with no margin of
    its own (null or 0) takes the raw margin of the last line of the invoice
    it cancels, when that invoice has lines; one hop only."""
    lines = lines.withColumn("raw", nan_to_null(F.col("raw_margin")))
    if donors is None:
        donors = (
            lines.where(F.col("invoice_no").isNotNull())
            .groupBy(F.col("invoice_no").alias("_ref"))
            .agg(F.max_by("raw", "line_ord").alias("_donor_raw"), F.lit(True).alias("_has_donor"))
        )
    return _take_donor_margin(attach(lines, donors, "ref_invoice_no", "line_id"), policy)


def _take_donor_margin(lines: DataFrame, policy: Policy) -> DataFrame:
    is_cn = F.col("doc_type") == F.lit(policy.credit_note_type)
    needs = is_cn & (F.col("raw").isNull() | (F.col("raw") == 0))
    return lines.withColumn(
        "raw", F.when(needs & F.col("_has_donor").isNotNull(), F.col("_donor_raw")).otherwise(F.col("raw"))
    ).drop("_donor_raw", "_has_donor")


def margin_adjust(lines: DataFrame, policy: Policy) -> DataFrame:
    """Effective ``margin`` (services at the target, others capped at the
    target, missing as 0, negatives kept), ``adjusted`` amount scaled by
    margin / target when under target, and ``difference``."""
    target = F.lit(policy.margin_target)
    service = F.coalesce(F.col("product").contains(policy.service_token), F.lit(False))
    margin = F.when(service, target).otherwise(F.least(F.coalesce(F.col("raw"), F.lit(0.0)), target))
    adjusted = F.when(F.col("margin") >= target, F.col("amount")).otherwise(
        F.col("amount") * F.col("margin") / target
    )
    return (
        lines.withColumn("margin", margin)
        .withColumn("adjusted", adjusted)
        .withColumn("difference", F.col("adjusted") - F.col("amount"))
    )


def margin_adjusted_lines(erp: DataFrame, billing: DataFrame, policy: Policy) -> DataFrame:
    docs = attach_margin_donors(erp_document_keys(erp, policy), billing, policy)
    docs = attach(docs, billed_invoices(billing), "invoice_no")
    lines = pair_lines(docs, billing_columns(billing), policy).withColumn("raw", nan_to_null(F.col("raw_margin")))
    lines = margin_adjust(_take_donor_margin(lines, policy), policy)
    return lines.select(
        "line_id", F.col("raw").alias("raw_margin"), "margin", "amount", "adjusted", "difference"
    )


_BACKFILLED = ("rep1", "rep2", "unit", "leader")


def _usable(c):
    return F.col(c).isNotNull() & (F.col(c) != "")


def deal_donors(erp_keyed: DataFrame, billing: DataFrame, headers: DataFrame, units: DataFrame) -> DataFrame:
    """Per deal, the first non-null, non-empty rep 1, rep 2, leader and unit
    in line order, computed without the document-by-line fan-out.

    Reps and leader come from the order header of each billing line: the
    first usable value per invoice (lowest billing ``src_ord``) is found on the
    billing side, then the first per deal over its ERP rows. The unit depends
    only on the invoice, so it is taken over the deal's ERP rows directly."""
    per_line = billing.where(F.col("invoice_no").isNotNull()).select(
        "invoice_no", F.col("src_ord").alias("bill_ord"), "order_ref"
    ).join(order_header_lookup(headers).hint("shuffle_hash"), "order_ref", "inner")
    per_invoice = per_line.groupBy("invoice_no").agg(
        *[
            F.min_by(F.struct(F.col("bill_ord"), F.col(c).alias("v")), F.when(_usable(c), F.col("bill_ord"))).alias(f"_i_{c}")
            for c in ("rep1", "rep2", "leader")
        ]
    )
    docs = (
        erp_keyed.where(F.col("deal").isNotNull())
        .select("deal", F.col("src_ord").alias("erp_ord"), "invoice_no")
        .join(per_invoice, "invoice_no", "left")
        .join(units, "invoice_no", "left")
    )
    aggs = [
        F.min_by(
            F.col(f"_i_{c}.v"),
            F.when(F.col(f"_i_{c}.v").isNotNull(), F.struct("erp_ord", F.col(f"_i_{c}.bill_ord"))),
        ).alias(f"_d_{c}")
        for c in ("rep1", "rep2", "leader")
    ]
    aggs.append(F.min_by(F.col("unit"), F.when(_usable("unit"), F.col("erp_ord"))).alias("_d_unit"))
    return docs.groupBy(F.col("deal").alias("_deal")).agg(*aggs)


def backfill_by_deal(lines: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Fill a null rep 1, rep 2, unit or leader from the first non-null,
    non-empty value of that column among the lines of the same deal (in line
    order; the donor may come later). '' is neither a donor nor filled, and a
    null deal matches nothing.

    Donors are aggregated per deal and joined back, which keeps a hot deal on
    the partial-aggregation path instead of one window partition."""
    if donors is None:
        aggs = [
            F.min_by(F.col(c), F.when(_usable(c), F.col("line_ord"))).alias(f"_d_{c}") for c in _BACKFILLED
        ]
        donors = lines.where(F.col("deal").isNotNull()).groupBy(F.col("deal").alias("_deal")).agg(*aggs)
    return _fill_from_donors(lines.join(donors, F.col("deal") == F.col("_deal"), "left").drop("_deal"))


def _fill_from_donors(lines: DataFrame) -> DataFrame:
    filled = {c: F.coalesce(F.col(c), F.col(f"_d_{c}")) for c in _BACKFILLED}
    was_null = F.array(*[F.col(c).isNull() & F.col(f"_d_{c}").isNotNull() for c in _BACKFILLED])
    return (
        lines.withColumn("backfilled", F.exists(was_null, lambda x: x))
        .withColumns(filled)
        .drop(*[f"_d_{c}" for c in _BACKFILLED])
    )


def invoice_facts(
    erp_keyed: DataFrame, billing: DataFrame, crm: DataFrame, policy: Policy, edited: DataFrame | None = None
) -> DataFrame:
    """Per invoice number its CRM ``unit``, the last ``credit_note_no`` that cancels
    it, whether it is ``billed``, and whether it is among the invoices ``edited`` by
    hand, if given: all sources meet in one shuffle."""
    notes = erp_keyed.where(F.col("doc_type") == F.lit(policy.credit_note_type)).select(
        F.col("ref_invoice_no").alias("invoice_no"), F.col("invoice_no").alias("note"), F.col("src_ord").alias("note_ord"))
    units = crm_export_keys(crm).select("invoice_no", "unit", F.col("src_ord").alias("unit_ord"))
    stacked = notes.unionByName(units, allowMissingColumns=True).unionByName(billed_invoices(billing), allowMissingColumns=True)
    edits = [] if edited is None else [F.max("edited_before").alias("edited_before")]
    if edited is not None:
        stacked = stacked.unionByName(edited.select("invoice_no", F.lit(True).alias("edited_before")), allowMissingColumns=True)
    return stacked.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.max_by("unit", "unit_ord").alias("unit"), F.max_by("note", "note_ord").alias("credit_note_no"), F.max("billed").alias("billed"),
        *edits)


# What lines have before anything is derived from these columns of their own.
SOURCE_COLUMNS = [
    "src_ord", "bill_ord", "invoice_no", "ref_invoice_no", "doc_type", "doc_date", "net_usd", "fx_rate", "customer", "deal",
    "credit_note_no", "order_ref", "currency", "amount_ex_tax", "billing_status", "product", "raw", "unit", "rep1", "rep2",
    "leader", "crm_owner1", "crm_owner2", "backfilled",
]


def enriched_lines(
    erp: DataFrame, billing: DataFrame, headers: DataFrame, crm: DataFrame, policy: Policy
) -> DataFrame:
    """Document lines with headers, CRM unit and owners, credit-note links and
    status, deal backfill, shared-deal flag and margin adjustment: the rows of
    the report sheet, in working form."""
    return derived_columns(source_lines(erp, billing, headers, crm, policy), policy)


def source_lines(
    erp: DataFrame, billing: DataFrame, headers: DataFrame, crm: DataFrame, policy: Policy, edited: DataFrame | None = None
) -> DataFrame:
    """Document lines with all that comes from other rows: order headers, CRM unit
    and owners, credit notes, the margin of a cancelled invoice and deal backfill.

    Whatever depends on the document or on the billing line alone is attached to
    those narrow rows first, so the wide lines are never shuffled for a lookup.
    Documents are joined by invoice number first and by deal last: their next
    shuffle then feeds the join with billing lines directly, which is what
    adaptive execution needs to split a hot invoice.

    With invoice numbers ``edited`` by hand, ``edited_before`` marks their lines."""
    keyed = erp_document_keys(erp, policy)
    units = business_unit_lookup(crm)
    docs = attach_margin_donors(keyed, billing, policy)
    docs = attach(docs, invoice_facts(keyed, billing, crm, policy, edited), "invoice_no")
    docs = attach(docs, deal_donors(keyed, billing, headers, units), "deal")
    owners = crm_owner_lookup(crm).select(
        "order_ref", F.col("owner1").alias("crm_owner1"), F.col("owner2").alias("crm_owner2")
    )
    orders = order_header_lookup(headers).join(owners, "order_ref", "full")
    bill = attach(billing_columns(billing), orders, "order_ref", "bill_ord")
    lines = _joined_lines(docs, bill).withColumn("raw", nan_to_null(F.col("raw_margin")))
    marks = [] if edited is None else [F.coalesce("edited_before", F.lit(False)).alias("edited_before")]
    return _fill_from_donors(_take_donor_margin(lines, policy)).select(*SOURCE_COLUMNS, *marks)


def derived_columns(lines: DataFrame, policy: Policy) -> DataFrame:
    """``source_lines`` with all that follows from each line alone. Lines are
    narrowest before this, so that is when to shuffle them."""
    lines = _line_columns(lines, policy).withColumns(
        {
            **_calendar(),
            "status": status_label(F.col("credit_note_no"), F.col("doc_type"), F.col("billing_status"), policy),
            "shared_deal": F.when(F.col("rep1") == F.col("rep2"), F.lit("No")).otherwise(F.lit("Si")),
        }
    )
    return margin_adjust(lines, policy)


REPORT_COLUMNS = [
    "line_id", "invoice_no", "ref_invoice_no", "doc_type", "doc_date", "year", "month", "quarter",
    "period", "status", "credit_note_no", "customer", "deal", "order_ref", "product", "unit",
    "rep1", "rep2", "leader", "crm_owner1", "crm_owner2", "shared_deal", "currency",
    "amount_ex_tax", "fx_rate", "net_usd", "amount", "raw_margin", "margin", "adjusted",
    "difference", "margin_target", "backfilled",
]


def report_lines(enriched: DataFrame, policy: Policy, *more: str) -> DataFrame:
    """The report sheet: every document-by-billing-line row, with or without a rep;
    ``more`` names further columns to keep."""
    return enriched.withColumns(
        {
            "margin_target": F.lit(policy.margin_target),
            "raw_margin": F.col("raw"),
            "product": F.coalesce(F.col("product"), F.lit("-")),
        }
    ).select(*REPORT_COLUMNS, "line_ord", *more)
