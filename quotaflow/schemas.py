"""Declared schemas of every input and stored table (no schema inference)."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def from_ddl(columns: str) -> T.StructType:
    """A schema from 'name type, ...'."""
    return T.StructType.fromDDL(columns)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARTICIPANT = _struct(("name", S), ("share", D), ("commission", D))
PARTICIPANTS = T.ArrayType(PARTICIPANT, True)

ERP_DOCUMENTS = _struct(
    ("src_ord", L), ("series", S), ("doc_no", S), ("doc_type", S), ("doc_date", TS),
    ("currency_code", S), ("net_value", D), ("fx_rate", D), ("ref_series", S),
    ("ref_doc_no", S), ("customer", S), ("deal", S),
)

BILLING_LINES = _struct(
    ("src_ord", L), ("invoice_no", S), ("order_ref", S), ("currency", S),
    ("amount_ex_tax", D), ("billing_fx", D), ("billing_status", S), ("product", S),
    ("raw_margin", D),
)

ORDER_HEADERS = _struct(
    ("src_ord", L), ("order_ref", S), ("rep1", S), ("rep2", S), ("leader", S),
    ("currency", S), ("amount_ex_tax", D),
)

CRM_INVOICES = _struct(
    ("src_ord", L), ("crm_id", L), ("crm_invoice_no", S), ("title", S), ("unit", S),
    ("owner1", S), ("owner2", S), ("invoice_date", S), ("stage", S),
)

CRM_EXPORT_FILES = _struct(("file_no", L), ("landed_at", TS), ("body", S))

CRM_PAGES = _struct(("page_no", L), ("fetched_at", TS), ("body", S))

REPS = _struct(
    ("rep_id", S), ("name", S), ("unit", S), ("monthly_target", D), ("threshold_pct", D),
    ("monthly_threshold", D), ("quarterly_threshold", D), ("goal_threshold", D),
    ("is_leader", B),
)

REP_IMPORT = _struct(
    ("row_no", I), ("name", S), ("department", S), ("monthly_target", S), ("threshold", S),
)

REP_CHANGES = _struct(
    ("change_id", L), ("op", S), ("rep_id", S), ("name", S), ("unit", S),
    ("monthly_target", D), ("threshold_pct", D), ("requested_at", TS),
)

LEDGER = _struct(
    ("line_id", S), ("src_ord", L), ("invoice_no", S), ("doc_type", S), ("status", S),
    ("period", S), ("year", I), ("month", I), ("doc_date", TS), ("unit", S),
    ("customer", S), ("deal", S), ("order_ref", S), ("product", S),
    ("product_family", S), ("shared_deal", S), ("leader", S), ("currency", S),
    ("amount", D), ("margin", D), ("adjusted", D), ("difference", D), ("fx_rate", D),
    ("margin_target", D), ("commission", D), ("amount_ex_tax", D), ("net_usd", D),
    ("eligible", B), ("participants", PARTICIPANTS), ("manually_edited", B),
)

LEDGER_EDITS = _struct(
    ("edit_id", L), ("line_id", S), ("amount", D), ("participants", PARTICIPANTS),
    ("edited_at", TS),
)

RUN_LOG = _struct(("ts", TS), ("kind", S), ("status", S), ("message", S))

TABLES: dict[str, T.StructType] = {
    "erp_documents": ERP_DOCUMENTS,
    "billing_lines": BILLING_LINES,
    "order_headers": ORDER_HEADERS,
    "crm_invoices": CRM_INVOICES,
    "crm_item_pages": CRM_PAGES,
    "crm_user_pages": CRM_PAGES,
    "crm_export_files": CRM_EXPORT_FILES,
    "reps": REPS,
    "rep_import": REP_IMPORT,
    "rep_changes": REP_CHANGES,
    "ledger": LEDGER,
    "ledger_edits": LEDGER_EDITS,
    "run_log": RUN_LOG,
}

# JSON shape of one landed CRM item-list page.
CRM_ITEM = _struct(
    ("id", L), ("title", S), ("accountNumber", S), ("stageId", S), ("begindate", S),
    ("ufOwnerMain", S), ("ufOwnerAlt", S), ("ufUnitList", T.ArrayType(S, True)),
)
CRM_ITEM_PAGE_BODY = _struct(
    ("result", _struct(("items", T.ArrayType(CRM_ITEM, True)))), ("total", L), ("next", L),
)

# JSON shape of one landed CRM user-directory page.
CRM_USER = _struct(("ID", S), ("NAME", S), ("LAST_NAME", S))
CRM_USER_PAGE_BODY = _struct(("result", T.ArrayType(CRM_USER, True)), ("next", L))
