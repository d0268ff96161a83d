"""CRM export files as people save them: columns in any order, found by header
name, and now and then a file or record that is damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.sources.delimited import fields, records, without_mark

# Header of each column in the export.
HEADERS = {
    "crm_invoice_no": "Factura #",
    "title": "Nombre",
    "unit": "Unidad de Negocio",
    "owner1": "Responsable Deal - Principal",
    "owner2": "Responsable Deal - Secundario",
    "invoice_date": "Fecha de la factura",
    "stage": "Etapa",
}


def checked_exports(files: DataFrame) -> DataFrame:
    """Every record of ``files(file_no, body)`` with its columns, or with the
    ``reason`` why it is rejected: 'too_many_fields' for a record; 'open_quote' or
    'missing_column' for a whole file, which then has one row without record_no.
    A file that holds its header only has no row."""
    opened = files.select("file_no", records(without_mark(F.coalesce("body", F.lit("")))).alias("records"))
    headed = opened.withColumn("names", fields(F.coalesce(F.get("records", F.lit(0)), F.lit(""))))
    missing = ~F.forall(F.array(*[F.lit(h) for h in HEADERS.values()]), lambda h: F.array_contains("names", h))
    headed = headed.withColumn("reason", F.when(F.col("records").isNull(), "open_quote").when(missing, "missing_column"))
    rows = F.when(F.col("reason").isNull(), F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0)))).otherwise(F.array(F.lit("")))
    each = headed.select("file_no", "names", "reason", F.posexplode(rows).alias("at", "record")).withColumn("values", fields(F.col("record")))
    reason = F.coalesce("reason", F.when(F.size("values") > F.size("names"), "too_many_fields"))
    value = {c: F.nullif(F.get("values", F.array_position("names", F.lit(h)).cast("int") - 1), F.lit("")) for c, h in HEADERS.items()}
    return each.select(
        "file_no", F.when(F.col("reason").isNull(), F.col("at").cast("long") + 1).alias("record_no"), reason.alias("reason"),
        *[F.when(reason.isNull(), v).alias(c) for c, v in value.items()],
        F.when(F.col("reason").isNull(), F.col("record")).alias("record"))


def export_rows(accepted: DataFrame) -> DataFrame:
    """Accepted records in the layout of the CRM table, in order of file and record."""
    order = F.shiftleft(F.col("file_no"), 32) + F.col("record_no")
    return accepted.select(order.alias("src_ord"), F.lit(None).cast("long").alias("crm_id"), *HEADERS)
