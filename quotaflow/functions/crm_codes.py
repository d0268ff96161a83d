"""Decoding of CRM stage and business-unit codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM pipeline stage codes and their labels.
STAGE_LABELS = {
    "SP9:NEW": "New Order",
    "SP9:1": "Order Processed",
    "SP9:2": "Invoice Sent to Customer",
    "SP9:3": "Collected",
    "SP9:4": "Commision Paid to Salesman",
    "SP9:D": "TBD",
}

# CRM business-unit codes and their labels.
UNIT_LABELS = {"5101": "UN AU", "5102": "UN AI", "5103": "UN VA"}


def _literal_map(d: dict[str, str]) -> Column:
    args = []
    for k, v in d.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def decode_stage(code: Column) -> Column:
    """Stage label; unknown codes are kept as given; absent gives ''."""
    return F.coalesce(F.try_element_at(_literal_map(STAGE_LABELS), code), code, F.lit(""))


def decode_units(codes: Column) -> Column:
    """Unit labels in list order joined by ', '; unknown codes dropped;
    an empty or absent list gives ''."""
    labels = F.transform(codes, lambda c: F.try_element_at(_literal_map(UNIT_LABELS), c))
    return F.coalesce(F.array_join(F.array_compact(labels), ", "), F.lit(""))
