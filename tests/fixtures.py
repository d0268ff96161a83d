"""Small hand-built input tables (invented rows) for rule tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotaflow import schemas
from quotaflow.policy import Policy

GOLDEN_POLICY = Policy(
    gated_product="Brand-X", premium_partner="Pia", service_owner="Sol", as_of=dt.date(2025, 3, 31)
)


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TABLES[table])


def d(y, m, day):
    return dt.datetime(y, m, day)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Eight ERP documents, six billing lines, four orders, four CRM rows and
    four reps exercising margin cap, currency, merge, backfill, premium split,
    services, credit-note inheritance and a missing referenced invoice."""
    erp = [
        (1, "F001", "1", "01", d(2025, 1, 10), "02", 1200.0, 4.0, None, None, "Cust A", "D1"),
        (2, "F001", "2", "01", d(2025, 2, 10), "01", 2000.0, 4.0, None, None, "Cust B", "D2"),
        (3, "F001", "3", "01", d(2025, 1, 20), "02", 1600.0, 4.0, None, None, "Cust C", "D3"),
        (4, "F001", "4", "01", d(2025, 2, 20), "02", 100.0, 4.0, None, None, "Cust C", "D3"),
        (5, "F001", "5", "01", d(2025, 3, 5), "02", 1000.0, 4.0, None, None, "Cust D", "D5"),
        (6, "F001", "6", "01", d(2025, 3, 6), "02", 300.0, 4.0, None, None, "Cust E", "D6"),
        (7, "FC01", "1", "07", d(2025, 3, 15), "02", 1000.0, 4.0, "F001", "5", "Cust D", "D5"),
        (8, "FC01", "2", "07", d(2025, 3, 16), "02", 50.0, 4.0, "F001", "99", "Cust F", "D8"),
    ]
    billing = [
        (1, "F001-1", "OPCI-1", "USD", 1200.0, 4.0, "Paid", "Brand-X Flow", 0.30),
        (2, "F001-2", "OPCI-1", "PEN", 2000.0, 4.0, "Paid", "Brand-X Flow", 0.11),
        (3, "F001-3", "OPCI-2", "USD", 1600.0, 4.0, "Paid", "Brand-X Level", 0.22),
        (4, "F001-4", None, "USD", 100.0, 4.0, "Paid", "Brand-X Level", 0.11),
        (5, "F001-5", "OPCI-3", "USD", 1000.0, 4.0, "Paid", "Proy-Plant", 0.11),
        (6, "F001-6", "OPCI-4", "USD", 250.0, 3.9, "Paid", "Serv-Repair", 0.05),
    ]
    headers = [
        (1, "OPCI-1", "Ana", "Beto", None, "USD", 0.0),
        (2, "OPCI-2", "Beto", "Beto", None, "USD", 0.0),
        (3, "OPCI-3", "Caro", "Pia", None, "USD", 0.0),
        (4, "OPCI-4", "Sol", None, None, "USD", 0.0),
    ]
    crm = [
        (1, 11, "F001-1 copy", "Pump OPCI-1", "UN AU", "Ana", "Beto", "10/01/2025", "Collected"),
        (2, 12, "F001-2", "Pump OPCI-1", "UN AU", "Aná", "Beto", "10/02/2025", "Collected"),
        (3, 13, "F001-3", "Tank OPCI-2", "UN AI", "Beto", "Caro", "20/01/2025", "Collected"),
        (4, 14, "F001-6", "No reference", "UN VA", "Sol", "", "06/03/2025", "Collected"),
    ]
    reps = [
        ("r1", "Ana", "UNAU", 2000.0, 50.0, 1000.0, 3000.0, 1000.0, None),
        ("r2", "Beto", "UNAU", 1000.0, 50.0, 500.0, 1500.0, 500.0, None),
        ("r3", "Caro", "UNAI", 9000.0, 50.0, 4500.0, 13500.0, 4500.0, None),
        ("r4", "Dani", "UNAU", 1000.0, 50.0, 500.0, 1500.0, 500.0, None),
    ]
    return {
        "erp_documents": frame(spark, "erp_documents", erp),
        "billing_lines": frame(spark, "billing_lines", billing),
        "order_headers": frame(spark, "order_headers", headers),
        "crm_invoices": frame(spark, "crm_invoices", crm),
        "reps": frame(spark, "reps", reps),
    }
