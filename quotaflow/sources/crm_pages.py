"""Landed CRM API pages: item lists and the user directory.

The CRM is paged through once and each response body is landed as one row;
these readers parse the bodies with declared JSON schemas and explode them in
parallel, so nothing is fetched serially or gathered on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.functions import decode_stage, decode_units
from quotaflow.operators.reports import global_positions


def crm_item_observations(pages: DataFrame) -> DataFrame:
    """One row per element of ``result.items`` of every page, with its page
    number, 0-based position in the page and the page's fetch time."""
    parsed = pages.select(
        "page_no", "fetched_at",
        F.from_json("body", schemas.CRM_ITEM_PAGE_BODY).alias("b"),
    )
    return parsed.select(
        "page_no", "fetched_at",
        F.posexplode(F.col("b.result.items")).alias("item_pos", "item"),
    ).select(
        "page_no", F.col("item_pos").cast("int").alias("item_pos"), "fetched_at", "item.*",
    )


def crm_user_directory(user_pages: DataFrame) -> DataFrame:
    """User id to 'NAME LAST_NAME'; a user listed again takes the listing on
    the highest page, then the later position in that page."""
    parsed = user_pages.select("page_no", F.from_json("body", schemas.CRM_USER_PAGE_BODY).alias("b"))
    listings = parsed.select("page_no", F.posexplode("b.result").alias("pos", "u")).select(
        F.col("u.ID").try_cast("bigint").alias("user_id"),
        F.concat(F.col("u.NAME"), F.lit(" "), F.col("u.LAST_NAME")).alias("name"),
        F.struct("page_no", "pos").alias("ord"),
    )
    return (
        listings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by("name", "ord").alias("name"))
    )


def flatten_crm_items(item_pages: DataFrame, users: DataFrame, since: dt.date) -> DataFrame:
    """Export-shaped CRM rows: one per listed item begun on or after ``since``."""
    return decoded_items(crm_item_observations(item_pages), users, since).drop("fetched_at")


def decoded_items(observations: DataFrame, users: DataFrame, since: dt.date) -> DataFrame:
    """Items begun on or after ``since`` in the shape of the CRM export, with stage
    and unit codes decoded and owner ids resolved to names.

    The user directory is a roster (it does not grow with sales volume); the
    two lookups are plain left joins that adaptive execution turns into
    broadcasts when the directory is small."""
    items = observations.where(
        F.col("begindate").isNotNull()
        & (F.substring_index("begindate", "T", 1) >= F.lit(since.isoformat()))
    )

    def owner(alias: str) -> DataFrame:
        return users.select(
            F.col("user_id").cast("string").alias(f"{alias}_id"), F.col("name").alias(alias)
        )

    # Id '0' means "no owner" in the CRM, whatever the directory holds.
    main_id = F.when(F.col("ufOwnerMain") != "0", F.col("ufOwnerMain"))
    alt_id = F.when(F.col("ufOwnerAlt") != "0", F.col("ufOwnerAlt"))
    items = items.withColumn("_main", main_id).withColumn("_alt", alt_id)
    out = items.join(owner("owner1"), F.col("_main") == F.col("owner1_id"), "left").join(
        owner("owner2"), F.col("_alt") == F.col("owner2_id"), "left"
    )
    return out.select(
        "page_no",
        "item_pos",
        F.col("id").alias("crm_id"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("accountNumber", F.lit("")).alias("crm_invoice_no"),
        F.col("begindate").alias("invoice_date"),
        decode_stage(F.col("stageId")).alias("stage"),
        F.coalesce("owner1", F.lit("")).alias("owner1"),
        F.coalesce("owner2", F.lit("")).alias("owner2"),
        decode_units(F.col("ufUnitList")).alias("unit"),
        "fetched_at",
    )


def crm_items_as_export(items: DataFrame) -> DataFrame:
    """Decoded items in the CRM export layout. ``src_ord`` numbers them by fetch
    time, then page and position, so that the last row of an invoice is the one
    fetched last, whichever page it came on."""
    numbered = global_positions(items, [F.col(c).asc() for c in ("fetched_at", "page_no", "item_pos")], "src_ord")
    return numbered.select(
        F.col("src_ord").cast("bigint").alias("src_ord"),
        "crm_id", "crm_invoice_no", "title", "unit", "owner1", "owner2", "invoice_date", "stage",
    )
