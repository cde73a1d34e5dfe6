"""Flatten exported page-store rows (stored bookings and blocked periods).

A page holds a JSON object from display name to a typed cell. Two forms
occur: pages as read carry ``type`` and ``plain_text``; pages as written
carry only ``text.content`` and omit null cells. Both are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from stayflow.functions.dates import iso_date_prefix
from stayflow.schemas import PAGE_CELL

CELLS = MapType(StringType(), PAGE_CELL)

# Display names of stored booking properties, their column names and value kinds.
BOOKING_PROPERTIES = [
    ("Name", "name", "text"),
    ("Confirmation Code", "confirmation_code", "text"),
    ("Mail Date", "mail_date", "text"),
    ("Arrival Date", "arrival_date", "text"),
    ("Departure Date", "departure_date", "text"),
    ("Arrival DayOfWeek", "arrival_day_of_week", "text"),
    ("Departure DayOfWeek", "departure_day_of_week", "text"),
    ("Number of Adults", "number_of_adults", "number"),
    ("Number of Children", "number_of_children", "number"),
    ("Number of Nights", "number_of_nights", "number"),
    ("Country", "country", "text"),
    ("City", "city", "text"),
    ("Price by night", "price_by_night", "number"),
    ("Total Nights Cost", "total_nights_cost", "number"),
    ("Cleaning Fee", "cleaning_fee", "number"),
    ("Guest Service Fee", "guest_service_fee", "number"),
    ("Host Service Fee", "host_service_fee", "number"),
    ("Host Service Tax", "host_service_tax", "text"),
    ("Tourist Tax", "tourist_tax", "number"),
    ("Guest Payout", "guest_payout", "number"),
    ("Host Payout", "host_payout", "number"),
    ("Rating", "rating", "number"),
    ("Insert Date", "insert_date", "text"),
]


def _fragments_text(fragments: Column) -> Column:
    return F.array_join(
        F.transform(fragments, lambda f: F.coalesce(f["plain_text"], f["text"]["content"])), ""
    )


def cell_kind(cell: Column) -> Column:
    """The cell's ``type``, or else the one kind key it holds."""
    return F.coalesce(
        cell["type"],
        F.when(cell["title"].isNotNull(), F.lit("title"))
        .when(cell["rich_text"].isNotNull(), F.lit("rich_text"))
        .when(cell["number"].isNotNull(), F.lit("number"))
        .when(cell["date"].isNotNull(), F.lit("date"))
        .when(cell["select"].isNotNull(), F.lit("select")),
    )


def cell_text(cell: Column) -> Column:
    kind = cell_kind(cell)
    return (
        F.when(kind == "title", _fragments_text(cell["title"]))
        .when(kind == "rich_text", _fragments_text(cell["rich_text"]))
        .when(kind == "number", cell["number"].cast("string"))
        .when(kind == "date", cell["date"]["start"])
        .when(kind == "select", cell["select"]["name"])
    )


def cell_number(cell: Column) -> Column:
    kind = cell_kind(cell)
    return F.when(kind == "number", cell["number"]).otherwise(cell_text(cell).try_cast("double"))


def parse_cells(properties: Column) -> Column:
    return F.from_json(properties, CELLS)


def _normalised_cells(properties: Column) -> Column:
    """Parse the property JSON and reduce every cell to (text, number) in one pass."""
    return F.transform_values(
        parse_cells(properties),
        lambda _, cell: F.struct(cell_text(cell).alias("text"), cell_number(cell).alias("number")),
    )


def booking_pages_flatten(pages: DataFrame) -> DataFrame:
    """One row per stored booking page, archived included, one column per property."""
    parsed = pages.select(
        F.col("id").alias("page_id"),
        "listing_id",
        "archived",
        "created_time",
        _normalised_cells(F.col("properties")).alias("_cells"),
    )
    columns = []
    for display, name, kind in BOOKING_PROPERTIES:
        cell = F.try_element_at(F.col("_cells"), F.lit(display))
        columns.append(cell["number" if kind == "number" else "text"].alias(name))
    return parsed.select("page_id", "listing_id", "archived", "created_time", *columns)


def blocked_pages_flatten(pages: DataFrame) -> DataFrame:
    """One row per stored blocked-period page: name, start date, end date, insert time text."""
    parsed = pages.select(
        F.col("id").alias("page_id"),
        "listing_id",
        "archived",
        parse_cells(F.col("properties")).alias("_cells"),
    )
    cells = F.col("_cells")
    title = F.try_element_at(cells, F.lit("Name"))["title"]
    name = F.when(F.coalesce(F.size(title), F.lit(0)) > 0, F.try_element_at(title, F.lit(1))["text"]["content"]).otherwise(
        F.lit("")
    )
    start = iso_date_prefix(F.try_element_at(cells, F.lit("start_date"))["date"]["start"])
    end = iso_date_prefix(F.try_element_at(cells, F.lit("end_date"))["date"]["start"])
    insert = cell_text(F.try_element_at(cells, F.lit("Insert Date")))
    return parsed.select(
        "page_id",
        "listing_id",
        "archived",
        name.alias("name"),
        start.alias("start_date"),
        end.alias("end_date"),
        insert.alias("insert_date"),
    )
