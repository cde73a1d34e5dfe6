"""Stored bookings and blocked periods as CSV files in the dashboard's layouts, and back.

Each listing has a folder of its own (``listing_id=<n>``), so the files need no column for it. Text keeps its
commas, quotes, line ends, backslashes and outer blanks. Missing values are empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.text import na_to_null
from stayflow.operators.bookings import COUNT_COLUMNS, DATE_COLUMNS, MONEY_COLUMNS
from stayflow.sources.pages import BOOKING_PROPERTIES

#: Columns of the booking file, in the dashboard's order.
BOOKING_LAYOUT = [
    "Arrival DayOfWeek", "Host Service Fee", "Guest Service Fee", "Total Nights Cost", "Arrival Date", "Number of Children",
    "Country", "Mail Date", "Departure DayOfWeek", "Host Service Tax", "Guest Payout", "Departure Date", "Number of Adults",
    "Cleaning Fee", "Tourist Tax", "Price by night", "Number of Nights", "Confirmation Code", "Rating", "City", "Host Payout",
    "Insert Date", "Name",
]
#: Columns of the file of blocked periods.
BLOCKED_LAYOUT = ["start_date", "end_date", "Name", "Insert Date", "Duration", "blocked_days", "month_year"]
TIME = "yyyy-MM-dd HH:mm:ss"
#: Quotes are doubled, so a backslash is an ordinary character; blanks belong to the text.
FORMAT = {
    "header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: Files that span lines can't be split when they are read, so a large listing is cut into several.
ROWS_IN_A_FILE = 1_000_000


def _write(df: DataFrame, layout: list[str], path: str) -> None:
    rows = df.select("listing_id", *(F.col(f"`{c}`").cast("string") for c in layout))
    rows.write.partitionBy("listing_id").option("maxRecordsPerFile", ROWS_IN_A_FILE).options(**FORMAT).csv(path)


def _read(spark: SparkSession, layout: list[str], path: str) -> DataFrame:
    """The files' fields as text; empty ones and ``N/A`` are null."""
    schema = ", ".join(f"`{c}` string" for c in layout)
    rows = spark.read.options(**FORMAT, multiLine=True).schema(f"{schema}, listing_id long").csv(path)
    return rows.withColumns({c: na_to_null(F.col(f"`{c}`")) for c in layout})


def write_bookings(coerced: DataFrame, path: str) -> None:
    """Save typed bookings; the insert time is kept to the second."""
    names = {display: name for display, name, _ in BOOKING_PROPERTIES}
    value = lambda name: F.date_format(name, TIME) if name == "insert_date" else F.col(name)
    _write(coerced.select("listing_id", *(value(names[c]).alias(c) for c in BOOKING_LAYOUT)), BOOKING_LAYOUT, path)


def read_bookings(spark: SparkSession, path: str) -> DataFrame:
    """The bookings of saved files, typed as they were."""
    text = _read(spark, BOOKING_LAYOUT, path)
    kinds = {**dict.fromkeys(DATE_COLUMNS, "date"), **dict.fromkeys(COUNT_COLUMNS, "int"), **dict.fromkeys(MONEY_COLUMNS, "double")}
    columns = []
    for display, name, _ in BOOKING_PROPERTIES:
        field = F.col(f"`{display}`")
        columns.append((F.try_to_timestamp(field, F.lit(TIME)) if name == "insert_date" else field.try_cast(kinds.get(name, "string"))).alias(name))
    return text.select("listing_id", *columns)


def write_blocked_periods(flattened: DataFrame, path: str) -> None:
    """Save the live blocked periods with their length and start month."""
    days = F.datediff("end_date", "start_date")
    rows = flattened.where(~F.col("archived")).select(
        "listing_id", "start_date", "end_date", F.col("name").alias("Name"), F.col("insert_date").alias("Insert Date"),
        days.alias("Duration"), days.alias("blocked_days"), F.date_format("start_date", "yyyy-MM").alias("month_year"),
    )
    _write(rows, BLOCKED_LAYOUT, path)


def read_blocked_periods(spark: SparkSession, path: str) -> DataFrame:
    """The blocked periods of saved files, as they are flattened from the page store."""
    text = _read(spark, BLOCKED_LAYOUT, path)
    dates = (F.col(c).try_cast("date").alias(c) for c in ("start_date", "end_date"))
    return text.select("listing_id", F.coalesce("Name", F.lit("")).alias("name"), *dates, F.col("`Insert Date`").alias("insert_date"))
