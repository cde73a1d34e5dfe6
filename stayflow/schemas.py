"""Explicit schemas of the raw input tables.

Readers always pass these schemas so that no job depends on schema
inference, and so that streaming sources have the fixed schema they need.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HEADER = _struct(("name", StringType()), ("value", StringType()))
PART_BODY = _struct(("data", StringType()), ("size", LongType()))
PART = _struct(("mimeType", StringType()), ("body", PART_BODY))
PAYLOAD = _struct(("headers", ArrayType(HEADER)), ("parts", ArrayType(PART)))

MAIL_MESSAGES = _struct(
    ("id", StringType()),
    ("listing_id", LongType()),
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("labelIds", ArrayType(StringType())),
    ("snippet", StringType()),
    ("payload", PAYLOAD),
)

MAIL_LABELS = _struct(
    ("list_pos", IntegerType()),
    ("id", StringType()),
    ("name", StringType()),
    ("type", StringType()),
)

LISTINGS = _struct(
    ("listing_id", LongType()),
    ("calendar_name", StringType()),
    ("location", StringType()),
    ("attendees", StringType()),
    ("feed_url", StringType()),
    ("host_email", StringType()),
    ("opened", DateType()),
)

CALENDARS = _struct(
    ("id", StringType()),
    ("summary", StringType()),
    ("listing_id", LongType()),
    ("list_pos", IntegerType()),
    ("time_zone", StringType()),
)

EVENT_TIME = _struct(("dateTime", StringType()), ("date", StringType()), ("timeZone", StringType()))
REMINDER = _struct(("method", StringType()), ("minutes", IntegerType()))
REMINDERS = _struct(("useDefault", BooleanType()), ("overrides", ArrayType(REMINDER)))
ATTENDEE = _struct(("email", StringType()))

CALENDAR_EVENTS = _struct(
    ("id", StringType()),
    ("calendar_id", StringType()),
    ("listing_id", LongType()),
    ("summary", StringType()),
    ("location", StringType()),
    ("description", StringType()),
    ("start", EVENT_TIME),
    ("end", EVENT_TIME),
    ("reminders", REMINDERS),
    ("attendees", ArrayType(ATTENDEE)),
    ("updated", TimestampType()),
)

ICAL_FEEDS = _struct(
    ("listing_id", LongType()),
    ("fetched_at", TimestampType()),
    ("feed_url", StringType()),
    ("value", StringType()),
)

PAGES = _struct(
    ("id", StringType()),
    ("listing_id", LongType()),
    ("archived", BooleanType()),
    ("created_time", TimestampType()),
    ("properties", StringType()),
)

TABLES = {
    "mail_messages": MAIL_MESSAGES,
    "mail_labels": MAIL_LABELS,
    "listings": LISTINGS,
    "calendars": CALENDARS,
    "calendar_events": CALENDAR_EVENTS,
    "ical_feeds": ICAL_FEEDS,
    "booking_pages": PAGES,
    "blocked_pages": PAGES,
}

# Property cells of the page store: a cell carries one of these kinds.
_FRAGMENT = _struct(("plain_text", StringType()), ("text", _struct(("content", StringType()))))
PAGE_CELL = StructType(
    [
        StructField("type", StringType(), True),
        StructField("title", ArrayType(_FRAGMENT), True),
        StructField("rich_text", ArrayType(_FRAGMENT), True),
        StructField("number", DoubleType(), True),
        StructField("date", _struct(("start", StringType())), True),
        StructField("select", _struct(("name", StringType())), True),
    ]
)
