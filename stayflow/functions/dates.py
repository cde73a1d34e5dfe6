"""Date helpers: month-name lookups and tolerant ISO and RFC 5322 parsing."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviated French month names used in confirmation mail, in calendar order.
FRENCH_SHORT_MONTHS = {
    "janv": 1, "févr": 2, "mars": 3, "avr": 4, "mai": 5, "juin": 6,
    "juil": 7, "août": 8, "sept": 9, "oct": 10, "nov": 11, "déc": 12,
}

# English month abbreviations, in calendar order.
ENGLISH_SHORT_MONTHS = {
    "Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
    "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12,
}

# Full French month names, in calendar order, as written in forwarded-mail headers.
FRENCH_MONTHS = {
    "janvier": 1, "février": 2, "mars": 3, "avril": 4, "mai": 5, "juin": 6,
    "juillet": 7, "août": 8, "septembre": 9, "octobre": 10, "novembre": 11, "décembre": 12,
}

# Weekdays as confirmation mail prints them, Monday first.
WEEKDAYS = {
    "fr": ("lun", "mar", "mer", "jeu", "ven", "sam", "dim"),
    "en": ("mon", "tue", "wed", "thu", "fri", "sat", "sun"),
}


def month_lookup(mapping: dict[str, int]) -> Column:
    """A literal map column from month name to month number."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def make_date(year: Column, month: Column, day: Column) -> Column:
    """A date from text or integer parts; null when any part is missing or the date is impossible."""
    text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def iso_date_prefix(text: Column) -> Column:
    """The ``yyyy-MM-dd`` date at the start of an ISO date or date-time, else null."""
    day = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})(?:$|[T ])", 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def iso_instant(text: Column) -> Column:
    """An ISO date-time as an instant: an offset or ``Z`` converts to UTC, none means UTC.

    Relies on the session time zone being UTC, which the jobs set.
    """
    clean = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), text)
    return clean.try_cast("timestamp")


# RFC 5322 date: optional weekday, day, English month abbreviation, year, time.
RFC5322_DATE = (
    r"(?i)^\s*(?:[a-z]{3},\s*)?(\d{1,2})\s+"
    r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\s+(\d{4})\s+\d{1,2}:\d{2}"
)


def header_calendar_date(value: Column) -> Column:
    """The calendar date written in an RFC 5322 ``Date`` header, in its own offset."""
    months = month_lookup({k.lower(): v for k, v in ENGLISH_SHORT_MONTHS.items()})
    day = F.regexp_extract(value, RFC5322_DATE, 1)
    mon = F.lower(F.regexp_extract(value, RFC5322_DATE, 2))
    year = F.regexp_extract(value, RFC5322_DATE, 3)
    return F.when(day != "", make_date(year, F.try_element_at(months, mon), day))
