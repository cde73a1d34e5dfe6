"""Booking extraction from confirmation mail bodies.

A body is read as paragraphs. Most values stand in the paragraph after their
label, so each field is a label, the form that its value must have, and one of
a few parsers (date, count, amount) that both languages share. Line ends are
normalised to LF first, so CRLF, CR and LF mails read alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.amounts import MONEY, amount_or_zero, count_or_zero
from stayflow.functions.dates import (
    ENGLISH_SHORT_MONTHS,
    FRENCH_SHORT_MONTHS,
    WEEKDAYS,
    make_date,
    month_lookup,
)
from stayflow.functions.text import after_phrase, blank_to_null, normalise_line_ends, ustrip
from stayflow.operators import mail
from stayflow.operators.columns import compute_once

AMOUNT = r"[\d,.\x{202F}]+"
EUROS = {"fr": rf"{AMOUNT}\s€", "en": rf"€\s{AMOUNT}"}
DATE = {
    "fr": rf"\w{{3}}\.\s\d{{1,2}}\s(?:{'|'.join(FRENCH_SHORT_MONTHS)})",
    "en": rf"\w{{3}},\s\d{{1,2}}\s(?:{'|'.join(ENGLISH_SHORT_MONTHS)})",
}
PARTY = {"fr": r"\d{1,2}\sadulte", "en": r"\d{1,2}\sadult"}
CODE = {"fr": r"\w{10}", "en": r"\w{10}"}
STAY_PRICE = {"fr": rf"{EUROS['fr']}\sx\s\d{{1,2}}\snuit", "en": rf"{EUROS['en']}\sx\s\d{{1,2}}\snight"}
REFUND = {"fr": rf"-{AMOUNT}\s€", "en": rf"-€\s{AMOUNT}"}

#: Field: end of the label's paragraph (French, English), and form of the next paragraph.
LABELLED: dict[str, tuple[str, str, dict[str, str]]] = {
    "arrival_date": ("Arrivée", "Check-in", DATE),
    "departure_date": ("Départ", "Checkout", DATE),
    "number_of_guests": ("Voyageurs", "Guests", PARTY),
    "confirmation_code": ("Code de confirmation", "Confirmation code", CODE),
    "price_by_night_guest": ("Le voyageur a payé", "Guest paid", STAY_PRICE),
    "guest_service_fee": ("Frais de service voyageur", "Guest service fee", EUROS),
}

LETTERS = r"[A-Za-zÀ-ÖØ-öø-ÿ\s]"
#: End of the name of the guest's picture; the place stands behind it.
PICTURE = r"bec06f\.jpg\]"

#: Values that follow their label after any white space, not as a paragraph of their own: label and form.
FOLLOWING: dict[tuple[str, str], tuple[str, str]] = {
    ("cleaning_fee", "fr"): (r"(?iu)Frais de ménage", rf"\s*(?:pour les séjours courte durée\s*)?\n\s*{EUROS['fr']}"),
    ("tourist_tax", "fr"): (r"Taxes de séjour", rf"\s*\n\s*{EUROS['fr']}"),
    **{("guest_location", lang): (PICTURE, rf"\s*(?:{LETTERS}+,\s*)?{LETTERS}{{1,20}}(?=\n\n\S)") for lang in ("fr", "en")},
}

EXTRACT_COLUMNS = [
    "listing_id", "seq", "message_id", "language", "confirmation_code", "name", "mail_date",
    "arrival_date", "departure_date", "arrival_day_of_week", "departure_day_of_week",
    "number_of_adults", "number_of_children", "number_of_nights", "country", "city",
    "price_by_night", "total_nights_cost", "cleaning_fee", "guest_service_fee",
    "host_service_fee", "host_service_tax", "tourist_tax", "guest_payout", "host_payout",
]


def _m(rule: str) -> str:
    return f"_m_{rule}"


def reservation_mails(messages: DataFrame) -> DataFrame:
    """Messages whose subject classes them as reservations, with language and mail date.

    Repeated rows are still there: they are removed once the large bodies are gone.
    """
    classified = mail.classify(mail.message_fields(messages)).where(F.col("class") == "reservation")
    return mail.with_language_and_date(mail.decode_fields(classified.drop("class", "full_name", "rating")))


def paragraphs(body: Column) -> Column:
    """The body's paragraphs, each with the two after it."""
    texts = F.split(body, "\n\n")
    count = F.size(texts)
    zipped = F.arrays_zip(texts, F.slice(texts, 2, count), F.slice(texts, 3, count))
    return F.transform(zipped, lambda p: F.struct(p["0"].alias("text"), p["1"].alias("next"), p["2"].alias("after")))


def _ends(text: Column, words: str) -> Column:
    return text.rlike(rf"(?U)(?:{words})\z")


def _starts(text: Column, form: str) -> Column:
    return text.rlike(rf"(?U)\A(?:{form})")


def _following(body: Column, label: str, form: str) -> Column:
    """What stands behind the first label that is followed by the form, as a paragraph's text."""
    parts = F.split(body, label)
    values = F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.regexp_extract(part, rf"(?U)\A{form}", 0))
    value = F.get(F.filter(values, lambda v: v != ""), F.lit(0))
    return F.when(value.isNotNull(), F.struct(value.alias("text"), F.lit(None).cast("string").alias("next"), F.lit(None).cast("string").alias("after")))


# Each test below asks first what most paragraphs fail quickly: a plain word, or a pattern at their start.


def _labelled(rule: str, lang: str) -> Callable[[Column], Column]:
    french, english, forms = LABELLED[rule]
    label = french if lang == "fr" else english

    def fits(p: Column) -> Column:
        found = p["text"].endswith(label) & _starts(p["next"], forms[lang])
        return found & _starts(p["after"], EUROS[lang]) if rule == "price_by_night_guest" else found

    return fits


def _host_service_fee(lang: str) -> Callable[[Column], Column]:
    label = r"service(?: hôte \(\d.\d % \+ TVA\))?" if lang == "fr" else r"fee(?: \(\d.\d% \+ VAT\))?"
    return lambda p: p["next"].startswith("-") & _starts(p["next"], REFUND[lang]) & _ends(p["text"], label)


def _tourist_tax(lang: str) -> Callable[[Column], Column]:
    return lambda p: p["text"].contains("Occupancy") & p["text"].rlike(rf"(?U)\s{EUROS[lang]}\sin\sOccupancy\sTaxes\.")


def _cleaning_fee(lang: str) -> Callable[[Column], Column]:
    return lambda p: _starts(p["next"], EUROS[lang]) & _ends(p["text"], "(?i:Cleaning fee)")


def _host_payout(lang: str) -> Callable[[Column], Column]:
    """The last line of a paragraph, under the words for earnings and before the word on the transfer."""
    words, then = (("gagnez", "Votre|L'argent") if lang == "fr" else ("earn", "The|Your"))
    return lambda p: _starts(p["next"], then) & _ends(p["text"], rf"(?:{words}|EUR\))\n{EUROS[lang]}")


def _guest_payout(lang: str) -> Callable[[Column], Column]:
    then = "Versement" if lang == "fr" else "Host payout"
    return lambda p: p["text"].contains("Total") & p["text"].rlike(rf"(?U)Total\s\(EUR\)\n[€\s]*{AMOUNT}[€\s]*\n{then}")


#: Every field with the test for its paragraph in a language, unless it is one of ``FOLLOWING``.
RULES: dict[str, Callable[[str], Callable[[Column], Column]]] = {
    **{rule: (lambda lang, rule=rule: _labelled(rule, lang)) for rule in LABELLED},
    "cleaning_fee": _cleaning_fee,
    "host_service_fee": _host_service_fee,
    "tourist_tax": _tourist_tax,
    "host_payout": _host_payout,
    "guest_payout": _guest_payout,
    "guest_location": lambda lang: lambda p: F.lit(False),
}


def match_rules(reservations: DataFrame) -> DataFrame:
    """Add the first paragraph that fits each field (null when absent) for fr and en mail."""

    def first(rule: str, lang: str) -> Column:
        if (rule, lang) in FOLLOWING:
            return _following(F.col("_body"), *FOLLOWING[rule, lang])
        return F.get(F.filter("_paragraphs", RULES[rule](lang)), F.lit(0))

    lang = F.col("language")
    matches = {_m(rule): F.when(lang == "fr", first(rule, "fr")).when(lang == "en", first(rule, "en")) for rule in RULES}
    read = reservations.withColumn("_body", normalise_line_ends(F.col("body"))).withColumn("_paragraphs", paragraphs(F.col("_body")))
    return read.withColumns(matches).drop("_paragraphs", "_body")


@dataclass
class StayDate:
    """A printed date "<weekday> <day> <month> [<year>]" as columns."""

    weekday: Column
    day: Column
    month: Column
    year: Column  # null when the mail doesn't print it

    def by_mail_year(self) -> Column:
        """The date, in the mail's year unless one is printed."""
        return make_date(F.coalesce(self.year, F.year("mail_date").cast("string")), self.month, self.day)

    def by_weekday(self) -> Column:
        """The date, without a printed year in that one around the mail's in which it falls on its weekday.

        Days of neighbouring years have different weekdays, so at most one fits; else the mail's year stands.
        """
        names = F.when(F.col("language") == "fr", F.lit(list(WEEKDAYS["fr"]))).otherwise(F.lit(list(WEEKDAYS["en"])))
        dates = F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda shift: make_date(F.year("mail_date") + shift, self.month, self.day))
        fits = F.filter(dates, lambda date: F.get(names, F.weekday(date)) == F.lower(self.weekday))
        return F.coalesce(F.when(self.year.isNull(), F.get(fits, F.lit(0))), self.by_mail_year())


STAY_DATES = ("arrival_date", "departure_date")


def _with_stay_dates(matched: DataFrame) -> DataFrame:
    """Add the parts of both printed dates as columns, since each date is worked out from them several times."""
    parts = {}
    months = FRENCH_SHORT_MONTHS | ENGLISH_SHORT_MONTHS
    for rule in STAY_DATES:
        text = F.col(_m(rule))["next"]
        words = F.split(text, r"(?U)[\s.,]+")
        month = F.regexp_extract(F.get(words, F.lit(2)), rf"\A(?:{'|'.join(months)})", 0)
        year = F.regexp_extract(text, rf"(?U)\A(?:{DATE['fr']}|{DATE['en']})\.?\s(\d{{4}})", 1)
        parts |= {
            f"_{rule}_weekday": F.get(words, F.lit(0)),
            f"_{rule}_day": F.get(words, F.lit(1)),
            f"_{rule}_month": F.try_element_at(month_lookup(months), month),
            f"_{rule}_year": blank_to_null(year),
        }
    return matched.withColumns(parts)


def _stay_date(rule: str) -> StayDate:
    return StayDate(*(F.col(f"_{rule}_{part}") for part in ("weekday", "day", "month", "year")))


def booking_name(subject: Column) -> Column:
    """Guest name from a confirmation subject; null when there is none before "arrive"."""
    cleaned = ustrip(F.replace(F.coalesce(subject, F.lit("")), F.lit("TR :"), F.lit("")))
    rest = after_phrase(cleaned, r"(?:Reservation confirmed|Réservation confirmée)\s*[:\-\x{2013}\x{2014}\x{00A0}]+\s*")
    name = F.split(rest, r"(?iU)\s+arrive", 2)
    return F.when(F.size(name) == 2, blank_to_null(ustrip(name[0])))


def _amount(text: Column) -> Column:
    """The first amount of money in a short text."""
    return amount_or_zero(F.regexp_extract(text, rf"-?[€\s]*{AMOUNT}", 0))


def extracted_fields(matched: DataFrame, year_by_weekday: bool = False) -> DataFrame:
    """Turn rule matches into typed booking fields.

    Dates printed without a year take the mail's, or with ``year_by_weekday`` the one that their weekday tells.
    """
    arrival, departure = map(_stay_date, STAY_DATES)
    arrival_date, departure_date = (d.by_weekday() if year_by_weekday else d.by_mail_year() for d in (arrival, departure))
    part = lambda rule, name="next": F.col(_m(rule))[name]
    party = F.regexp_extract_all(part("number_of_guests"), F.lit(r"(?U)\A\d+|(?<=\A\d{1,2}\s\w{5,7},\s)\d{1,2}"), F.lit(0))
    place = F.split(part("guest_location", "text"), ",")
    rate = F.regexp_extract(part("host_service_fee", "text"), r"\((\d.\d\s?%) \+ \w+\)\s*\z", 1)
    tax = F.when(
        F.col("language") == "en", F.regexp_extract(part("tourist_tax", "text"), rf"(?U)€\s({AMOUNT})\sin\sOccupancy", 1)
    ).otherwise(part("tourist_tax", "text"))
    cleaning = F.when(F.col("language") == "en", part("cleaning_fee")).otherwise(part("cleaning_fee", "text"))
    return _with_stay_dates(matched).select(
        "*",
        F.when(arrival_date.isNotNull(), arrival.weekday).alias("arrival_day_of_week"),
        arrival_date.alias("arrival_date"),
        F.when(departure_date.isNotNull(), departure.weekday).alias("departure_day_of_week"),
        departure_date.alias("departure_date"),
        F.when(F.col("language").isin("fr", "en"), booking_name(F.col("subject"))).alias("name"),
        count_or_zero(F.get(party, F.lit(0))).alias("number_of_adults"),
        count_or_zero(F.get(party, F.lit(1))).alias("number_of_children"),
        F.left(part("confirmation_code"), F.lit(10)).alias("confirmation_code"),
        F.when(F.size(place) > 1, blank_to_null(ustrip(place[0]))).alias("city"),
        blank_to_null(ustrip(F.element_at(place, -1))).alias("country"),
        _amount(part("price_by_night_guest")).alias("price_by_night"),
        count_or_zero(F.regexp_extract(part("price_by_night_guest"), r"(?U)\sx\s(\d+)", 1)).alias("number_of_nights"),
        _amount(part("price_by_night_guest", "after")).alias("total_nights_cost"),
        _amount(cleaning).alias("cleaning_fee"),
        _amount(part("guest_service_fee")).alias("guest_service_fee"),
        _amount(part("host_service_fee")).alias("host_service_fee"),
        blank_to_null(rate).alias("host_service_tax"),
        _amount(tax).alias("tourist_tax"),
        _amount(F.substring_index(part("guest_payout", "text"), "Total (EUR)", -1)).alias("guest_payout"),
        _amount(F.substring_index(ustrip(part("host_payout", "text")), "\n", -1)).alias("host_payout"),
    )


def booking_extract(messages: DataFrame, year_by_weekday: bool = False) -> DataFrame:
    """Confirmation mails to 21-field booking rows, one per distinct reservation message.

    Unknown-language mails are kept with null text and zero numbers, so the
    quality step can reject them with a reason. ``year_by_weekday`` dates
    stays over New Year by their printed weekdays.
    """
    fields = extracted_fields(match_rules(reservation_mails(messages)), year_by_weekday)
    return fields.select(*EXTRACT_COLUMNS).dropDuplicates(["message_id"])


def yearless_stays(messages: DataFrame) -> DataFrame:
    """Confirmation mails that print a stay date without its year, dated by weekday."""
    return yearless_dates(match_rules(reservation_mails(messages)))


def yearless_dates(matched: DataFrame) -> DataFrame:
    """Of ``match_rules`` rows, those with a date without a year: its date by weekday, and what that changes.

    ``changed`` tells that a date differs from the mail's year, ``recovered``
    that only the weekday makes the dates of a booking that can be stored.
    """
    rules = (*STAY_DATES, "confirmation_code")
    matched = compute_once(matched.where(F.col("language").isin("fr", "en")).select("message_id", "language", "mail_date", *map(_m, rules)), *map(_m, rules))
    arrival, departure = map(_stay_date, STAY_DATES)
    yearless = lambda rule, date: F.col(_m(rule)).isNotNull() & date.year.isNull()
    rows = _with_stay_dates(matched).where(yearless("arrival_date", arrival) | yearless("departure_date", departure)).select(
        "message_id",
        F.left(F.col(_m("confirmation_code"))["next"], F.lit(10)).alias("confirmation_code"),
        arrival.by_weekday().alias("arrival_date"),
        departure.by_weekday().alias("departure_date"),
        arrival.by_mail_year().alias("plain_arrival"),
        departure.by_mail_year().alias("plain_departure"),
    ).dropDuplicates(["message_id"])
    same = F.col("arrival_date").eqNullSafe(F.col("plain_arrival")) & F.col("departure_date").eqNullSafe(F.col("plain_departure"))
    good = lambda start, end: F.coalesce(F.col(start) <= F.col(end), F.lit(False))
    recovered = good("arrival_date", "departure_date") & ~good("plain_arrival", "plain_departure")
    return rows.select("message_id", "confirmation_code", "arrival_date", "departure_date", (~same).alias("changed"), recovered.alias("recovered"))


def booking_missing_fields(messages: DataFrame) -> DataFrame:
    """One row per (message, rule) whose pattern found nothing, for fr and en mail."""
    matched = match_rules(reservation_mails(messages)).where(F.col("language").isin("fr", "en"))
    missing = F.array_compact(
        F.array(*[F.when(F.col(_m(rule)).isNull(), F.lit(rule)) for rule in RULES])
    )
    return matched.select("message_id", F.explode(missing).alias("field")).distinct()


__all__ = [
    "EXTRACT_COLUMNS",
    "MONEY",
    "RULES",
    "booking_extract",
    "booking_missing_fields",
    "booking_name",
    "extracted_fields",
    "match_rules",
    "reservation_mails",
    "yearless_dates",
    "yearless_stays",
]
