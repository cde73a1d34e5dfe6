"""Mailbox operators: decode, classify, detect language, date, label and acknowledge mail.

Messages arrive as exported mailbox rows. Repeated rows of one message id
are exact copies, so every operator works on one row per id. Decoding keeps
only the headers and the plain-text part before the de-duplicating shuffle,
so the HTML alternative never crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.dates import FRENCH_MONTHS, header_calendar_date, make_date, month_lookup
from stayflow.functions.text import after_phrase, blank_to_null, ustrip
from stayflow.operators.columns import compute_once

UNREAD = "UNREAD"
INBOX = "INBOX"

# Named HTML entities decoded in mail bodies, with their characters.
HTML_ENTITIES = {
    "&nbsp;": "\u00a0",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&#34;": '"',
    "&eacute;": "é",
    "&egrave;": "è",
    "&agrave;": "à",
    "&ccedil;": "ç",
    "&euro;": "€",
    "&amp;": "&",
}


def _last_header(name: str) -> Column:
    matching = F.filter(F.col("payload.headers"), lambda h: h["name"] == name)
    return F.try_element_at(matching, F.lit(-1))["value"]


def message_fields(messages: DataFrame) -> DataFrame:
    """The raw fields that later stages need: three headers and the first top-level ``text/plain`` part."""
    plain = F.try_element_at(
        F.filter(F.col("payload.parts"), lambda p: p["mimeType"] == "text/plain"), F.lit(1)
    )["body"]["data"]
    return messages.select(
        F.col("id").alias("message_id"),
        "listing_id",
        "seq",
        "received_at",
        "labelIds",
        "snippet",
        _last_header("From").alias("sender"),
        _last_header("Subject").alias("subject"),
        _last_header("Date").alias("date_header"),
        plain.alias("plain_data"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id with the fields of ``message_fields``."""
    return message_fields(messages).dropDuplicates(["message_id"])


def decode_body(data: Column) -> Column:
    """Decode a base64url plain-text part to text without markup.

    Padding is optional and the standard alphabet is accepted too. Invalid
    UTF-8 becomes U+FFFD. If the text has a ``<body>`` element only its
    content is kept; tags are dropped and common entities decoded. Data that
    does not decode gives ''.
    """
    raw = F.try_to_binary(F.translate(data, "-_", "+/"), F.lit("base64"))
    text = F.make_valid_utf8(raw.cast("string"))
    inner = F.regexp_extract(text, r"(?is)<body[^>]*>(.*?)(?:</body\s*>|\z)", 1)
    text = F.when(text.rlike(r"(?i)<body[\s>]"), inner).otherwise(text)
    text = F.regexp_replace(text, r"<[A-Za-z/!?][^>]*>", "")
    for entity, char in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.coalesce(text, F.lit(""))


def decode(messages: DataFrame) -> DataFrame:
    """Flatten raw messages to sender, subject, header date, snippet and plain body.

    Keeps ``labelIds`` and ``received_at`` for the triage and acknowledge steps.
    """
    return decode_fields(distinct_messages(messages))


def decode_fields(slim: DataFrame) -> DataFrame:
    """Decode rows of ``message_fields``."""
    return slim.select(
        "message_id",
        "listing_id",
        "seq",
        "received_at",
        "labelIds",
        "sender",
        "subject",
        header_calendar_date(F.col("date_header")).alias("header_date"),
        "snippet",
        decode_body(F.col("plain_data")).alias("body"),
    )


#: Words of a confirmation's subject: the phrase, the word before the guest's name and the one after it.
CONFIRMATIONS = (("Reservation confirmed", "for", "arrives"), ("Réservation confirmée", "pour", "arrive"))


def _confirmed_guest(subject: Column, phrase: str, before: str, after: str) -> Column:
    """Text between a confirmation phrase with its mark or word and the arrival; null in other subjects."""
    rest = after_phrase(subject, rf"{phrase}(?:\s*[:\-]|\s+{before}\s)\s*")
    return F.when(rest.isNotNull(), F.split(rest, rf"(?iU)\s+{after}\b", 2)[0])


def classify_columns(subject: Column) -> tuple[Column, Column, Column]:
    """(class, full_name, rating) of a subject line.

    A review notice is a forwarded mail whose first word is the guest's name and that gives a number of
    stars after it.
    """
    s = F.coalesce(subject, F.lit(""))
    guest = F.coalesce(*(_confirmed_guest(s, *words) for words in CONFIRMATIONS))
    forwarded = F.when(s.rlike(r"(?iU)\ATR\s*:"), F.regexp_replace(s, r"(?iU)\ATR\s*:\s*", ""))
    words = F.split(forwarded, r"(?U)(?=\s)", 2)  # the first word, and the rest with its white space
    stars = F.regexp_extract(F.get(words, F.lit(1)), r"(?iU)(\d+)(?=-star|\sétoiles)", 1)
    is_review = guest.isNull() & (stars != "")
    cls = F.when(guest.isNotNull(), F.lit("reservation")).when(is_review, F.lit("review")).otherwise(F.lit("none"))
    name = F.coalesce(guest, F.when(is_review, words[0]))
    return cls, blank_to_null(ustrip(name)), F.when(is_review, stars.try_cast("int"))


def classify(decoded: DataFrame) -> DataFrame:
    """Class each message as reservation, review or none, with name and rating."""
    cls, name, rating = classify_columns(F.col("subject"))
    return decoded.withColumns({"class": cls, "full_name": name, "rating": rating})


FRENCH_KEYWORDS = ("arrivée", "départ", "confirmée")
ENGLISH_KEYWORDS = ("check-in", "checkout", "confirmed")


def language_column(body: Column) -> Column:
    """``fr``, ``en`` or ``unknown`` by keywords in the lower-cased body; French wins."""
    lowered = F.lower(F.coalesce(body, F.lit("")))
    is_fr = F.lit(False)
    for word in FRENCH_KEYWORDS:
        is_fr = is_fr | lowered.contains(word)
    is_en = F.lit(False)
    for word in ENGLISH_KEYWORDS:
        is_en = is_en | lowered.contains(word)
    return F.when(is_fr, F.lit("fr")).when(is_en, F.lit("en")).otherwise(F.lit("unknown"))


def sent_date_column(snippet: Column, header_date: Column) -> Column:
    """The original send date of a forwarded mail, else the header date.

    The snippet gives it after "Envoyé :" as weekday, day, month, year and time.
    """
    sent = F.regexp_replace(F.get(F.split(snippet, r"(?U)Envoyé\s*:\s*", 2), F.lit(1)), "\\s+\\z", "")
    words = F.split(sent, " ")
    word = lambda at: F.get(words, F.lit(at))
    complete = word(1).rlike(r"\A\d{1,2}\z") & word(3).rlike(r"\A\d{4}\z") & word(4).rlike(r"\A\d{2}:\d{2}:\d{2}")
    month = F.try_element_at(month_lookup(FRENCH_MONTHS), F.lower(word(2)))
    return F.coalesce(F.when(complete, make_date(word(3), month, word(1))), header_date)


def with_language_and_date(decoded: DataFrame) -> DataFrame:
    return compute_once(decoded, "body").withColumns(
        {
            "language": language_column(F.col("body")),
            "mail_date": sent_date_column(F.col("snippet"), F.col("header_date")),
        }
    )


def labels_resolve(labels: DataFrame) -> DataFrame:
    """Label id per lower-cased name: the one with the lowest list position."""
    return labels.groupBy(F.lower("name").alias("name_lower")).agg(
        F.min_by("id", "list_pos").alias("label_id")
    )


def label_id(labels: DataFrame, name: str) -> Column:
    """A scalar column holding the id of label ``name`` (case ignored), or null."""
    return (
        labels_resolve(labels)
        .where(F.col("name_lower") == F.lower(F.lit(name)))
        .select("label_id")
        .scalar()
    )


def has_label(label: Column) -> Column:
    return F.coalesce(F.array_contains(F.col("labelIds"), label), F.lit(False))


def mail_scan(messages: DataFrame, labels: DataFrame, label: str = "reserved") -> DataFrame:
    """Messages carrying both ``label`` (resolved by name) and UNREAD, one row per id."""
    lid = label_id(labels, label)
    return (
        messages.where(has_label(F.lit(UNREAD)) & has_label(lid))
        .select(F.col("id").alias("message_id"), "listing_id", "seq", "received_at")
        .dropDuplicates(["message_id"])
    )


def add_label(labels_col: Column, label: Column) -> Column:
    """Append ``label`` unless present or null; order is kept."""
    return F.when(
        label.isNull() | F.coalesce(F.array_contains(labels_col, label), F.lit(False)), labels_col
    ).otherwise(F.concat(labels_col, F.array(label)))


def mail_triage(classified: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel unread inbox mail by class.

    Reservations gain the ``reserved`` label and reviews the ``review`` label,
    both staying unread; other mail gains ``poubelle`` and loses UNREAD.
    """
    reserved = label_id(labels, "reserved")
    review = label_id(labels, "review")
    trash = label_id(labels, "poubelle")
    unread_inbox = classified.where(has_label(F.lit(INBOX)) & has_label(F.lit(UNREAD)))
    cls = F.col("class")
    new_labels = (
        F.when(cls == "reservation", add_label(F.col("labelIds"), reserved))
        .when(cls == "review", add_label(F.col("labelIds"), review))
        .otherwise(F.array_remove(add_label(F.col("labelIds"), trash), UNREAD))
    )
    return unread_inbox.select("message_id", "class", new_labels.alias("labelIds"))


def mark_read_by_label(messages: DataFrame, labels: DataFrame, label: str = "reserved") -> DataFrame:
    """Remove UNREAD from every message carrying UNREAD and ``label``."""
    lid = label_id(labels, label)
    return (
        messages.where(has_label(F.lit(UNREAD)) & has_label(lid))
        .select(F.col("id").alias("message_id"), F.array_remove("labelIds", UNREAD).alias("labelIds"))
        .dropDuplicates(["message_id"])
    )


def mark_read_by_ids(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove UNREAD from the listed messages (column ``message_id``) that carry it."""
    unread = messages.where(has_label(F.lit(UNREAD))).select(
        F.col("id").alias("message_id"), F.array_remove("labelIds", UNREAD).alias("labelIds")
    )
    return unread.join(ids.select("message_id").distinct(), "message_id", "left_semi").dropDuplicates(
        ["message_id"]
    )
