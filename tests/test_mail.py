import base64
import datetime

from pyspark.sql import functions as F

from stayflow import schemas
from stayflow.operators import mail


def b64url(text, encoding="utf-8"):
    return base64.urlsafe_b64encode(text.encode(encoding)).decode("ascii").rstrip("=")


def message(mid, subject, body_parts, date="Tue, 27 Dec 2022 03:54:03 -0500", snippet="", labels=("UNREAD", "INBOX"), seq=1):
    headers = [("Subject", "ignored earlier subject"), ("Date", date), ("From", "Host <host@mail.example>"), ("Subject", subject)]
    return (
        mid, 1, seq, datetime.datetime(2024, 1, 1), list(labels), snippet,
        ([{"name": n, "value": v} for n, v in headers], body_parts),
    )


def test_decode_headers_and_body(spark):
    # Made-up messages for the test.
    rows = [
        message("a", "Hello", [{"mimeType": "text/html", "body": {"data": b64url("<p>x</p>"), "size": 1}},
                               {"mimeType": "text/plain", "body": {"data": b64url("Arrivée ok"), "size": 1}}]),
        message("b", "Hi", [{"mimeType": "text/plain", "body": {"data": b64url("<html><head>h</head><body>A &amp; B<br>C</body></html>"), "size": 1}}]),
        message("c", "Latin", [{"mimeType": "text/plain", "body": {"data": b64url("café", "latin-1"), "size": 1}}],
                date="not a date"),
        message("d", "Bad", [{"mimeType": "text/plain", "body": {"data": "!!!!", "size": 1}}]),
        message("e", "None", [], date="Mon, 11 Mar 2024 00:08:20 +0200 (UTC)"),
        message("e", "None", [], date="Mon, 11 Mar 2024 00:08:20 +0200 (UTC)"),
    ]
    df = spark.createDataFrame(rows, schemas.MAIL_MESSAGES)
    out = {r.message_id: r for r in mail.decode(df).collect()}
    assert len(out) == 5
    assert out["a"].subject == "Hello" and out["a"].body == "Arrivée ok"
    assert out["a"].header_date == datetime.date(2022, 12, 27)
    assert out["b"].body == "A & BC"
    assert out["c"].body == "caf�" and out["c"].header_date is None
    assert out["d"].body == ""
    assert out["e"].body == "" and out["e"].header_date == datetime.date(2024, 3, 11)


def test_classify_rules(spark):
    subjects = [
        ("1", "Reservation confirmed - Björn Ivoić arrives 9 Mar", "reservation", "Björn Ivoić", None),
        ("2", "TR: Réservation confirmée : Yuki Kerou", "reservation", "Yuki Kerou", None),
        ("3", "RESERVATION CONFIRMED for Ann Lee", "reservation", "Ann Lee", None),
        ("4", "TR : Ann left a 4-star review", "review", "Ann", 4),
        ("5", "TR: Marie a laissé un commentaire 5 étoiles", "review", "Marie", 5),
        ("6", "TR : Marie a laissé 1 étoile", "none", None, None),
        ("7", "Payout sent", "none", None, None),
        ("8", None, "none", None, None),
        ("9", "Info Reservation confirmed, again: Reservation confirmed - Bo arrives 3 May", "reservation", "Bo", None),
    ]
    df = spark.createDataFrame([(s[0], s[1]) for s in subjects], "message_id string, subject string")
    got = {r.message_id: r for r in mail.classify(df).collect()}
    for mid, _, cls, name, rating in subjects:
        assert (got[mid]["class"], got[mid].full_name, got[mid].rating) == (cls, name, rating), mid


def test_language_and_sent_date(spark):
    df = spark.createDataFrame(
        [
            ("1", "Arrivée\nConfirmed", "Envoyé : mardi 27 décembre 2022 06:26:03 À", datetime.date(2023, 1, 1)),
            ("2", "Check-in tomorrow", "Envoyé : mardi 31 février 2022 06:26:03", datetime.date(2023, 1, 2)),
            ("3", "arrivée", "Envoyé : lundi 2 Janvier 2023 19:53:13", None),
            ("4", "", "nothing", None),
        ],
        "message_id string, body string, snippet string, header_date date",
    )
    got = {
        r.message_id: (r.language, r.mail_date)
        for r in df.select(
            "message_id",
            mail.language_column(F.col("body")).alias("language"),
            mail.sent_date_column(F.col("snippet"), F.col("header_date")).alias("mail_date"),
        ).collect()
    }
    assert got["1"] == ("fr", datetime.date(2022, 12, 27))
    assert got["2"] == ("en", datetime.date(2023, 1, 2))
    assert got["3"] == ("unknown", datetime.date(2023, 1, 2))
    assert got["4"] == ("unknown", None)


def test_labels_triage_and_mark_read(spark):
    labels = spark.createDataFrame(
        [(0, "INBOX", "INBOX", "system"), (1, "UNREAD", "UNREAD", "system"), (2, "L1", "reserved", "user"),
         (3, "L1b", "Reserved", "user"), (4, "L2", "review", "user"), (5, "L2b", "review ", "user"),
         (6, "L3", "poubelle", "user")],
        schemas.MAIL_LABELS,
    )
    resolved = {r.name_lower: r.label_id for r in mail.labels_resolve(labels).collect()}
    assert resolved["reserved"] == "L1" and resolved["review "] == "L2b"
    classified = spark.createDataFrame(
        [("a", ["UNREAD", "INBOX"], "reservation"), ("b", ["INBOX", "UNREAD", "UNREAD"], "none"),
         ("c", ["UNREAD", "INBOX", "L2"], "review"), ("d", ["INBOX"], "none")],
        "message_id string, labelIds array<string>, class string",
    )
    got = {r.message_id: r.labelIds for r in mail.mail_triage(classified, labels).collect()}
    assert got == {"a": ["UNREAD", "INBOX", "L1"], "b": ["INBOX", "L3"], "c": ["UNREAD", "INBOX", "L2"]}
