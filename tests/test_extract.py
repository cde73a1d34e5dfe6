import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from stayflow.operators import extract


def french_body(v, nl="\r\n"):
    b = nl + nl
    return (
        f"Nouvelle réservation confirmée ! {v['first']} arrive le 25 juil.{b}"
        f"[https://img.example/pictures/user/64847b65e92e-bec06f.jpg]{v['city']}, {v['country']}{b}Envoyez un message pour confirmer les détails.{b}"
        f"Arrivée{b}mar. 25 juil.{b}Départ{b}mar. 1 août 2023{b}"
        f"Voyageurs{b}2 adultes, 3 enfants{b}Code de confirmation{b}{v['code']}{b}"
        f"Le voyageur a payé{b}93,00 € x 7 nuits{b}1 651,00 €{b}"
        f"Frais de ménage{b}30,00 €{b}Frais de service voyageur{b}95,34 €{b}"
        f"Taxes de séjour{b}16,28 €{b}Total (EUR){nl}1 792,62 €{nl}Versement de l'hôte{b}"
        f"Frais de service hôte (3.0 % + TVA){b}-20,43 €{b}Vous gagnez{nl}1 660,57 €{b}"
        f"Votre versement sera envoyé.{nl}"
    )


def english_body(v, nl="\n"):
    b = nl + nl
    return (
        f"New booking confirmed! {v['first']} arrives 9 Mar.{b}"
        f"[https://img.example/pictures/user/49520cefb221-bec06f.jpg]{v['country']}{b}Send a message to confirm check-in details.{b}"
        f"Check-in{b}Thu, 9 Mar 2023{b}Checkout{b}Fri, 10 Mar{b}Guests{b}6 adults{b}"
        f"Confirmation code{b}{v['code']}{b}Guest paid{b}€ 1,186.52 x 1 night{b}€ 1,186.52{b}"
        f"Cleaning fee{b}€ 30.00{b}Guest service fee{b}€ 30.31{b}Total (EUR){nl}€ 1,256.16{nl}Host payout{b}"
        f"Host service fee (3.0% + VAT){b}-€ 6.50{b}You earn{nl}€ 1,210.02{b}"
        f"The money will be sent. Your guest paid € 9.33 in Occupancy Taxes.{b}tail{nl}"
    )


def reservation_rows(spark, rows):
    df = spark.createDataFrame(
        rows, "message_id string, listing_id bigint, seq bigint, subject string, body string, mail_date date"
    )
    return df.withColumn("language", extract.mail.language_column(F.col("body")))


def test_round_trip_french_and_english(spark):
    # Made-up confirmations rendered from known values.
    fr = {"first": "Yuki", "city": "Kellmark", "country": "Belgique", "code": "HM8QJGJ36G"}
    en = {"first": "Björn", "country": "France", "code": "HM8GFMAQF2"}
    rows = [
        ("fr", 1, 1, "TR : Réservation confirmée : Yuki Kerou arrive le 25 juil.", french_body(fr), datetime.date(2023, 4, 21)),
        ("fr_lf", 1, 2, "Réservation confirmée - Yuki Kerou", french_body(fr, "\n"), datetime.date(2023, 4, 21)),
        ("en", 1, 3, "Reservation confirmed - Björn Ivoić arrives 9 Mar", english_body(en), datetime.date(2022, 12, 27)),
        ("xx", 1, 4, "Reservation confirmed - Someone arrives", "Hallo Welt", datetime.date(2022, 12, 27)),
    ]
    out = {r.message_id: r for r in extract.extracted_fields(extract.match_rules(reservation_rows(spark, rows))).collect()}
    f = out["fr"]
    assert (f.arrival_date, f.departure_date) == (datetime.date(2023, 7, 25), datetime.date(2023, 8, 1))
    assert (f.arrival_day_of_week, f.departure_day_of_week) == ("mar", "mar")
    assert (f.number_of_adults, f.number_of_children, f.confirmation_code) == (2, 3, "HM8QJGJ36G")
    assert (f.city, f.country, f.name) == ("Kellmark", "Belgique", "Yuki Kerou")
    assert (f.price_by_night, f.number_of_nights, f.total_nights_cost) == (Decimal("93.00"), 7, Decimal("1651.00"))
    assert (f.cleaning_fee, f.guest_service_fee, f.tourist_tax) == (Decimal("30.00"), Decimal("95.34"), Decimal("16.28"))
    assert (f.host_service_fee, f.host_service_tax) == (Decimal("-20.43"), "3.0 %")
    assert (f.guest_payout, f.host_payout) == (Decimal("1792.62"), Decimal("1660.57"))
    assert out["fr_lf"].name is None
    assert {c: out["fr_lf"][c] for c in ("host_payout", "arrival_date", "confirmation_code")} == {
        c: f[c] for c in ("host_payout", "arrival_date", "confirmation_code")
    }
    e = out["en"]
    assert e.name == "Björn Ivoić"
    assert (e.arrival_date, e.departure_date) == (datetime.date(2023, 3, 9), datetime.date(2022, 3, 10))
    assert (e.number_of_adults, e.number_of_children, e.country, e.city) == (6, 0, "France", None)
    assert (e.price_by_night, e.total_nights_cost, e.host_service_fee) == (Decimal("1186.52"), Decimal("1186.52"), Decimal("-6.50"))
    assert (e.guest_payout, e.host_payout, e.tourist_tax) == (Decimal("1256.16"), Decimal("1210.02"), Decimal("9.33"))
    x = out["xx"]
    assert x.language == "unknown" and x.confirmation_code is None and x.host_payout == Decimal("0.00")


def fields_of(spark, body, mail_date=datetime.date(2023, 12, 28), subject="Réservation confirmée : Ann arrive"):
    """Extracted fields and missing rules of one made-up mail."""
    matched = extract.match_rules(reservation_rows(spark, [("m", 1, 1, subject, body, mail_date)]))
    missing = {rule for rule in extract.RULES if matched.first()[f"_m_{rule}"] is None}
    return extract.extracted_fields(matched).first(), missing


FRENCH = {"first": "Yuki", "city": "Kellmark", "country": "Belgique", "code": "HM8QJGJ36G"}


def test_values_behind_further_line_breaks(spark):
    body = french_body(FRENCH, "\n").replace("jpg]Kellmark", "jpg]\n\nKellmark").replace("ménage\n\n", "ménage\n").replace("séjour\n\n", "séjour\n\n\n")
    row, missing = fields_of(spark, body)
    assert (row.city, row.country, row.cleaning_fee, row.tourist_tax) == ("Kellmark", "Belgique", Decimal("30.00"), Decimal("16.28"))
    assert missing == set()
    short = body.replace("Frais de ménage\n", "Frais de ménage pour les séjours courte durée\n\n")
    assert fields_of(spark, short)[0].cleaning_fee == Decimal("30.00")


def test_no_break_spaces_and_months(spark):
    body = french_body(FRENCH, "\n").replace("2 adultes, 3 enfants", "2\u00a0adultes,\u00a03\u00a0enfants").replace("mar. 25 juil.", "mar. 25 fév. 2023")
    row, missing = fields_of(spark, body)
    assert (row.number_of_adults, row.number_of_children, row.arrival_date) == (2, 3, None)
    assert missing == {"arrival_date"}
    # A month's full name begins with its short one; the year is then not where it is looked for.
    row, _ = fields_of(spark, french_body(FRENCH, "\n").replace("25 juil.\n\nDépart", "25 juillet 2021\n\nDépart"))
    assert row.arrival_date == datetime.date(2023, 7, 25)


def test_date_behind_two_blank_lines_is_missing(spark):
    row, missing = fields_of(spark, french_body(FRENCH, "\n").replace("Arrivée\n\n", "Arrivée\n\n\n"))
    assert row.arrival_date is None and missing == {"arrival_date"}


def test_weekdays_tell_the_year_of_stays_over_new_year(spark):
    stay = lambda arrival, departure: french_body(FRENCH, "\n").replace("mar. 25 juil.", arrival).replace("mar. 1 août 2023", departure)
    bodies = {
        "over": stay("sam. 30 déc.", "mar. 2 janv."),  # 2023 and 2024
        "fits": stay("sam. 30 déc.", "dim. 31 déc."),
        "none": stay("lun. 30 déc.", "lun. 31 déc. 2023"),  # a Monday in none of 2022 to 2024 but the last
        "other": stay("mer. 30 déc.", "xyz. 31 déc."),
        "printed": stay("sam. 30 déc. 2023", "mar. 2 janv. 2024"),
    }
    rows = [(k, 1, 1, "Réservation confirmée : Ann arrive", b, datetime.date(2023, 12, 20)) for k, b in bodies.items()]
    matched = extract.match_rules(reservation_rows(spark, rows))
    d = datetime.date
    dates = lambda by_weekday: {r.message_id: (r.arrival_date, r.departure_date) for r in extract.extracted_fields(matched, by_weekday).collect()}
    assert dates(False)["over"] == (d(2023, 12, 30), d(2023, 1, 2))
    assert dates(True) == {
        "over": (d(2023, 12, 30), d(2024, 1, 2)), "fits": (d(2023, 12, 30), d(2023, 12, 31)), "none": (d(2024, 12, 30), d(2023, 12, 31)),
        "other": (d(2023, 12, 30), d(2023, 12, 31)), "printed": (d(2023, 12, 30), d(2024, 1, 2)),
    }
    report = {r.message_id: tuple(r)[1:] for r in extract.yearless_dates(matched).collect()}
    assert set(report) == {"over", "fits", "none", "other"}
    assert report["over"] == ("HM8QJGJ36G", d(2023, 12, 30), d(2024, 1, 2), True, True)
    assert report["fits"][3:] == (False, False)
    assert report["none"][3:] == (True, False)
