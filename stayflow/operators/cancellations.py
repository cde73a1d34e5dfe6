"""Cancellation notices and what they undo: stored bookings, calendar events and the unread mail itself.

The platform sends a notice to whoever hosts now, so a notice counts by its code alone, whatever its listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.text import after_phrase
from stayflow.operators import mail
from stayflow.operators.joins import substring_join


def cancellation_notices(messages: DataFrame) -> DataFrame:
    """(message_id, confirmation_code) of each distinct notice, read or unread."""
    after = after_phrase(F.col("subject"), r"Réservation annulée\s*:\s*(?-iU:(?=[A-Za-z0-9]{10}(?![A-Za-z0-9])))")
    notices = mail.message_fields(messages).select("message_id", F.left(after, F.lit(10)).alias("confirmation_code"))
    return notices.where("confirmation_code IS NOT NULL").dropDuplicates(["message_id"])


def _cancelled_summaries(notices: DataFrame, events: DataFrame) -> DataFrame:
    """(summary, confirmation_code) of the event summaries that contain a cancelled code."""
    codes = notices.select("confirmation_code").distinct()
    summaries = events.select("summary").where("summary IS NOT NULL").distinct()
    return substring_join(summaries, "summary", codes, "confirmation_code", [], anchor=10).select("summary", "confirmation_code")


def cancellation_counts(notices: DataFrame, flattened: DataFrame, events: DataFrame) -> DataFrame:
    """For each cancelled code, the live pages to archive and the distinct events to delete."""
    codes = notices.select("confirmation_code").distinct()
    archived = flattened.where(~F.col("archived")).groupBy("confirmation_code").agg(F.count(F.lit(1)).alias("pages"))
    doomed = events.distinct().groupBy("summary").agg(F.count(F.lit(1)).alias("events"))
    deleted = _cancelled_summaries(notices, events).join(doomed, "summary").groupBy("confirmation_code").agg(F.sum("events").alias("events"))
    joined = codes.join(archived, "confirmation_code", "left").join(deleted, "confirmation_code", "left")
    return joined.select(
        "confirmation_code", F.coalesce("pages", F.lit(0)).alias("archived_pages"), F.coalesce("events", F.lit(0)).alias("deleted_events")
    )


def events_after(notices: DataFrame, events: DataFrame) -> DataFrame:
    """The event table without the events of cancelled stays; all other rows stay as they are."""
    return events.join(_cancelled_summaries(notices, events).select("summary").distinct(), "summary", "left_anti").select(*events.columns)


def acknowledged_mail(notices: DataFrame, messages: DataFrame) -> DataFrame:
    """The mail table with UNREAD removed from the notices."""
    done = notices.select(F.col("message_id").alias("id"), F.lit(True).alias("_done"))
    labels = F.when(F.col("_done"), F.array_remove("labelIds", mail.UNREAD)).otherwise(F.col("labelIds"))
    return messages.join(done, "id", "left").withColumn("labelIds", labels).select(*messages.columns)
