"""Time columns and date texts.

Sale time is the transaction's own date; where a message carries none, the
message time stands in.  Totals can also be dated by arrival: the
``arrival_*`` helpers use the message time rather than a wall clock, so
reruns give the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_time(tx_date: str = "transaction_date", message_ts: str = "message_ts") -> Column:
    """Transaction time, falling back to the message time where it is null."""
    return F.coalesce(F.col(tx_date), F.col(message_ts))


def sale_date(tx_date: str = "transaction_date", message_ts: str = "message_ts") -> Column:
    """UTC calendar date of the sale time."""
    return F.to_date(sale_time(tx_date, message_ts))


def arrival_date(message_ts: str = "message_ts") -> Column:
    """UTC calendar date of the message time."""
    return F.to_date(F.col(message_ts))


def ingest_time(clock: bool = False, message_ts: str = "message_ts") -> Column:
    """A processing-time stamp for dating totals by arrival.

    ``clock=True`` stamps the wall clock at processing (a rerun then dates
    everything to the rerun's day); the default
    uses the message time, which replays the same way every time.
    """
    return F.current_timestamp() if clock else F.col(message_ts)


def readable_date_text(ts: Column) -> Column:
    """Text like ``Tue Nov 14 22:13:20 UTC 2023`` (English names, UTC)."""
    return F.date_format(ts, "EEE MMM dd HH:mm:ss 'UTC' yyyy")


def iso_second_text(ts: Column) -> Column:
    """ISO text to the second without zone, like ``2023-11-14T22:13:20`` (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def timestamp_line_text(ts: Column) -> Column:
    """Text like ``2023-11-14 22:13:20.123``: the fraction keeps no trailing
    zeros but at least one digit (``...:20.0`` for a whole second)."""
    fraction = F.regexp_replace(F.date_format(ts, "SSS"), "0+$", "")
    fraction = F.when(fraction == "", F.lit("0")).otherwise(fraction)
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("."), fraction)
