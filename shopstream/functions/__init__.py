"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from shopstream.functions.money import cents, money_sum, to_money
from shopstream.functions.dates import (
    arrival_date, ingest_time, iso_second_text, readable_date_text, sale_date, sale_time,
    timestamp_line_text)

__all__ = [
    "cents", "money_sum", "to_money", "arrival_date", "ingest_time", "sale_date", "sale_time",
    "iso_second_text", "readable_date_text", "timestamp_line_text",
]
