"""Exact money arithmetic.

Amounts arrive as doubles.  Each is rounded half-up to cents as a decimal,
sums stay decimal through every step, and only the final total becomes a
double again, so a total does not depend on the order rows were added in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One amount in cents: decimal(18, 2) holds every accepted amount (below 1e16).
AMOUNT_TYPE = "decimal(18,2)"


def cents(amount: Column | str) -> Column:
    """An amount rounded half-up to cents, as an exact decimal."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.cast(AMOUNT_TYPE)


def to_money(total: Column | str) -> Column:
    """A decimal total returned as a double."""
    col = F.col(total) if isinstance(total, str) else total
    return col.cast("double")


def money_sum(amount: Column | str) -> Column:
    """Aggregate: exact sum of amounts rounded to cents, returned as a double."""
    return to_money(F.sum(cents(amount)))
