"""Eight hand-made deliveries with known results (all values made up).

They cover: two currencies added together, a sale on Dec 31 arriving on
Jan 1, two messages in the same millisecond, a repeated id, a refund on a
leap day, a second January, and a sale arriving a year late.
"""

import datetime as dt

from messages import payload, record

UTC = dt.timezone.utc

# (offset, message time, id, category, amount, currency, transaction date)
DELIVERIES = [
    (0, "2023-12-31 23:59:58", "t1", "electronic", 100.00, "USD", "2023-12-31T10:00:00.000Z"),
    (1, "2023-12-31 23:59:59", "t2", "fashion", 20.25, "GBP", "2023-12-31T23:59:58.000Z"),
    (2, "2024-01-01 00:00:01", "t3", "electronic", 10.50, "USD", "2023-12-31T23:59:59.999Z"),
    (3, "2024-01-01 09:00:00", "t4", "grocery", 4.00, "USD", "2024-01-01T08:59:00.000Z"),
    (4, "2024-01-01 09:00:00", "t2", "fashion", 40.50, "GBP", "2023-12-31T23:59:58.000Z"),
    (5, "2024-02-29 12:00:00", "t5", "grocery", -2.00, "USD", "2024-02-29T11:59:00.000Z"),
    (6, "2025-01-15 08:00:00", "t6", "electronic", 8.00, "USD", "2025-01-15T07:59:00.000Z"),
    (7, "2025-01-15 08:00:01", "t7", "fashion", 1.00, "USD", "2024-01-01T00:00:00.000Z"),
]


def golden_records(offsets=range(8)):
    rows = []
    for offset, ts, tx_id, category, amount, currency, date in DELIVERIES:
        if offset in offsets:
            when = dt.datetime.fromisoformat(ts).replace(tzinfo=UTC)
            value = payload(transactionId=tx_id, productCategory=category, totalAmount=amount,
                            currency=currency, transactionDate=date)
            rows.append(record(value, offset, ts=when))
    return rows
