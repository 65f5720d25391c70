"""A plain-Python statement of the message rules, used to check the Spark decoder.

It reads one message at a time with the standard ``json`` module; it is
slow and only meant for small test inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

NAMES = ["transactionId", "productId", "productName", "productCategory", "productPrice",
         "productQuantity", "productBrand", "totalAmount", "currency", "customerId",
         "transactionDate", "paymentMethod"]
STRINGS = ["transactionId", "productId", "productName", "productCategory", "productBrand",
           "currency", "customerId", "paymentMethod"]

_DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
                   r"(Z|[+-]\d{2}(?::?\d{2})?)?| (\d{2}):(\d{2}):(\d{2}))?")
_EPOCH = dt.datetime(1970, 1, 1)


def _number(x):
    if x is None:
        return 0.0, True
    if isinstance(x, bool):
        return None, False
    if isinstance(x, str):
        if not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", x):
            return None, False
        x = float(x)
    return float(x), True


def _event_time(x):
    if x is None:
        return None, True
    if isinstance(x, bool) or isinstance(x, float):
        return None, False
    if isinstance(x, int) or (isinstance(x, str) and re.fullmatch(r"-?\d{1,19}", x)):
        ms = int(x)
        if abs(ms) > (2**63 - 1) // 1000:
            return None, False
        return _EPOCH + dt.timedelta(milliseconds=ms), True
    m = _DATE.fullmatch(x)
    if not m:
        return None, False
    y, mo, d = int(m[1]), int(m[2]), int(m[3])
    if m[9]:
        h, mi, s, frac, zone = int(m[9]), int(m[10]), int(m[11]), "", None
    elif m[4]:
        h, mi, s, frac, zone = int(m[4]), int(m[5]), int(m[6] or 0), m[7] or "", m[8]
    else:
        h = mi = s = 0
        frac, zone = "", None
    try:
        t = dt.datetime(y, mo, d, h, mi, s, int((frac + "000000")[:6]))
    except ValueError:
        return None, False
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
        t = t - sign * offset
    return t.replace(microsecond=t.microsecond // 1000 * 1000), True


def decode(value: bytes | None):
    """(status, transaction dict or None) for one raw message value."""
    if value is None:
        return "rejected", None
    text = value.decode("utf-8", errors="replace")
    if re.fullmatch(r"\s*null\s*", text):
        return "skipped", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "rejected", None
    if not isinstance(obj, dict) or any(k not in NAMES for k in obj):
        return "rejected", None
    if not isinstance(obj.get("transactionId"), str) or not isinstance(obj.get("productCategory"), str):
        return "rejected", None
    for name in STRINGS:
        v = obj.get(name)
        if v is not None and not isinstance(v, str):
            v = json.dumps(v)
        if v is not None and len(v) > 255:
            return "rejected", None
    price, ok_price = _number(obj.get("productPrice"))
    qty, ok_qty = _number(obj.get("productQuantity"))
    amount, ok_amount = _number(obj.get("totalAmount"))
    if not ok_price or math.isnan(price) or abs(price) >= 1e16:
        return "rejected", None
    if not ok_qty or math.isnan(qty) or math.isinf(qty) or not -2**31 <= math.trunc(qty) < 2**31:
        return "rejected", None
    if not ok_amount or math.isnan(amount) or abs(amount) >= 1e16:
        return "rejected", None
    when, ok_when = _event_time(obj.get("transactionDate"))
    if not ok_when:
        return "rejected", None
    row = {
        "transaction_id": obj["transactionId"], "product_id": obj.get("productId"),
        "product_name": obj.get("productName"), "product_category": obj["productCategory"],
        "product_price": price, "product_quantity": math.trunc(qty),
        "product_brand": obj.get("productBrand"), "total_amount": amount,
        "currency": obj.get("currency"), "customer_id": obj.get("customerId"),
        "transaction_date": when, "payment_method": obj.get("paymentMethod"),
    }
    return "accepted", row
