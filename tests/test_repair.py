"""Recovery of quarantined messages, against a plain version of the repairs."""

import json
import os
import re

import pytest

from compare import data_dir
from messages import messages_df, payload, record
from plain_decoder import NAMES, decode as plain_decode
from shopstream.operators.decode import classify_messages, rejected_messages
from shopstream.operators.latest import latest_transactions
from shopstream.operators.repair import repair_messages
from shopstream.plans import batch, jobs
from shopstream.schema import COLUMNS
from shopstream.session import ensure_utc, run_folder


def plain_repair(text):
    """The transaction of a rejected message text, or None."""
    class Pairs(list):
        pass

    try:
        found = json.loads(text, object_pairs_hook=Pairs)
    except (TypeError, ValueError):
        return None
    if isinstance(found, list) and not isinstance(found, Pairs) and len(found) == 1:
        found = found[0]
    if not isinstance(found, Pairs):
        return None
    meant = {name.lower(): name for name in NAMES}
    known = [(meant[name.lower()], value) for name, value in found if name.lower() in meant]
    if len(dict(known)) < len(known):
        return None
    fields = dict(known)
    date = re.fullmatch(r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", str(fields.get("transactionDate")))
    if date:
        fields["transactionDate"] = f"{date[3]}-{date[2]}-{date[1]} {date[4]}:00"
    return plain_decode(json.dumps(fields).encode())[1]


# Made-up messages, deliberately malformed.
@pytest.mark.parametrize("value, recovered", [
    (b"[" + payload() + b"]", True),
    (b" [ " + payload(transactionDate="31/12/2023 18:05", couponCode={"a": [1]}) + b" ]\n", True),
    (payload().replace(b"transactionId", b"TransactionID"), True),
    (payload(transactionDate="30/02/2024 10:00"), False),
    (payload()[:-1] + b',"TRANSACTIONID":"t2"}', False),
    (payload()[:-1] + b',"currency":"EUR","x":1}', False),
    (b"[" + payload() + b"," + payload() + b"]", False),
    (b"[[" + payload() + b"]]", False),
    (payload(transactionId=5, more=1), False),
    (payload(productPrice="dear", more=1), False),
    (b"{broken", False), (b"", False), (None, False), (b"[]", False), (b"[null]", False),
])
def test_repairs(spark, value, recovered):
    ensure_utc(spark)
    row = repair_messages(rejected_messages(classify_messages(messages_df(spark, [record(value, 3)])))).first()
    expected = plain_repair(value.decode() if value is not None else None)
    assert (row["recovered"], expected is not None) == (recovered, recovered)
    assert {c: row[c] for c in COLUMNS} == (expected or dict.fromkeys(COLUMNS))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_quarantined_message(spark, scale):
    rejected = batch.rejected(spark, data_dir(scale))
    texts = {(r["partition"], r["offset"]): r["value_text"] for r in rejected.collect()}
    found = {(r["partition"], r["offset"]): {c: r[c] for c in COLUMNS} if r["recovered"] else None for r in repair_messages(rejected).collect()}
    assert found == {place: plain_repair(text) for place, text in texts.items()}
    assert any(found.values()) and not all(found.values())


def test_recovered_transactions_take_their_place_in_order(spark):
    """The table ends as if the messages had been accepted at first; a second run finds nothing."""
    tables = data_dir("odd")
    root = run_folder(spark, "redrive")
    facts, quarantine = jobs.facts_table(spark, root, tables), jobs.quarantine_table(spark, f"{root}/bad").create_if_absent()
    facts.upsert(batch.latest(spark, tables))
    quarantine.upsert(batch.rejected(spark, tables))
    outcome = jobs.redrive(quarantine, facts, f"{root}/first")
    recovered = outcome.where("recovered")
    expected = jobs.facts_table(spark, os.path.join(root, "at_first"), tables)
    expected.upsert(latest_transactions(batch.accepted(spark, tables).unionByName(recovered.drop("recovered"))))
    once = facts.read()
    assert once.exceptAll(expected.read()).count() == expected.read().exceptAll(once).count() == 0
    assert quarantine.read().count() == outcome.where("NOT recovered").count() > 0
    assert jobs.redrive(quarantine, facts, f"{root}/second").where("recovered").count() == 0
    assert facts.read().exceptAll(once).count() == 0
