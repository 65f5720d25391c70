"""Batched relational upserts, checked against a recording stand-in for a
DB-API connection (made up for the test; no database is involved)."""

import pytest

from shopstream.schema import TRANSACTION_SCHEMA
from shopstream.sinks.jdbc import create_table_sql, upsert_sql, write_partition


class RecordingConnection:
    def __init__(self, failures=0):
        self.failures = failures
        self.batches, self.commits, self.closed = [], 0, False

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        if self.failures:
            self.failures -= 1
            raise RuntimeError("connection reset")
        self.batches.append(list(rows))

    def commit(self):
        self.commits += 1

    def close(self):
        self.closed = True


def rows(n):
    return [{"k": i, "v": float(i)} for i in range(n)]


def test_statements():
    ddl = create_table_sql("transactions", TRANSACTION_SCHEMA, ["transaction_id"])
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS transactions (transaction_id VARCHAR(255),")
    assert ddl.endswith("payment_method VARCHAR(255), PRIMARY KEY (transaction_id))")
    sql = upsert_sql("t", ["k", "a", "b"], ["k"])
    assert sql == ("INSERT INTO t (k, a, b) VALUES (%s, %s, %s) "
                   "ON CONFLICT (k) DO UPDATE SET a = EXCLUDED.a, b = EXCLUDED.b")


def test_batches_of_at_most_batch_size():
    conn = RecordingConnection()
    n = write_partition(rows(2500), lambda: conn, "S", ["k", "v"], batch_size=1000,
                        flush_seconds=1e9)
    assert n == 2500 and [len(b) for b in conn.batches] == [1000, 1000, 500]
    assert conn.closed and conn.batches[0][0] == (0, 0.0)


def test_flush_interval():
    conn = RecordingConnection()
    ticks = iter(range(100))
    write_partition(rows(5), lambda: conn, "S", ["k", "v"], batch_size=1000, flush_seconds=2,
                    clock=lambda: next(ticks))
    assert sum(len(b) for b in conn.batches) == 5 and len(conn.batches) > 1


class LostConnection(RecordingConnection):
    """Fails at its first statement and then at everything, as a dead connection does."""

    def executemany(self, statement, rows):
        raise RuntimeError("connection reset")

    rollback = close = lambda self: self.executemany(None, None)


def test_retries_on_new_connections():
    last = RecordingConnection()
    connections = iter([LostConnection() for _ in range(5)] + [last])
    assert write_partition(rows(3), lambda: next(connections), "S", ["k", "v"], pause=lambda s: None) == 3
    assert len(last.batches) == 1 and last.commits == 1 and last.closed


def test_gives_up_after_max_retries():
    tried = []

    def connect():
        tried.append(RecordingConnection(failures=1))
        return tried[-1]

    with pytest.raises(RuntimeError):
        write_partition(rows(3), connect, "S", ["k", "v"], pause=lambda s: None)
    assert len(tried) == 6 and all(c.closed and not c.commits for c in tried)
