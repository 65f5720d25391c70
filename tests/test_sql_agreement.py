"""Each batch query agrees with its SQL restatement run by DuckDB."""

import pytest

from compare import compare, data_dir
from shopstream.plans import batch, batch_sql, jobs

BATCH_QUERIES = sorted(name[:-4].lower() for name in dir(batch_sql)
                       if name.endswith("_SQL") and not name.startswith("UPSERT"))
UPSERT_QUERIES = sorted(name[:-4].lower() for name in dir(batch_sql) if name.startswith("UPSERT"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_query(spark, scale, name):
    tables = data_dir(scale)
    problems = compare(getattr(batch, name)(spark, tables), tables,
                       getattr(batch_sql, f"{name.upper()}_SQL"))
    assert problems == []


@pytest.mark.parametrize("name", UPSERT_QUERIES)
def test_upsert(spark, name):
    tables = data_dir("odd")
    problems = compare(getattr(jobs, name)(spark, tables), tables,
                       getattr(batch_sql, f"{name.upper()}_SQL"))
    assert problems == []
