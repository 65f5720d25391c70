"""What the whole jobs leave in their tables, restated in SQL (DuckDB dialect).

A job's keyed table after a run from the earliest offset equals the batch
upsert of the same load onto the stored table, so the statements are shared
with the batch upserts.
"""

from shopstream.plans.batch_sql import (
    CLASSIFIED_CTE, UPSERT_CATEGORY_SALES_SQL, UPSERT_DAY_SALES_SQL, UPSERT_MONTH_SALES_SQL,
    UPSERT_TRANSACTIONS_SQL, _COLUMNS, _FIELDS)

FACT_TABLE_JOB_SQL = UPSERT_TRANSACTIONS_SQL
CATEGORY_SALES_JOB_SQL = UPSERT_CATEGORY_SALES_SQL
DAY_SALES_JOB_SQL = UPSERT_DAY_SALES_SQL
MONTH_SALES_JOB_SQL = UPSERT_MONTH_SALES_SQL

_FACT_COLUMNS = ", ".join(
    c if c != "transaction_date" else "timezone('UTC', transaction_date) AS transaction_date"
    for _, c in _FIELDS)

# The transaction table after loading only what group sales-ingest has not
# consumed: accepted messages at or after the committed offset of their
# partition (from the earliest where nothing is committed), latest per id.
RESUME_JOB_SQL = CLASSIFIED_CTE.replace(
    "FROM classified WHERE status = 'accepted'",
    """FROM classified c WHERE status = 'accepted' AND NOT EXISTS (
    SELECT 1 FROM (SELECT "partition" AS p, max(committed_offset) AS o FROM consumer_offsets
                   WHERE group_id = 'sales-ingest' AND topic = 'shop_transactions' GROUP BY 1) k
    WHERE k.p = c."partition" AND k.o IS NOT NULL AND c."offset" < k.o)""") + f"""SELECT {_COLUMNS} FROM latest
UNION ALL
SELECT {_FACT_COLUMNS}
FROM tx_facts f WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.transaction_id = f.transaction_id)"""

_SALE_DATE = "CAST(coalesce(transaction_date, message_ts) AS DATE)"

# Row count of every output of the deployed job: each keyed table holds the
# union of its stored keys and the keys the topic brings.
FANOUT_JOB_SQL = CLASSIFIED_CTE + f"""SELECT 'transactions' AS output, (SELECT count(*) FROM (
    SELECT transaction_id FROM latest UNION SELECT transaction_id FROM tx_facts)) AS row_count
UNION ALL SELECT 'sales_per_category', (SELECT count(*) FROM (
    SELECT {_SALE_DATE} AS d, product_category AS c FROM accepted
    UNION SELECT transaction_date, category FROM prior_category_sales))
UNION ALL SELECT 'sales_per_day', (SELECT count(*) FROM (
    SELECT {_SALE_DATE} AS d FROM accepted UNION SELECT transaction_date FROM prior_day_sales))
UNION ALL SELECT 'sales_per_month', (SELECT count(*) FROM (
    SELECT CAST(year({_SALE_DATE}) AS INTEGER) AS y, CAST(month({_SALE_DATE}) AS INTEGER) AS m FROM accepted
    UNION SELECT year, month FROM prior_month_sales))
UNION ALL SELECT 'index_transactions', (SELECT count(*) FROM (
    SELECT transaction_id FROM latest UNION SELECT doc_id FROM tx_documents))
UNION ALL SELECT 'rejected_messages', (SELECT count(*) FROM classified WHERE status = 'rejected')"""

REPLAY_JOB_SQL = FANOUT_JOB_SQL

PRODUCT_HISTORY_JOB_SQL = CLASSIFIED_CTE + """, compared AS (
  SELECT *, (product_name, product_category, product_brand, product_price) AS attributes,
    lag((product_name, product_category, product_brand, product_price)) OVER arrival AS earlier,
    row_number() OVER arrival AS place
  FROM accepted WHERE product_id IS NOT NULL
  WINDOW arrival AS (PARTITION BY product_id ORDER BY message_ts, "partition", "offset")
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE place = 1 OR attributes IS DISTINCT FROM earlier)
    OVER (PARTITION BY product_id ORDER BY place) AS version
  FROM compared
)
SELECT product_id, version, any_value(product_name) AS product_name, any_value(product_category) AS product_category,
  any_value(product_brand) AS product_brand, any_value(product_price) AS product_price, min(message_ts) AS valid_from,
  lead(min(message_ts)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, count(*) AS messages
FROM numbered GROUP BY product_id, version"""
