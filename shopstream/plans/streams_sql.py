"""Final tables of the streaming queries, restated in SQL (DuckDB dialect).

A stream that reads the whole topic in any split into micro-batches ends
with the table the batch query computes over the whole topic.
"""

from shopstream.plans.batch_sql import (
    _MONEY, _SALE_TS, CATEGORY_TOTALS_SQL, CLASSIFIED_CTE, REJECTED_MESSAGES_SQL, CUMULATIVE_CATEGORY_SALES_SQL, DECODE_TRANSACTIONS_SQL,
    RUNNING_CATEGORY_TOTALS_SQL, SALES_PER_DAY_SQL, SALES_PER_MONTH_OF_YEAR_SQL, SALES_PER_MONTH_SQL,
    UPSERT_TRANSACTIONS_SQL)

STREAM_INGEST_WITH_QUARANTINE_SQL = DECODE_TRANSACTIONS_SQL
STREAM_FACT_UPSERT_SQL = UPSERT_TRANSACTIONS_SQL
STREAM_CATEGORY_TOTALS_SQL = CATEGORY_TOTALS_SQL
STREAM_DAY_TOTALS_SQL = SALES_PER_DAY_SQL
STREAM_MONTH_TOTALS_SQL = SALES_PER_MONTH_SQL
STREAM_MONTH_OF_YEAR_TOTALS_SQL = SALES_PER_MONTH_OF_YEAR_SQL
STREAM_RUNNING_CATEGORY_TOTALS_SQL = RUNNING_CATEGORY_TOTALS_SQL
STREAM_CUMULATIVE_CATEGORY_SALES_SQL = CUMULATIVE_CATEGORY_SALES_SQL
RESTART_CATEGORY_TOTALS_STREAM_SQL = CATEGORY_TOTALS_SQL
STREAM_QUARANTINE_SQL = REJECTED_MESSAGES_SQL

STREAM_FINAL_DAY_SALES_SQL = CLASSIFIED_CTE + f""", sold AS (
  SELECT *, CAST({_SALE_TS} AS DATE) AS sale_date FROM accepted),
timed AS (
  SELECT *, CAST(sale_date AS TIMESTAMP) + INTERVAL 48 HOURS AS closes, max(message_ts) OVER () AS latest FROM sold)
SELECT sale_date AS transaction_date, {_MONEY} AS total_sales, count(*) AS messages
FROM timed WHERE message_ts <= closes AND closes < latest GROUP BY 1"""
