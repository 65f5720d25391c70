"""The batch queries restated in plain SQL (DuckDB dialect), over views named
after the input tables.

They are an independent statement of what each query returns, used by the
tests to check the Spark plans against a second engine.  Times are returned
as naive UTC timestamps.
"""

_FIELDS = [
    ("transactionId", "transaction_id"), ("productId", "product_id"),
    ("productName", "product_name"), ("productCategory", "product_category"),
    ("productPrice", "product_price"), ("productQuantity", "product_quantity"),
    ("productBrand", "product_brand"), ("totalAmount", "total_amount"),
    ("currency", "currency"), ("customerId", "customer_id"),
    ("transactionDate", "transaction_date"), ("paymentMethod", "payment_method"),
]
_STRINGS = ["transaction_id", "product_id", "product_name", "product_category",
            "product_brand", "currency", "customer_id", "payment_method"]
_KEY_LIST = ", ".join(f"'{j}'" for j, _ in _FIELDS)
_RAW = ",\n    ".join(f"json_extract_string(j, '$.{j}') AS r_{c}" for j, c in _FIELDS)
_LONGEST = "greatest(" + ", ".join(f"coalesce(length(r_{c}), 0)" for c in _STRINGS) + ")"
_COLUMNS = ", ".join(c for _, c in _FIELDS)


def _typed_fields(source: str, date_rule: str) -> str:
    """SQL turning raw field texts of ``source`` (with column j) into typed values."""
    return f"""raw AS (
  SELECT *,
    {_RAW},
    json_keys(j) AS field_names
  FROM {source}
),
typed AS (
  SELECT *,
    TRY_CAST(r_product_price AS DOUBLE) AS d_price,
    TRY_CAST(trunc(TRY_CAST(r_product_quantity AS DOUBLE)) AS INTEGER) AS d_quantity,
    TRY_CAST(r_total_amount AS DOUBLE) AS d_amount,
    {date_rule} AS d_date
  FROM raw
),
checked AS (
  SELECT *, CASE
    WHEN NOT list_has_all([{_KEY_LIST}], field_names) THEN 'unknown field'
    WHEN r_transaction_id IS NULL THEN 'missing transactionId'
    WHEN r_product_category IS NULL THEN 'missing productCategory'
    WHEN {_LONGEST} > 255 THEN 'string longer than 255 characters'
    WHEN r_product_price IS NOT NULL AND (d_price IS NULL OR isnan(d_price) OR abs(d_price) >= 1e16) THEN 'bad productPrice'
    WHEN r_product_quantity IS NOT NULL AND d_quantity IS NULL THEN 'bad productQuantity'
    WHEN r_total_amount IS NOT NULL AND (d_amount IS NULL OR isnan(d_amount) OR abs(d_amount) >= 1e16) THEN 'bad totalAmount'
    WHEN r_transaction_date IS NOT NULL AND d_date IS NULL THEN 'bad transactionDate'
  END AS field_reason
  FROM typed
)"""


_MESSAGE_DATE_RULE = r"""CASE
      WHEN regexp_full_match(r_transaction_date, '-?[0-9]{1,15}') THEN
        CASE WHEN TRY_CAST(r_transaction_date AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
             THEN epoch_ms(TRY_CAST(r_transaction_date AS BIGINT)) END
      WHEN regexp_full_match(r_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
        THEN date_trunc('millisecond', timezone('UTC', TRY_CAST(r_transaction_date AS TIMESTAMPTZ)))
      WHEN regexp_full_match(r_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?')
        OR regexp_full_match(r_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        OR regexp_full_match(r_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN date_trunc('millisecond', TRY_CAST(r_transaction_date AS TIMESTAMP))
    END"""

_DOCUMENT_DATE_RULE = r"""CASE
      WHEN regexp_full_match(r_transaction_date, '-?[0-9]{1,15}') THEN
        CASE WHEN TRY_CAST(r_transaction_date AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
             THEN epoch_ms(TRY_CAST(r_transaction_date AS BIGINT)) END
    END"""

_TYPED_SELECT = f"""r_transaction_id AS transaction_id, r_product_id AS product_id,
    r_product_name AS product_name, r_product_category AS product_category,
    coalesce(d_price, 0.0) AS product_price, coalesce(d_quantity, 0) AS product_quantity,
    r_product_brand AS product_brand, coalesce(d_amount, 0.0) AS total_amount,
    r_currency AS currency, r_customer_id AS customer_id, d_date AS transaction_date,
    r_payment_method AS payment_method"""

SCAN_TOPIC_SQL = """SELECT "partition", "offset", timezone('UTC', "timestamp") AS message_ts,
       CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS key_text,
       CASE WHEN "value" IS NULL THEN NULL ELSE decode("value") END AS value_text
FROM tx_messages WHERE topic = 'shop_transactions'"""

# All messages with their decoding status and reason; the base of every
# query over accepted transactions.
CLASSIFIED_CTE = f"""WITH scan AS (
  {SCAN_TOPIC_SQL}
),
objects AS (
  SELECT *, CASE WHEN json_valid(value_text) AND json_type(value_text) = 'OBJECT'
                 THEN value_text END AS j
  FROM scan
),
{_typed_fields("objects", _MESSAGE_DATE_RULE)},
classified AS (
  SELECT *, CASE
      WHEN value_text IS NULL THEN 'null payload'
      WHEN regexp_full_match(value_text, '\\s*null\\s*') THEN NULL
      WHEN j IS NULL THEN 'not a JSON object'
      ELSE field_reason END AS reason,
    CASE WHEN value_text IS NOT NULL AND regexp_full_match(value_text, '\\s*null\\s*') THEN 'skipped'
         WHEN value_text IS NULL OR j IS NULL OR field_reason IS NOT NULL THEN 'rejected'
         ELSE 'accepted' END AS status
  FROM checked
),
accepted AS (
  SELECT {_TYPED_SELECT}, "partition", "offset", message_ts
  FROM classified WHERE status = 'accepted'
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY message_ts DESC, "partition" DESC, "offset" DESC) AS rn
    FROM accepted) WHERE rn = 1
)
"""

DECODE_TRANSACTIONS_SQL = CLASSIFIED_CTE + "SELECT * FROM accepted"

REJECTED_MESSAGES_SQL = CLASSIFIED_CTE + """SELECT "partition", "offset", message_ts, value_text, reason
FROM classified WHERE status = 'rejected'"""

LATEST_TRANSACTIONS_SQL = CLASSIFIED_CTE + f"""SELECT {_COLUMNS}, "partition", "offset", message_ts
FROM latest"""

TRANSACTION_VERSIONS_SQL = CLASSIFIED_CTE + """SELECT transaction_id, count(*) AS messages,
  count(DISTINCT (product_id, product_name, product_category, product_price, product_quantity,
                  product_brand, total_amount, currency, customer_id, transaction_date,
                  payment_method)) AS versions,
  min(message_ts) AS first_ts, max(message_ts) AS last_ts,
  count(DISTINCT total_amount) > 1 AS amount_changed
FROM accepted GROUP BY transaction_id HAVING count(*) >= 2"""

REJECT_RATE_PER_DAY_SQL = CLASSIFIED_CTE + """SELECT CAST(message_ts AS DATE) AS message_date,
  count(*) AS messages,
  count(*) FILTER (WHERE status = 'accepted') AS accepted,
  count(*) FILTER (WHERE status = 'rejected') AS rejected,
  count(*) FILTER (WHERE status = 'skipped') AS skipped,
  CAST(count(*) FILTER (WHERE status = 'rejected') AS DOUBLE) / count(*) AS reject_share
FROM classified GROUP BY 1"""

CONSUMER_LAG_SQL = """WITH committed AS (
  SELECT group_id, "partition", max(committed_offset) AS committed_offset
  FROM consumer_offsets WHERE topic = 'shop_transactions' GROUP BY 1, 2
),
groups AS (SELECT DISTINCT group_id FROM consumer_offsets WHERE topic = 'shop_transactions'),
msgs AS (SELECT "partition", "offset" FROM tx_messages WHERE topic = 'shop_transactions'),
parts AS (SELECT "partition", max("offset") + 1 AS end_offset FROM msgs GROUP BY 1)
SELECT g.group_id, p."partition", c.committed_offset, p.end_offset,
  (SELECT count(*) FROM msgs m WHERE m."partition" = p."partition"
     AND (c.committed_offset IS NULL OR m."offset" >= c.committed_offset)) AS lag
FROM groups g, parts p
LEFT JOIN committed c ON c.group_id = g.group_id AND c."partition" = p."partition\""""

_MONEY = "CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)"
_SALE_TS = "coalesce(transaction_date, message_ts)"

CATEGORY_TOTALS_SQL = CLASSIFIED_CTE + f"""SELECT product_category AS category, {_MONEY} AS total_sales
FROM accepted GROUP BY 1"""


def _cumulative(time_expr: str) -> str:
    return CLASSIFIED_CTE + f""", daily AS (
  SELECT CAST({time_expr} AS DATE) AS transaction_date, product_category AS category,
         sum(CAST(total_amount AS DECIMAL(18,2))) AS day_sum
  FROM accepted GROUP BY 1, 2
)
SELECT transaction_date, category, CAST(day_sum AS DOUBLE) AS day_sales,
  CAST(sum(day_sum) OVER (PARTITION BY category ORDER BY transaction_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS total_sales
FROM daily"""


CUMULATIVE_CATEGORY_SALES_SQL = _cumulative(_SALE_TS)
CUMULATIVE_CATEGORY_SALES_BY_ARRIVAL_SQL = _cumulative("message_ts")

SALES_PER_DAY_SQL = CLASSIFIED_CTE + f"""SELECT CAST({_SALE_TS} AS DATE) AS transaction_date,
  {_MONEY} AS total_sales FROM accepted GROUP BY 1"""
SALES_PER_CURRENCY_SQL = CLASSIFIED_CTE + f"""SELECT CAST({_SALE_TS} AS DATE) AS transaction_date,
  upper(trim(currency)) AS currency, {_MONEY} AS total_sales, count(*) AS transactions
FROM accepted GROUP BY 1, 2"""
SALES_PER_ARRIVAL_DAY_SQL = CLASSIFIED_CTE + f"""SELECT CAST(message_ts AS DATE) AS transaction_date,
  {_MONEY} AS total_sales FROM accepted GROUP BY 1"""
SALES_PER_MONTH_SQL = CLASSIFIED_CTE + f"""SELECT CAST(year({_SALE_TS}) AS INTEGER) AS year,
  CAST(month({_SALE_TS}) AS INTEGER) AS month, {_MONEY} AS total_sales FROM accepted GROUP BY 1, 2"""
SALES_PER_ARRIVAL_MONTH_SQL = CLASSIFIED_CTE + f"""SELECT CAST(year(message_ts) AS INTEGER) AS year,
  CAST(month(message_ts) AS INTEGER) AS month, {_MONEY} AS total_sales FROM accepted GROUP BY 1, 2"""


def _month_of_year(time_expr: str) -> str:
    return CLASSIFIED_CTE + f"""SELECT
  CAST(arg_min(year({time_expr}), (message_ts, "partition", "offset")) AS INTEGER) AS first_year,
  CAST(month({time_expr}) AS INTEGER) AS month, {_MONEY} AS total_sales
FROM accepted GROUP BY 2"""


SALES_PER_MONTH_OF_YEAR_SQL = _month_of_year(_SALE_TS)
SALES_PER_MONTH_OF_YEAR_BY_ARRIVAL_SQL = _month_of_year("message_ts")


def _running(keys: list[tuple[str, str]]) -> str:
    key_select = ", ".join(f"{expr} AS {name}" for expr, name in keys)
    key_names = ", ".join(name for _, name in keys)
    return CLASSIFIED_CTE + f"""SELECT "partition", "offset", {key_names},
  CAST(sum(amount) OVER (PARTITION BY {key_names} ORDER BY message_ts, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM (SELECT "partition", "offset", message_ts, {key_select},
             CAST(total_amount AS DECIMAL(18,2)) AS amount FROM accepted)"""


RUNNING_CATEGORY_TOTALS_SQL = _running([("product_category", "category")])
RUNNING_DAY_TOTALS_SQL = _running([(f"CAST({_SALE_TS} AS DATE)", "transaction_date")])
RUNNING_MONTH_TOTALS_SQL = _running([(f"CAST(year({_SALE_TS}) AS INTEGER)", "year"),
                                     (f"CAST(month({_SALE_TS}) AS INTEGER)", "month")])

DEDUP_CATEGORY_TOTALS_SQL = CLASSIFIED_CTE + f"""SELECT product_category AS category, {_MONEY} AS total_sales
FROM latest GROUP BY 1"""
DEDUP_SALES_PER_DAY_SQL = CLASSIFIED_CTE + f"""SELECT CAST({_SALE_TS} AS DATE) AS transaction_date,
  {_MONEY} AS total_sales FROM latest GROUP BY 1"""
DEDUP_SALES_PER_MONTH_SQL = CLASSIFIED_CTE + f"""SELECT CAST(year({_SALE_TS}) AS INTEGER) AS year,
  CAST(month({_SALE_TS}) AS INTEGER) AS month, {_MONEY} AS total_sales FROM latest GROUP BY 1, 2"""

DUPLICATE_SALES_IMPACT_SQL = CLASSIFIED_CTE + f""", s AS (
  SELECT product_category AS category, {_MONEY} AS t FROM accepted GROUP BY 1),
d AS (SELECT product_category AS category, {_MONEY} AS t FROM latest GROUP BY 1)
SELECT coalesce(s.category, d.category) AS category, coalesce(s.t, 0.0) AS stream_total,
  coalesce(d.t, 0.0) AS dedup_total, coalesce(s.t, 0.0) - coalesce(d.t, 0.0) AS overcount
FROM s FULL JOIN d ON s.category = d.category"""


def _reconcile(stored: str, computed_sql_body: str, keys: list[str]) -> str:
    on = " AND ".join(f"s.{k} = c.{k}" for k in keys)
    key_out = ", ".join(f"coalesce(s.{k}, c.{k}) AS {k}" for k in keys)
    key_list = ", ".join(keys)
    return CLASSIFIED_CTE + f""", computed AS (
{computed_sql_body}
),
stored AS (SELECT {key_list}, first(total_sales) AS total_sales FROM {stored} GROUP BY ALL)
SELECT {key_out}, s.total_sales AS stored_total, c.total_sales AS computed_total
FROM stored s FULL JOIN computed c ON {on}
WHERE s.total_sales IS NULL OR c.total_sales IS NULL
   OR abs(s.total_sales - c.total_sales) > 0.005"""


_DAY_BODY = f"""  SELECT CAST({_SALE_TS} AS DATE) AS transaction_date, {_MONEY} AS total_sales
  FROM accepted GROUP BY 1"""
_MONTH_BODY = f"""  SELECT CAST(year({_SALE_TS}) AS INTEGER) AS year, CAST(month({_SALE_TS}) AS INTEGER) AS month,
         {_MONEY} AS total_sales FROM accepted GROUP BY 1, 2"""
_CUMULATIVE_BODY = f"""  SELECT transaction_date, category, CAST(day_sum AS DOUBLE) AS day_sales,
    CAST(sum(day_sum) OVER (PARTITION BY category ORDER BY transaction_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS total_sales
  FROM (SELECT CAST({_SALE_TS} AS DATE) AS transaction_date, product_category AS category,
               sum(CAST(total_amount AS DECIMAL(18,2))) AS day_sum
        FROM accepted GROUP BY 1, 2)"""

RECONCILE_DAY_SALES_SQL = _reconcile("prior_day_sales", _DAY_BODY, ["transaction_date"])
RECONCILE_MONTH_SALES_SQL = _reconcile("prior_month_sales", _MONTH_BODY, ["year", "month"])
RECONCILE_CATEGORY_SALES_SQL = _reconcile("prior_category_sales", _CUMULATIVE_BODY,
                                          ["transaction_date", "category"])

# Keyed tables after an upsert: stored rows whose key the load lacks, plus the load.
UPSERT_TRANSACTIONS_SQL = CLASSIFIED_CTE + f"""SELECT {_COLUMNS} FROM latest
UNION ALL
SELECT {", ".join(c if c != "transaction_date" else "timezone('UTC', transaction_date) AS transaction_date" for _, c in _FIELDS)}
FROM tx_facts f WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.transaction_id = f.transaction_id)"""

UPSERT_DAY_SALES_SQL = CLASSIFIED_CTE + f""", computed AS (
{_DAY_BODY}
)
SELECT transaction_date, total_sales FROM computed
UNION ALL
SELECT DISTINCT transaction_date, total_sales FROM prior_day_sales p
WHERE NOT EXISTS (SELECT 1 FROM computed c WHERE c.transaction_date = p.transaction_date)"""

UPSERT_MONTH_SALES_SQL = CLASSIFIED_CTE + f""", computed AS (
{_MONTH_BODY}
)
SELECT year, month, total_sales FROM computed
UNION ALL
SELECT DISTINCT year, month, total_sales FROM prior_month_sales p
WHERE NOT EXISTS (SELECT 1 FROM computed c WHERE c.year = p.year AND c.month = p.month)"""

UPSERT_CATEGORY_SALES_SQL = CLASSIFIED_CTE + f""", computed AS (
{_CUMULATIVE_BODY}
)
SELECT transaction_date, category, total_sales, day_sales FROM computed
UNION ALL
SELECT DISTINCT transaction_date, category, total_sales, CAST(NULL AS DOUBLE) AS day_sales
FROM prior_category_sales p
WHERE NOT EXISTS (SELECT 1 FROM computed c
                  WHERE c.transaction_date = p.transaction_date AND c.category = p.category)"""

# Documents: the index read back into transactions, and dashboard breakdowns.
_DOC_OBJECTS = """SELECT doc_id, CASE WHEN json_valid(source) AND json_type(source) = 'OBJECT'
                           THEN source END AS j FROM tx_documents"""

DOCUMENTS_TO_TRANSACTIONS_SQL = f"""WITH objects AS (
  {_DOC_OBJECTS}
),
{_typed_fields("objects", _DOCUMENT_DATE_RULE)}
SELECT doc_id, {_TYPED_SELECT}
FROM checked
WHERE j IS NOT NULL AND field_reason IS NULL
  AND list_has_all(field_names, [{_KEY_LIST}])
  AND (r_transaction_date IS NULL OR regexp_full_match(r_transaction_date, '-?[0-9]+'))"""

SEARCH_ALL_DOCUMENTS_SQL = """SELECT doc_id, source, (SELECT count(*) FROM tx_documents) AS total_hits
FROM tx_documents ORDER BY doc_id LIMIT 10"""

_DASHBOARD = """SELECT json_extract_string(source, '$.productCategory') AS category,
    coalesce(CAST(TRY_CAST(json_extract_string(source, '$.totalAmount') AS DOUBLE) AS DECIMAL(18,2)), 0) AS amount,
    json_extract_string(source, '$.transactionDate') AS date_text
  FROM tx_documents WHERE json_valid(source) AND json_type(source) = 'OBJECT'"""

INDEX_CATEGORY_COUNTS_SQL = f"""SELECT category, count(*) AS doc_count, CAST(sum(amount) AS DOUBLE) AS total_sales
FROM ({_DASHBOARD}) WHERE category IS NOT NULL GROUP BY 1"""

INDEX_DAILY_HISTOGRAM_SQL = f"""SELECT CAST(epoch_ms(CAST(date_text AS BIGINT)) AS DATE) AS day, count(*) AS doc_count,
  CAST(sum(amount) AS DOUBLE) AS total_sales
FROM ({_DASHBOARD}) WHERE regexp_full_match(date_text, '-?[0-9]{{1,15}}') GROUP BY 1"""

LATENESS_SHARE_PER_DAY_SQL = CLASSIFIED_CTE + """SELECT CAST(message_ts AS DATE) AS message_date, count(*) AS messages,
  count(*) FILTER (WHERE message_ts > transaction_date + INTERVAL 24 HOUR) AS late,
  count(*) FILTER (WHERE message_ts > transaction_date + INTERVAL 24 HOUR) / count(*) AS late_share
FROM accepted WHERE transaction_date IS NOT NULL GROUP BY 1"""

AMOUNT_MISMATCHES_SQL = CLASSIFIED_CTE + """SELECT transaction_id, product_price, product_quantity, total_amount,
  product_price * product_quantity AS expected_amount
FROM latest WHERE round(abs(abs(total_amount) - abs(product_price * product_quantity)), 6) > 0.005"""

CUSTOMER_RETENTION_SQL = CLASSIFIED_CTE + """, purchases AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', coalesce(transaction_date, message_ts)) AS DATE) AS month
  FROM latest WHERE customer_id IS NOT NULL AND total_amount > 0
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM purchases GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_after, cohort_size,
  count(*) AS customers, count(*) / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3"""

TOP_PRODUCTS_PER_MONTH_SQL = CLASSIFIED_CTE + """, totals AS (
  SELECT year(coalesce(transaction_date, message_ts)) AS year, month(coalesce(transaction_date, message_ts)) AS month,
    product_id, sum(CAST(total_amount AS DECIMAL(18, 2))) AS total
  FROM latest WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, month, rank() OVER (PARTITION BY year, month ORDER BY total DESC) AS rank, product_id,
  CAST(total AS DOUBLE) AS total_sales
FROM totals QUALIFY rank <= 10"""

# For each month, the last message of every id before the month's end, found anew.
MONTH_CLOSE_RESTATEMENT_SQL = CLASSIFIED_CTE + """, dated AS (
  SELECT *, date_trunc('month', coalesce(transaction_date, message_ts)) AS sale_month FROM accepted
),
at_close AS (
  SELECT m.sale_month AS closed, transaction_id, arg_max(d.sale_month, (message_ts, "partition", "offset")) AS sale_month,
    arg_max(CAST(total_amount AS DECIMAL(18, 2)), (message_ts, "partition", "offset")) AS amount
  FROM (SELECT DISTINCT sale_month FROM dated) m JOIN dated d ON d.message_ts < m.sale_month + INTERVAL 1 MONTH
  GROUP BY 1, 2
),
closed AS (SELECT sale_month, sum(amount) AS total FROM at_close WHERE closed = sale_month GROUP BY 1),
current AS (
  SELECT date_trunc('month', coalesce(transaction_date, message_ts)) AS sale_month,
    sum(CAST(total_amount AS DECIMAL(18, 2))) AS total
  FROM latest GROUP BY 1
)
SELECT year(sale_month) AS year, month(sale_month) AS month, CAST(coalesce(c.total, 0) AS DOUBLE) AS sales_at_close,
  CAST(coalesce(n.total, 0) AS DOUBLE) AS sales_now, CAST(coalesce(n.total, 0) - coalesce(c.total, 0) AS DOUBLE) AS change
FROM closed c FULL JOIN current n USING (sale_month)"""
