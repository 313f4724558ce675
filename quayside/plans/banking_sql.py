"""Reference SQL (DuckDB dialect) stating what the banking queries return.

Each constant reads the source tables as views named ``transactions`` and
``currencies``; tests compare the Spark jobs with them.
"""

STAGED_TRANSACTIONS_CTE = """
staged AS (
    SELECT lower(operation_id) AS operation_id, account_number_from, account_number_to, currency_code,
           country, status, transaction_type, amount, transaction_dt
    FROM transactions
    WHERE regexp_full_match(operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      AND account_number_from IS NOT NULL AND account_number_to IS NOT NULL AND currency_code IS NOT NULL
      AND country IS NOT NULL AND status IS NOT NULL AND transaction_type IS NOT NULL
      AND amount IS NOT NULL AND transaction_dt IS NOT NULL
      AND length(country) <= 50 AND length(status) <= 20 AND length(transaction_type) <= 30
)"""

CONVERTED_CTE = STAGED_TRANSACTIONS_CTE + """,
rates AS (
    SELECT currency_code, CAST(date_update AS DATE) AS rate_day, currency_with_div AS rate
    FROM currencies
    WHERE currency_code_with = 420 AND date_update IS NOT NULL AND currency_code IS NOT NULL
),
conv AS (
    SELECT t.*, CAST(t.transaction_dt AS DATE) AS tx_day, r.rate,
           (CASE WHEN t.currency_code = 420 THEN CAST(t.amount AS DECIMAL(19,0))
                 ELSE CAST(t.amount AS DECIMAL(19,0)) * try_cast(r.rate AS DECIMAL(18,10)) END)
             * (CASE WHEN t.status = 'chargeback' THEN -1 ELSE 1 END) AS term
    FROM staged t
    LEFT JOIN rates r ON r.currency_code = t.currency_code AND r.rate_day = CAST(t.transaction_dt AS DATE)
    WHERE t.status IN ('done', 'chargeback') AND t.account_number_from > 0
)"""

_METRICS_SELECT = """
    SELECT tx_day + 1 AS date_update, currency_code AS currency_from,
           CAST(SUM(term) AS DOUBLE) AS amount_total,
           COUNT(DISTINCT operation_id || CAST(account_number_from AS VARCHAR) || CAST(account_number_to AS VARCHAR)) AS cnt_transactions,
           COUNT(DISTINCT operation_id || CAST(account_number_from AS VARCHAR) || CAST(account_number_to AS VARCHAR))
             / COUNT(DISTINCT account_number_from) AS avg_transactions_per_account,
           COUNT(DISTINCT account_number_from) AS cnt_accounts_make_transactions
    FROM conv"""

GLOBAL_METRICS_BACKFILL_SQL = "WITH " + CONVERTED_CTE + _METRICS_SELECT + "\n    GROUP BY 1, 2"

GLOBAL_METRICS_DAY_SQL = ("WITH " + CONVERTED_CTE + _METRICS_SELECT
                          + "\n    WHERE tx_day = DATE '2023-04-15'\n    GROUP BY 1, 2")

GLOBAL_METRICS_REJECTS_SQL = "WITH " + CONVERTED_CTE + ", m AS (" + _METRICS_SELECT + """
    GROUP BY 1, 2)
SELECT date_update, currency_from, list_sort(list_filter([
        CASE WHEN amount_total IS NULL THEN 'amount_total' END,
        CASE WHEN avg_transactions_per_account IS NULL OR avg_transactions_per_account <= 0 THEN 'avg_transactions_per_account' END,
        CASE WHEN cnt_accounts_make_transactions IS NULL OR cnt_accounts_make_transactions <= 0 THEN 'cnt_accounts_make_transactions' END,
        CASE WHEN cnt_transactions IS NULL OR cnt_transactions <= 0 THEN 'cnt_transactions' END,
        CASE WHEN currency_from IS NULL OR currency_from <= 0 THEN 'currency_from' END], lambda x: x IS NOT NULL)) AS bad_columns
FROM m
WHERE amount_total IS NULL OR currency_from IS NULL OR currency_from <= 0
   OR cnt_transactions IS NULL OR cnt_transactions <= 0
   OR avg_transactions_per_account IS NULL OR avg_transactions_per_account <= 0
   OR cnt_accounts_make_transactions IS NULL OR cnt_accounts_make_transactions <= 0"""

CONVERTED_TRANSACTIONS_SQL = "WITH " + CONVERTED_CTE + """
SELECT operation_id, account_number_from, account_number_to, currency_code, status, amount, transaction_dt,
       CAST(rate AS DOUBLE) AS rate, CAST(term AS DOUBLE) AS amount_base
FROM conv"""

MISSING_RATE_DAYS_SQL = "WITH " + CONVERTED_CTE.split(",\nconv AS")[0] + """
SELECT CAST(t.transaction_dt AS DATE) AS day, t.currency_code, COUNT(*) AS transactions
FROM staged t
WHERE t.status IN ('done', 'chargeback') AND t.account_number_from > 0 AND t.currency_code <> 420
  AND NOT EXISTS (SELECT 1 FROM rates r WHERE r.currency_code = t.currency_code
                  AND r.rate_day = CAST(t.transaction_dt AS DATE) AND r.rate IS NOT NULL)
GROUP BY 1, 2"""

COUNTRY_DAILY_VOLUME_SQL = "WITH " + CONVERTED_CTE + """
SELECT tx_day AS day, country, CAST(SUM(term) AS DOUBLE) AS amount_total,
       COUNT(DISTINCT operation_id) AS operations, COUNT(DISTINCT account_number_from) AS senders
FROM conv GROUP BY 1, 2"""

ACCOUNT_DAILY_ACTIVITY_SQL = "WITH " + CONVERTED_CTE + """
SELECT account_number_from, tx_day AS day,
       COUNT(DISTINCT CASE WHEN status = 'done' THEN operation_id END) AS done_operations,
       COUNT(DISTINCT CASE WHEN status = 'chargeback' THEN operation_id END) AS chargeback_operations,
       CAST(SUM(term) AS DOUBLE) AS net_amount_base
FROM conv GROUP BY 1, 2"""

TOP_SENDERS_PER_DAY_SQL = "WITH " + CONVERTED_CTE + """,
a AS (
    SELECT account_number_from, tx_day AS day, CAST(SUM(term) AS DOUBLE) AS net_amount_base
    FROM conv GROUP BY 1, 2
),
r AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY net_amount_base DESC, account_number_from) AS INTEGER) AS rank,
           account_number_from, net_amount_base
    FROM a WHERE net_amount_base IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10"""

CHARGEBACK_SHARE_DAILY_SQL = "WITH " + STAGED_TRANSACTIONS_CTE + """,
c AS (
    SELECT CAST(transaction_dt AS DATE) AS day, currency_code,
           COUNT(DISTINCT CASE WHEN status = 'done' THEN operation_id END) AS done_operations,
           COUNT(DISTINCT CASE WHEN status = 'chargeback' THEN operation_id END) AS chargeback_operations
    FROM staged WHERE account_number_from > 0 AND status IN ('done', 'chargeback')
    GROUP BY 1, 2
)
SELECT *, CASE WHEN done_operations > 0 THEN chargeback_operations / done_operations END AS chargeback_share
FROM c"""

TRANSACTION_TYPE_DAILY_MIX_SQL = "WITH " + STAGED_TRANSACTIONS_CTE + """
SELECT CAST(transaction_dt AS DATE) AS day, currency_code, transaction_type, status,
       COUNT(*) AS row_count, CAST(SUM(amount) AS BIGINT) AS amount_sum
FROM staged GROUP BY 1, 2, 3, 4"""

OPERATION_FINAL_STATUS_SQL = "WITH " + STAGED_TRANSACTIONS_CTE + """
SELECT operation_id, account_number_from, account_number_to,
       arg_max(status, (transaction_dt, status)) AS final_status,
       MIN(transaction_dt) AS first_dt, MAX(transaction_dt) AS last_dt, COUNT(*) AS status_rows
FROM staged GROUP BY 1, 2, 3"""

TRANSACTION_REJECTS_SQL = """
SELECT * FROM (
SELECT *, list_sort(list_distinct(list_filter([
        CASE WHEN operation_id IS NULL OR NOT regexp_full_match(operation_id,
             '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'operation_id' END,
        CASE WHEN account_number_from IS NULL THEN 'account_number_from' END,
        CASE WHEN account_number_to IS NULL THEN 'account_number_to' END,
        CASE WHEN currency_code IS NULL THEN 'currency_code' END,
        CASE WHEN country IS NULL OR length(country) > 50 THEN 'country' END,
        CASE WHEN status IS NULL OR length(status) > 20 THEN 'status' END,
        CASE WHEN transaction_type IS NULL OR length(transaction_type) > 30 THEN 'transaction_type' END,
        CASE WHEN amount IS NULL THEN 'amount' END,
        CASE WHEN transaction_dt IS NULL THEN 'transaction_dt' END], lambda x: x IS NOT NULL))) AS bad_columns
FROM transactions)
WHERE len(bad_columns) > 0"""

CURRENCY_REJECTS_SQL = """
SELECT *, list_sort(list_filter([
        CASE WHEN date_update IS NULL THEN 'date_update' END,
        CASE WHEN currency_code IS NULL THEN 'currency_code' END,
        CASE WHEN currency_code_with IS NULL THEN 'currency_code_with' END], lambda x: x IS NOT NULL)) AS bad_columns
FROM currencies
WHERE date_update IS NULL OR currency_code IS NULL OR currency_code_with IS NULL"""

TRANSACTION_KEY_DUPLICATES_SQL = """
WITH d AS (
    SELECT operation_id, COUNT(*) AS row_count FROM transactions GROUP BY 1 HAVING COUNT(*) > 1
),
r AS (
    SELECT operation_id, COUNT(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM transactions) GROUP BY 1
),
s AS (
    SELECT operation_id, list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses
    FROM transactions GROUP BY 1
)
SELECT d.operation_id, d.row_count, r.distinct_rows, coalesce(s.statuses, []) AS statuses
FROM d JOIN r USING (operation_id) JOIN s USING (operation_id)"""

DUPLICATE_RATE_KEYS_SQL = """
SELECT CAST(date_update AS DATE) AS rate_date, currency_code, currency_code_with,
       COUNT(*) AS row_count, COUNT(DISTINCT currency_with_div) AS distinct_rates
FROM currencies
WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""

ACTIVE_ACCOUNTS_SQL = "WITH " + STAGED_TRANSACTIONS_CTE + """,
payers AS (
    SELECT DISTINCT currency_code, CAST(transaction_dt AS DATE) AS day, account_number_from AS account
    FROM staged WHERE status IN ('done', 'chargeback') AND account_number_from > 0
),
days AS (SELECT DISTINCT currency_code, day FROM payers)
SELECT d.currency_code, d.day, COUNT(DISTINCT CASE WHEN p.day = d.day THEN p.account END) AS accounts_day,
       COUNT(DISTINCT CASE WHEN p.day > d.day - 7 THEN p.account END) AS accounts_7_days,
       COUNT(DISTINCT p.account) AS accounts_30_days
FROM days d JOIN payers p ON p.currency_code = d.currency_code AND p.day <= d.day AND p.day > d.day - 30
GROUP BY 1, 2"""

REJECTED_METRICS_REPAIR_SQL = "WITH " + CONVERTED_CTE + ", m AS (" + _METRICS_SELECT + """
    GROUP BY 1, 2),
earlier AS (
    SELECT m.date_update, m.currency_from, c.currency_with_div AS rate, c.date_update AS rate_dt,
           row_number() OVER (PARTITION BY m.date_update, m.currency_from ORDER BY c.date_update DESC, c.currency_with_div) AS place
    FROM m JOIN currencies c ON c.currency_code = m.currency_from AND c.currency_code_with = 420
         AND c.currency_with_div IS NOT NULL AND CAST(c.date_update AS DATE) < m.date_update - 1
    WHERE m.amount_total IS NULL
),
amounts AS (
    SELECT CAST(transaction_dt AS DATE) + 1 AS date_update, currency_code AS currency_from,
           SUM(CASE WHEN status = 'chargeback' THEN -amount ELSE amount END) AS amount
    FROM staged WHERE status IN ('done', 'chargeback') AND account_number_from > 0 GROUP BY 1, 2
)
SELECT m.date_update, m.currency_from, CAST(a.amount AS DOUBLE) * e.rate AS amount_total, m.cnt_transactions,
       m.avg_transactions_per_account, m.cnt_accounts_make_transactions, e.rate, e.rate_dt
FROM m JOIN amounts a USING (date_update, currency_from)
LEFT JOIN earlier e ON e.date_update = m.date_update AND e.currency_from = m.currency_from AND e.place = 1
WHERE m.amount_total IS NULL"""

PAYMENTS_AWAITING_RATES_SQL = "WITH " + CONVERTED_CTE + """,
first AS (
    SELECT currency_code, CAST(date_update AS DATE) AS day, MIN(date_update) AS first_rate_dt
    FROM currencies WHERE currency_code_with = 420 AND currency_with_div IS NOT NULL GROUP BY 1, 2
),
waits AS (
    SELECT CAST(t.transaction_dt AS DATE) AS day, t.currency_code, COUNT(*) AS payments, MIN(first_rate_dt) AS first_rate_dt,
           COUNT(CASE WHEN t.transaction_dt < first_rate_dt THEN 1 END) AS waited,
           MAX(CASE WHEN t.transaction_dt < first_rate_dt THEN epoch_us(first_rate_dt) - epoch_us(t.transaction_dt) END) / 1e6 AS longest_wait
    FROM staged t LEFT JOIN first f ON f.currency_code = t.currency_code AND f.day = CAST(t.transaction_dt AS DATE)
    WHERE t.status IN ('done', 'chargeback') AND t.account_number_from > 0 AND t.currency_code <> 420 GROUP BY 1, 2
)
SELECT w.*, (SELECT CAST(SUM(term) AS DOUBLE) FROM conv c WHERE c.tx_day = w.day AND c.currency_code = w.currency_code) AS amount_total
FROM waits w"""
