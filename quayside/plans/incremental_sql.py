"""Reference SQL (DuckDB dialect) for the staging loads.

The batch of a single run ends at the timestamp of the limit-th oldest row
after the cursor, ties included; a catch-up covers every row after the
starting cursor.
"""

from quayside.plans.banking_sql import STAGED_TRANSACTIONS_CTE

CURSOR_READ_SQL = """
WITH picked AS (
    SELECT workflow_key, arg_min(workflow_settings, id) AS s FROM srv_wf_settings GROUP BY 1
)
SELECT workflow_key,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(try_cast(s AS JSON), '$.last_loaded_id'),
                                            '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                     THEN try_cast(json_extract_string(try_cast(s AS JSON), '$.last_loaded_id') AS TIMESTAMP) END,
                TIMESTAMP '1970-01-01 00:00:00') AS cursor
FROM picked"""

_TX_CURSOR = f"(SELECT cursor FROM ({CURSOR_READ_SQL}) WHERE workflow_key = 'transactions_to_stg_workflow')"
_CUR_CURSOR = f"(SELECT cursor FROM ({CURSOR_READ_SQL}) WHERE workflow_key = 'currencies_to_stg_workflow')"

TRANSACTIONS_INCREMENTAL_LOAD_SQL = "WITH " + STAGED_TRANSACTIONS_CTE + f""",
hi AS (
    SELECT max(transaction_dt) AS hi FROM (
        SELECT transaction_dt FROM transactions WHERE transaction_dt > {_TX_CURSOR}
        ORDER BY transaction_dt LIMIT 50000)
)
SELECT s.* FROM staged s, hi
WHERE s.transaction_dt > {_TX_CURSOR} AND s.transaction_dt <= hi.hi"""

TRANSACTIONS_CATCH_UP_SQL = "WITH " + STAGED_TRANSACTIONS_CTE + f"""
SELECT * FROM staged WHERE transaction_dt > {_TX_CURSOR}"""

CURRENCIES_INCREMENTAL_LOAD_SQL = f"""
WITH hi AS (
    SELECT max(date_update) AS hi FROM (
        SELECT date_update FROM currencies WHERE date_update > {_CUR_CURSOR}
        ORDER BY date_update LIMIT 10000)
)
SELECT c.* FROM currencies c, hi
WHERE c.date_update > {_CUR_CURSOR} AND c.date_update <= hi.hi
  AND c.currency_code IS NOT NULL AND c.currency_code_with IS NOT NULL"""

CURRENCIES_CATCH_UP_SQL = f"""
SELECT * FROM currencies
WHERE date_update > {_CUR_CURSOR} AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL"""

TRANSACTIONS_DAY_PARTITIONED_WRITE_SQL = "WITH " + STAGED_TRANSACTIONS_CTE + """
SELECT *, CAST(transaction_dt AS DATE) AS day FROM staged"""

CURRENCIES_DAY_PARTITIONED_WRITE_SQL = """
SELECT *, CAST(date_update AS DATE) AS day FROM currencies
WHERE date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL"""
