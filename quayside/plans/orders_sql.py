"""Reference SQL (DuckDB dialect) for the order queries.

Views: ``order_messages`` and ``cache_entries``. The shared CTEs decode the
messages, read the documents, enrich each message, and build the vault's
rows; surrogate keys are the MD5 of the entity name and business key
(joined by the unit separator, character 31), laid out as UUID text.
"""

from __future__ import annotations


def key_sql(entity: str, *parts: str) -> str:
    """SQL for the surrogate key of ``entity`` over the given SQL expressions."""
    text = " || chr(31) || ".join([f"'{entity}'", *[f"CAST({p} AS VARCHAR)" for p in parts]])
    h = f"md5({text})"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
            f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


_TIME = ("CASE WHEN regexp_full_match({e}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
         "THEN try_cast({e} AS TIMESTAMP) END")
_INT = ("CASE WHEN json_type({j}, '{p}') IN ('BIGINT', 'UBIGINT') "
        "THEN try_cast(json_extract_string({j}, '{p}') AS BIGINT) END")


def _time(e: str) -> str:
    return _TIME.format(e=e)


def _int(j: str, p: str) -> str:
    return _INT.format(j=j, p=p)


DECODED_CTE = f"""
raw AS (
    SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v,
           CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS ok
    FROM order_messages
),
parsed AS (SELECT *, CASE WHEN ok THEN CAST(v AS JSON) END AS j FROM raw),
decoded AS (
    SELECT "partition", "offset", "timestamp", key, v,
           {_int('j', '$.object_id')} AS object_id,
           json_extract_string(j, '$.object_type') AS object_type,
           {_time("json_extract_string(j, '$.sent_dttm')")} AS sent_dttm,
           json_extract(j, '$.payload') AS payload_json,
           json_extract_string(j, '$.payload.user.id') AS user_id,
           json_extract_string(j, '$.payload.restaurant.id') AS restaurant_id,
           {_time("json_extract_string(j, '$.payload.date')")} AS order_dt,
           try_cast(json_extract_string(j, '$.payload.cost') AS DECIMAL(19,5)) AS cost,
           try_cast(json_extract_string(j, '$.payload.payment') AS DECIMAL(19,5)) AS payment,
           json_extract_string(j, '$.payload.final_status') AS status,
           CASE WHEN json_type(j, '$.payload.order_items') = 'ARRAY'
                THEN CAST(json_extract(j, '$.payload.order_items') AS JSON[]) ELSE [] END AS items
    FROM parsed WHERE ok
),
wellformed AS (SELECT * FROM decoded WHERE object_id IS NOT NULL)"""

DOCUMENTS_CTE = """
docs AS (
    SELECT key, value FROM cache_entries
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
users AS (
    SELECT key AS user_id, json_extract_string(value, '$.name') AS name,
           json_extract_string(value, '$.login') AS login,
           """ + _time("json_extract_string(value, '$.update_ts_utc')") + """ AS update_ts
    FROM docs WHERE json_exists(value, '$.name') AND NOT json_exists(value, '$.menu')
),
restaurants AS (
    SELECT key AS restaurant_id, json_extract_string(value, '$.name') AS restaurant_name,
           CAST(json_extract(value, '$.menu') AS JSON[]) AS menu
    FROM docs WHERE json_type(value, '$.menu') = 'ARRAY'
),
menus AS (
    SELECT restaurant_id, restaurant_name, CAST(pos - 1 AS INTEGER) AS position,
           json_extract_string(menu[pos], '$._id') AS item_id, json_extract_string(menu[pos], '$.name') AS name,
           json_extract_string(menu[pos], '$.category') AS category,
           try_cast(json_extract_string(menu[pos], '$.price') AS DECIMAL(19,5)) AS price
    FROM (SELECT *, unnest(generate_series(1, len(menu))) AS pos FROM restaurants WHERE len(menu) > 0)
),
first_menu AS (
    SELECT restaurant_id, item_id, arg_min(name, position) AS menu_name, arg_min(category, position) AS menu_category
    FROM menus WHERE item_id IS NOT NULL GROUP BY 1, 2
)"""

STAGE_CTE = DECODED_CTE + "," + DOCUMENTS_CTE + """,
msg_lines AS (
    SELECT w."partition", w."offset", CAST(pos - 1 AS INTEGER) AS pos,
           json_extract_string(w.items[pos], '$.id') AS item_id,
           try_cast(json_extract_string(w.items[pos], '$.price') AS DECIMAL(19,5)) AS price,
           """ + _int("w.items[pos]", "$.quantity") + """ AS quantity,
           w.restaurant_id
    FROM (SELECT *, unnest(generate_series(1, len(items))) AS pos FROM wellformed WHERE len(items) > 0) w
),
matched AS (
    SELECT l.*, m.menu_name, m.menu_category, m.item_id IS NOT NULL AS found
    FROM msg_lines l LEFT JOIN first_menu m ON m.restaurant_id = l.restaurant_id AND m.item_id = l.item_id
),
products AS (
    SELECT "partition", "offset",
           list(struct_pack(id := item_id, price := price, quantity := quantity, name := menu_name,
                            category := menu_category) ORDER BY pos) AS products,
           bool_or(NOT found) AS missing_item
    FROM matched GROUP BY 1, 2
),
enriched_all AS (
    SELECT w.*, u.name AS user_name, u.login AS user_login, r.restaurant_name,
           coalesce(p.products, []) AS products,
           CASE WHEN w.user_id IS NULL OR u.user_id IS NULL THEN 'unknown_user'
                WHEN w.restaurant_id IS NULL OR r.restaurant_id IS NULL THEN 'unknown_restaurant'
                WHEN coalesce(p.missing_item, false) THEN 'unknown_item' END AS reason
    FROM wellformed w
    LEFT JOIN users u ON u.user_id = w.user_id
    LEFT JOIN (SELECT restaurant_id, restaurant_name FROM restaurants) r ON r.restaurant_id = w.restaurant_id
    LEFT JOIN products p ON p."partition" = w."partition" AND p."offset" = w."offset"
),
stage AS (SELECT * FROM enriched_all WHERE reason IS NULL),
lines AS (
    SELECT s."partition", s."offset", s."timestamp", s.object_id, s.user_id, s.restaurant_id,
           CAST(pos - 1 AS INTEGER) AS position, s.products[pos].id AS product_id, s.products[pos].name AS name,
           s.products[pos].category AS category, s.products[pos].price AS price,
           s.products[pos].quantity AS quantity
    FROM (SELECT *, unnest(generate_series(1, len(products))) AS pos FROM stage WHERE len(products) > 0) s
)"""

ORDER_MALFORMED_MESSAGES_SQL = "WITH " + DECODED_CTE + """
SELECT m."partition", m."offset", decode(m.key) AS key, decode(m.value) AS value
FROM order_messages m
WHERE NOT EXISTS (SELECT 1 FROM wellformed w WHERE w."partition" = m."partition" AND w."offset" = m."offset")"""

STALE_ORDER_LANDINGS_SQL = "WITH " + DECODED_CTE + """,
agg AS (
    SELECT object_id,
           arg_max(sent_dttm, ("timestamp", "partition", "offset")) AS landed_sent_dttm,
           arg_max(status, ("timestamp", "partition", "offset")) AS landed_status,
           arg_max(sent_dttm, (sent_dttm, "timestamp", "partition", "offset")) AS newest_sent_dttm,
           arg_max(status, (sent_dttm, "timestamp", "partition", "offset")) AS newest_status
    FROM wellformed GROUP BY 1
)
SELECT object_id, landed_sent_dttm, newest_sent_dttm, landed_status, newest_status FROM agg
WHERE landed_sent_dttm IS NOT NULL AND landed_sent_dttm < newest_sent_dttm"""

ORDER_EVENTS_LANDING_SQL = "WITH " + DECODED_CTE + """
SELECT object_id, arg_max(object_type, ("timestamp", "partition", "offset")) AS object_type,
       arg_max(sent_dttm, ("timestamp", "partition", "offset")) AS sent_dttm,
       CAST(arg_max(payload_json, ("timestamp", "partition", "offset")) AS VARCHAR) AS payload
FROM wellformed GROUP BY 1"""

USER_PROFILES_SQL = "WITH " + DOCUMENTS_CTE.lstrip() + "\nSELECT * FROM users"

RESTAURANT_MENUS_SQL = "WITH " + DOCUMENTS_CTE.lstrip() + "\nSELECT * FROM menus"

ORDER_ENRICHMENT_REJECTS_SQL = "WITH " + STAGE_CTE + """
SELECT "partition", "offset", object_id, reason FROM enriched_all WHERE reason IS NOT NULL"""

ORDER_LINES_SQL = "WITH " + STAGE_CTE + """
SELECT "partition", "offset", object_id, position, product_id, name, category, price, quantity FROM lines"""

_SEQ = '("timestamp", "partition", "offset")'
_LINE_SEQ = '("timestamp", "partition", "offset", -position)'

H_USER_SQL = "WITH " + STAGE_CTE + f"""
SELECT user_id, {key_sql('user', 'user_id')} AS h_user_pk, max("timestamp") AS load_dt
FROM stage WHERE user_id IS NOT NULL GROUP BY 1"""

H_RESTAURANT_SQL = "WITH " + STAGE_CTE + f"""
SELECT restaurant_id, {key_sql('restaurant', 'restaurant_id')} AS h_restaurant_pk, max("timestamp") AS load_dt
FROM stage WHERE restaurant_id IS NOT NULL GROUP BY 1"""

H_PRODUCT_SQL = "WITH " + STAGE_CTE + f"""
SELECT product_id, {key_sql('product', 'product_id')} AS h_product_pk, max("timestamp") AS load_dt
FROM lines WHERE product_id IS NOT NULL GROUP BY 1"""

H_CATEGORY_SQL = "WITH " + STAGE_CTE + f"""
SELECT category AS category_name, {key_sql('category', 'category')} AS h_category_pk, max("timestamp") AS load_dt
FROM lines WHERE category IS NOT NULL GROUP BY category"""

H_ORDER_SQL = "WITH " + STAGE_CTE + f"""
SELECT object_id AS order_id, {key_sql('order', 'object_id')} AS h_order_pk,
       arg_max(order_dt, {_SEQ}) AS order_dt, max("timestamp") AS load_dt
FROM stage GROUP BY object_id"""

_H_ORDER = key_sql("order", "order_id")
_H_PRODUCT = key_sql("product", "product_id")
_H_USER = key_sql("user", "user_id")
_H_REST = key_sql("restaurant", "restaurant_id")
_H_CAT = key_sql("category", "category_name")

L_ORDER_PRODUCT_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT object_id AS order_id, product_id, max("timestamp") AS load_dt FROM lines
      WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT order_id, product_id, {key_sql('order_product', _H_ORDER, _H_PRODUCT)} AS hk_order_product_pk,
       {_H_ORDER} AS h_order_pk, {_H_PRODUCT} AS h_product_pk, load_dt FROM p"""

L_PRODUCT_RESTAURANT_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT product_id, restaurant_id, max("timestamp") AS load_dt FROM lines
      WHERE product_id IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, restaurant_id, {key_sql('product_restaurant', _H_REST, _H_PRODUCT)} AS hk_product_restaurant_pk,
       {_H_PRODUCT} AS h_product_pk, {_H_REST} AS h_restaurant_pk, load_dt FROM p"""

L_PRODUCT_CATEGORY_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT product_id, category AS category_name, max("timestamp") AS load_dt FROM lines
      WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT product_id, category_name, {key_sql('product_category', _H_CAT, _H_PRODUCT)} AS hk_product_category_pk,
       {_H_PRODUCT} AS h_product_pk, {_H_CAT} AS h_category_pk, load_dt FROM p"""

L_ORDER_USER_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT object_id AS order_id, user_id, max("timestamp") AS load_dt FROM stage
      WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT order_id, user_id, {key_sql('order_user', _H_ORDER, _H_USER)} AS hk_order_user_pk,
       {_H_ORDER} AS h_order_pk, {_H_USER} AS h_user_pk, load_dt FROM p"""

S_USER_NAMES_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT user_id, arg_max(user_name, {_SEQ}) AS username, arg_max(user_login, {_SEQ}) AS userlogin,
             max("timestamp") AS load_dt FROM stage WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, {_H_USER} AS h_user_pk, {key_sql('user_names', _H_USER)} AS hk_user_names_pk,
       username, userlogin, load_dt FROM p"""

S_PRODUCT_NAMES_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT product_id, arg_max(name, {_LINE_SEQ}) AS name, max("timestamp") AS load_dt
      FROM lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, {_H_PRODUCT} AS h_product_pk, {key_sql('product_names', _H_PRODUCT)} AS hk_product_names_pk,
       name, load_dt FROM p"""

S_RESTAURANT_NAMES_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT restaurant_id, arg_max(restaurant_name, {_SEQ}) AS name, max("timestamp") AS load_dt
      FROM stage WHERE restaurant_id IS NOT NULL GROUP BY 1)
SELECT restaurant_id, {_H_REST} AS h_restaurant_pk,
       {key_sql('restaurant_names', _H_REST)} AS hk_restaurant_names_pk, name, load_dt FROM p"""

S_ORDER_COST_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT object_id AS order_id, arg_max(cost, {_SEQ}) AS cost, arg_max(payment, {_SEQ}) AS payment,
             max("timestamp") AS load_dt FROM stage GROUP BY 1)
SELECT order_id, {_H_ORDER} AS h_order_pk, {key_sql('order_cost', _H_ORDER)} AS hk_order_cost_pk,
       cost, payment, load_dt FROM p"""

S_ORDER_STATUS_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT object_id AS order_id, arg_max(status, {_SEQ}) AS status, max("timestamp") AS load_dt
      FROM stage GROUP BY 1)
SELECT order_id, {_H_ORDER} AS h_order_pk, {key_sql('order_status', _H_ORDER)} AS hk_order_status_pk,
       status, load_dt FROM p"""

ORDERS_MARTS_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT user_id, product_id, arg_max(name, {_LINE_SEQ}) AS product_name, SUM(quantity) AS order_cnt
      FROM lines GROUP BY 1, 2)
SELECT {_H_USER} AS user_id, {_H_PRODUCT} AS product_id, user_id AS user_business_id,
       product_id AS product_business_id, product_name, CAST(order_cnt AS BIGINT) AS order_cnt FROM p"""

USER_CATEGORY_COUNTERS_SQL = "WITH " + STAGE_CTE + f""",
p AS (SELECT user_id, category AS category_name, SUM(quantity) AS order_cnt FROM lines GROUP BY 1, 2)
SELECT {_H_USER} AS user_id, {_H_CAT} AS category_id, user_id AS user_business_id, category_name,
       CAST(order_cnt AS BIGINT) AS order_cnt FROM p"""

ORDERS_END_TO_END_SQL = USER_CATEGORY_COUNTERS_SQL

PRODUCT_COUNTERS_FROM_VAULT_SQL = "WITH " + STAGE_CTE + f""",
names AS (SELECT product_id, arg_max(name, {_LINE_SEQ}) AS current_name FROM lines GROUP BY 1),
order_products AS (SELECT DISTINCT object_id AS order_id, product_id FROM lines),
order_users AS (SELECT DISTINCT object_id AS order_id, user_id FROM stage),
hits AS (
    SELECT u.user_id, op.product_id, n.current_name, l.quantity
    FROM lines l
    JOIN order_products op ON op.order_id = l.object_id
    JOIN names n ON n.product_id = op.product_id AND n.current_name = l.name
    JOIN order_users u ON u.order_id = l.object_id
)
SELECT {_H_USER} AS user_id, {_H_PRODUCT} AS product_id, user_id AS user_business_id,
       product_id AS product_business_id, any_value(current_name) AS product_name,
       CAST(SUM(quantity) AS BIGINT) AS order_cnt
FROM hits GROUP BY user_id, product_id"""

CATEGORY_COUNTERS_FROM_VAULT_SQL = "WITH " + STAGE_CTE + f""",
order_products AS (SELECT DISTINCT object_id AS order_id, product_id FROM lines),
product_categories AS (SELECT DISTINCT product_id, category FROM lines WHERE category IS NOT NULL),
reachable AS (SELECT DISTINCT op.order_id, pc.category FROM order_products op
              JOIN product_categories pc ON pc.product_id = op.product_id),
order_users AS (SELECT DISTINCT object_id AS order_id, user_id FROM stage),
hits AS (
    SELECT u.user_id, l.category, l.quantity FROM lines l
    JOIN reachable r ON r.order_id = l.object_id AND r.category = l.category
    JOIN order_users u ON u.order_id = l.object_id
)
SELECT {_H_USER} AS user_id, {key_sql('category', 'category')} AS category_id, user_id AS user_business_id,
       category AS category_name, CAST(SUM(quantity) AS BIGINT) AS order_cnt
FROM hits GROUP BY user_id, category"""

CURRENT_CTE = STAGE_CTE + f""",
current AS (
    SELECT object_id, arg_max(restaurant_id, {_SEQ}) AS restaurant_id, arg_max(user_id, {_SEQ}) AS user_id,
           arg_max(order_dt, {_SEQ}) AS order_dt, arg_max(status, {_SEQ}) AS status,
           arg_max(payment, {_SEQ}) AS payment, arg_max(products, {_SEQ}) AS products
    FROM stage GROUP BY 1
)"""

RESTAURANT_DAILY_ORDERS_SQL = "WITH " + CURRENT_CTE + """
SELECT restaurant_id, CAST(order_dt AS DATE) AS order_date, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status = 'CLOSED') AS closed_orders,
       COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders,
       CAST(coalesce(SUM(payment) FILTER (WHERE status = 'CLOSED'), 0) AS DECIMAL(38,5)) AS revenue
FROM current WHERE order_dt IS NOT NULL GROUP BY 1, 2"""

USER_ORDER_SUMMARY_SQL = "WITH " + CURRENT_CTE + """
SELECT user_id, COUNT(DISTINCT object_id) AS orders, COUNT(*) FILTER (WHERE status = 'CLOSED') AS closed_orders,
       CAST(coalesce(SUM(payment) FILTER (WHERE status = 'CLOSED'), 0) AS DECIMAL(38,5)) AS paid_total,
       MIN(order_dt) AS first_order_dt, MAX(order_dt) AS last_order_dt
FROM current GROUP BY 1"""

TOP_PRODUCTS_PER_RESTAURANT_SQL = "WITH " + CURRENT_CTE + """,
items AS (
    SELECT restaurant_id, products[pos].id AS product_id, products[pos].quantity AS quantity
    FROM (SELECT *, unnest(generate_series(1, len(products))) AS pos FROM current
          WHERE status IS DISTINCT FROM 'CANCELLED' AND len(products) > 0)
),
q AS (SELECT restaurant_id, product_id, SUM(quantity) AS quantity FROM items GROUP BY 1, 2),
r AS (SELECT restaurant_id, CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY quantity DESC, product_id)
             AS INTEGER) AS rank, product_id, CAST(quantity AS BIGINT) AS quantity FROM q)
SELECT * FROM r WHERE rank <= 5"""

ORDER_LINE_HUB_KEYS_SQL = "WITH " + STAGE_CTE + f"""
SELECT "partition", "offset", position, {key_sql('order', 'object_id')} AS h_order_pk,
       {_H_USER} AS h_user_pk, {_H_REST} AS h_restaurant_pk, {_H_PRODUCT} AS h_product_pk,
       {key_sql('category', 'category')} AS h_category_pk
FROM lines"""

ORDERS_VAULT_SQL = "WITH " + STAGE_CTE + f"""
SELECT "partition", "offset", object_id, object_type,
       struct_pack(order_id := {key_sql('order', 'object_id')}, user_id := {_H_USER},
                   products := list_transform(products, lambda p: struct_pack(
                       category_id := {key_sql('category', 'p.category')}, category_name := p.category,
                       product_id := {key_sql('product', 'p.id')}, product_name := p.name,
                       quantity := p.quantity))) AS payload
FROM stage"""

ORDERS_STAGE_SQL = "WITH " + STAGE_CTE + """
SELECT "partition", "offset", "timestamp", object_id, object_type,
       struct_pack(id := object_id, date := order_dt, cost := cost, payment := payment, status := status,
                   restaurant := struct_pack(id := restaurant_id, name := restaurant_name),
                   user := struct_pack(id := user_id, name := user_name, login := user_login),
                   products := products) AS payload
FROM stage"""

RESTAURANT_MENU_CONFLICTS_SQL = "WITH " + DOCUMENTS_CTE.lstrip() + """
SELECT restaurant_id, item_id, COUNT(*) AS entries, COUNT(DISTINCT name) AS distinct_names,
       COUNT(DISTINCT category) AS distinct_categories, arg_min(name, position) AS first_name,
       arg_min(category, position) AS first_category
FROM menus WHERE item_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1"""

ORDER_STATE_HISTORY_SQL = "WITH " + STAGE_CTE + """,
final AS (
    SELECT object_id AS order_id, "timestamp" AS arrived, status, cost, payment FROM stage
    QUALIFY row_number() OVER (PARTITION BY object_id, "timestamp" ORDER BY "partition" DESC, "offset" DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER o = 1 OR status IS DISTINCT FROM lag(status) OVER o
              OR cost IS DISTINCT FROM lag(cost) OVER o OR payment IS DISTINCT FROM lag(payment) OVER o AS changed
    FROM final WINDOW o AS (PARTITION BY order_id ORDER BY arrived)
)
SELECT order_id, arrived AS valid_from, lead(arrived) OVER (PARTITION BY order_id ORDER BY arrived) AS valid_to, status, cost, payment
FROM compared WHERE changed"""
