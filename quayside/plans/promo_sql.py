"""Reference SQL (DuckDB dialect) for the promo queries.

Views: ``campaign_messages`` and ``subscribers_restaurants``. The instant
is 1681560000 (2023-04-15 12:00:00 UTC).
"""

_INT_FIELD = ("CASE WHEN ok AND json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
              "THEN try_cast(json_extract_string(j, '$.{f}') AS BIGINT) END AS {f}")
_TEXT_FIELD = "CASE WHEN ok THEN json_extract_string(j, '$.{f}') END AS {f}"

DECODED_CTE = """
raw AS (
    SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v,
           CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS ok
    FROM campaign_messages
),
parsed AS (SELECT *, CASE WHEN ok THEN CAST(v AS JSON) END AS j FROM raw),
decoded_all AS (
    SELECT "partition", "offset", "timestamp", key,
           """ + ",\n           ".join(
    [_TEXT_FIELD.format(f=f) for f in ("restaurant_id", "adv_campaign_id", "adv_campaign_content",
                                       "adv_campaign_owner", "adv_campaign_owner_contact")]
    + [_INT_FIELD.format(f=f) for f in ("adv_campaign_datetime_start", "adv_campaign_datetime_end",
                                        "datetime_created")]) + """
    FROM parsed
),
decoded AS (SELECT * EXCLUDE ("timestamp") FROM decoded_all)"""

CAMPAIGN_DECODE_SQL = "WITH " + DECODED_CTE + "\nSELECT * FROM decoded"

CAMPAIGN_MALFORMED_MESSAGES_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", v AS value FROM raw WHERE NOT ok"""

ACTIVE_CAMPAIGNS_SQL = "WITH " + DECODED_CTE + """
SELECT * EXCLUDE (key) FROM decoded
WHERE adv_campaign_datetime_start < 1681560000 AND adv_campaign_datetime_end > 1681560000"""

SUBSCRIBER_DEDUP_SQL = "SELECT DISTINCT client_id, restaurant_id FROM subscribers_restaurants"

RESTAURANT_SUBSCRIBER_COUNTS_SQL = """
SELECT restaurant_id, COUNT(DISTINCT client_id) AS subscribers
FROM subscribers_restaurants WHERE restaurant_id IS NOT NULL GROUP BY 1"""

NOTIFICATIONS_CTE = DECODED_CTE + """,
active AS (
    SELECT * FROM decoded
    WHERE adv_campaign_datetime_start < 1681560000 AND adv_campaign_datetime_end > 1681560000
),
subs AS (SELECT DISTINCT client_id, restaurant_id FROM subscribers_restaurants),
notes AS (
    SELECT a."partition", a."offset", a.restaurant_id, a.adv_campaign_id, a.adv_campaign_content,
           a.adv_campaign_owner, a.adv_campaign_owner_contact, a.adv_campaign_datetime_start,
           a.adv_campaign_datetime_end, a.datetime_created, s.client_id,
           CAST(1681560000 AS BIGINT) AS trigger_datetime_created
    FROM active a JOIN subs s ON a.restaurant_id = s.restaurant_id
)"""

PROMO_NOTIFICATIONS_SQL = "WITH " + NOTIFICATIONS_CTE + """
SELECT * EXCLUDE ("partition", "offset") FROM notes"""

CAMPAIGN_REACH_SQL = "WITH " + NOTIFICATIONS_CTE + """
SELECT adv_campaign_id, any_value(m.messages) AS messages, COUNT(DISTINCT client_id) AS notified_clients
FROM notes JOIN (SELECT adv_campaign_id, COUNT(*) AS messages FROM active GROUP BY 1) m USING (adv_campaign_id) GROUP BY 1"""

CAMPAIGN_REVISIONS_SQL = "WITH " + DECODED_CTE + """
SELECT adv_campaign_id, COUNT(*) AS messages, COUNT(DISTINCT adv_campaign_datetime_end) AS distinct_ends,
       arg_max(adv_campaign_datetime_start, ("timestamp", "partition", "offset")) AS latest_start,
       arg_max(adv_campaign_datetime_end, ("timestamp", "partition", "offset")) AS latest_end
FROM decoded_all WHERE adv_campaign_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT adv_campaign_datetime_end) > 1"""

CAMPAIGN_NOTIFY_ONCE_SQL = "WITH " + DECODED_CTE + """,
moments AS (
    SELECT *, greatest(adv_campaign_datetime_start + 1, CAST(ceil(epoch_us("timestamp") / 1000000.0) AS BIGINT)) AS notify_at
    FROM decoded_all WHERE adv_campaign_id IS NOT NULL AND adv_campaign_datetime_start IS NOT NULL
),
told AS (
    SELECT adv_campaign_id, client_id, restaurant_id, adv_campaign_content, notify_at, row_number() OVER (
        PARTITION BY adv_campaign_id, client_id ORDER BY notify_at, "timestamp", "partition", "offset") AS place
    FROM moments JOIN subscribers_restaurants USING (restaurant_id)
    WHERE notify_at < adv_campaign_datetime_end AND client_id IS NOT NULL
)
SELECT * EXCLUDE (place) FROM told WHERE place = 1"""
