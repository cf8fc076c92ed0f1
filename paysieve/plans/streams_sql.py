"""DuckDB SQL equivalents of the jobs in :mod:`paysieve.plans.streams`, evaluated over a single backlog."""

from paysieve.plans import shared_sql as sql
from paysieve.plans.preparation_sql import MESSAGE_FEATURES
from paysieve.schemas import ALERT, PAYMENT

_TIMED = f"(SELECT * FROM {sql.DECODED_PAYMENTS} WHERE tx_ts IS NOT NULL)"
_TRANSFERS = f"""(
    SELECT DISTINCT tx_id, sender_id, recipient_id, amount, tx_ts
    FROM {sql.DECODED_PAYMENTS} WHERE tx_id IS NOT NULL AND {sql.IS_VALID})"""

DEAD_LETTER_STREAM = f"""
SELECT topic, msg_offset, broker_ts,
    CASE WHEN regexp_full_match(coalesce(msg_value, ''), '[\\s\\pZ]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_an_object'
        WHEN coalesce(if(topic = 'app_events', {sql.json_field("event_id", "string")},
            {sql.json_field("tx_id", "string")}), '') = '' THEN 'missing_id'
        WHEN topic <> 'alerts' AND {sql.json_field("timestamp", "timestamp")} IS NULL THEN 'bad_time'
    END AS reason,
    msg_value
FROM {sql.with_doc(sql.ALL_MESSAGES)} WHERE reason IS NOT NULL
"""

FUTURE_DATED_GUARD_STREAM = f"""
SELECT msg_offset, tx_id, tx_ts, {sql.seconds_between("broker_ts", "tx_ts")} AS lead_sec,
    CASE WHEN tx_ts IS NULL THEN 'no_time' WHEN lead_sec > 30 THEN 'future' ELSE 'accepted' END AS route
FROM {sql.DECODED_PAYMENTS}
"""

PAYMENT_DEDUP_STREAM = f"""
SELECT msg_offset, {", ".join(PAYMENT.names)} FROM {sql.DECODED_PAYMENTS} WHERE tx_id <> ''
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY tx_id)
"""

PAYMENT_ARCHIVE_MERGE = f"""
SELECT *, 'archive' AS origin FROM {sql.UNIQUE_PAYMENTS}
UNION ALL
SELECT * EXCLUDE (msg_offset), 'topic' FROM ({PAYMENT_DEDUP_STREAM}) WHERE tx_id NOT IN (SELECT tx_id FROM payments)
"""

ONLINE_FEATURES_STREAM = MESSAGE_FEATURES

TX_COUNT_5MIN_STREAM = f"""
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, sender_id, count(*) AS tx_count_last_5min
FROM (SELECT {sql.period_start("tx_ts", 300)} AS window_start, sender_id FROM {_TIMED}) GROUP BY window_start, sender_id
"""

TX_COUNT_SLIDING_5MIN_STREAM = f"""
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, sender_id, count(*) AS tx_count_last_5min
FROM (SELECT {sql.period_start("tx_ts", 60)} - to_minutes(unnest(range(5))) AS window_start, sender_id FROM {_TIMED})
GROUP BY window_start, sender_id
"""

# Exact distinct counts that unique_recipients_1h_stream approximates.
HOURLY_MESSAGE_RECIPIENTS = f"""
SELECT window_start, window_start + INTERVAL 3600 SECOND AS window_end, sender_id,
    count(DISTINCT recipient_id) AS unique_recipients_1h
FROM (SELECT {sql.period_start("tx_ts", 3_600)} AS window_start, sender_id, recipient_id FROM {_TIMED})
GROUP BY window_start, sender_id
"""

MONITOR_UPDATE_FEED = f"""
WITH stepped AS (SELECT *, {sql.period_start("broker_ts", 10)} AS batch_ts FROM {_TIMED}),
judged AS (
    SELECT *, max(tx_ts) FILTER (tx_ts <= broker_ts + INTERVAL 30 SECOND) OVER earlier - INTERVAL 30 SECOND AS cutoff
    FROM stepped WINDOW earlier AS (ORDER BY epoch_us(batch_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
kept AS (
    SELECT query_name, batch_ts, {sql.period_start("tx_ts", "seconds")} AS window_start,
        window_start + to_seconds(seconds) AS window_end, sender_id, recipient_id
    FROM judged, (VALUES ('tx_counts_5min', 300::BIGINT), ('unique_recipients_1h', 3600)) monitors(query_name, seconds)
    WHERE cutoff IS NULL OR window_end > cutoff)
SELECT DISTINCT * EXCLUDE (recipient_id), count(*) OVER so_far AS n_messages,
    if(query_name = 'unique_recipients_1h', count(DISTINCT recipient_id) OVER so_far, NULL) AS unique_recipients_1h
FROM kept WINDOW so_far AS (PARTITION BY query_name, window_start, sender_id ORDER BY batch_ts)
"""

PAYMENT_EVENT_OUTER_JOIN_STREAM = f"""
SELECT p.msg_offset AS payment_offset, e.msg_offset AS event_offset, p.tx_id, sender_id, tx_ts, event_id,
    {sql.seconds_between("tx_ts", "event_ts")} AS event_delay_sec, e.pin_failures, e.device_changed, e.is_offhours_login
FROM {_TIMED} p LEFT JOIN {sql.DECODED_EVENTS} e
    ON e.tx_id = p.tx_id AND abs({sql.seconds_between("tx_ts", "event_ts")}) <= 10
"""

PAYMENT_EVENT_JOIN_STREAM = (
    f"SELECT * FROM ({PAYMENT_EVENT_OUTER_JOIN_STREAM}) WHERE event_offset IS NOT NULL"
)

RAPID_FIRE_SESSIONS_STREAM = f"""
SELECT DISTINCT ON (sender_id, burst_start) * EXCLUDE (tx_id) FROM {sql.burst_members(_TRANSFERS)}
"""

ROUND_TRIP_STREAM = f"""
WITH transfers AS {_TRANSFERS}
SELECT a.tx_id AS out_tx_id, b.tx_id AS back_tx_id, a.sender_id, a.recipient_id, a.tx_ts AS out_ts,
    b.tx_ts AS back_ts, a.amount AS out_amount, b.amount AS back_amount
FROM transfers a JOIN transfers b ON {sql.IS_ROUND_TRIP}
"""

ALERT_BRIDGE_STREAM = f"""
SELECT msg_offset, broker_ts AS point_ts, {sql.utc_date("broker_ts")} AS point_date, coalesce(a.tx_id, '') AS tx_id,
    (a.predicted_fraud IS TRUE)::VARCHAR AS predicted_fraud, coalesce(nullif(a.fraud_type, ''), 'none') AS fraud_type,
    coalesce(a.fraud_probability, 0) AS fraud_probability, (a.predicted_fraud IS TRUE)::INTEGER AS is_fraud,
    if(a.sender_lon IS NULL, NULL, a.sender_lat) AS sender_lat,
    if(a.sender_lat IS NULL, NULL, a.sender_lon) AS sender_lon,
    if(a.sender_lat IS NULL OR a.sender_lon IS NULL, NULL, coalesce(a.sender_city, '')) AS sender_city
FROM {sql.decode_table("alert_messages", ALERT)} a
WHERE a.fraud_probability IS NOT NULL OR NOT json_exists(doc, '$.fraud_probability')
"""

DASHBOARD_ROLLUP_STREAM = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS tx_per_min,
    count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_normal,
    100 * n_fraud / tx_per_min AS fraud_rate_pct
FROM (SELECT {sql.period_start("point_ts", 60)} AS window_start, is_fraud FROM ({ALERT_BRIDGE_STREAM}))
GROUP BY window_start
"""

ALERT_VERDICT_UPSERT = f"""
SELECT tx_id, point_ts AS verdict_ts, if(msg_offset IS NULL, 'store', 'topic') AS origin, fraud_probability,
    a.predicted_fraud = 'true' AS predicted_fraud, count(*) OVER (PARTITION BY tx_id) AS n_alerts
FROM (SELECT * FROM alert_points UNION ALL BY NAME {ALERT_BRIDGE_STREAM}) a WHERE tx_id <> ''
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY point_ts DESC, msg_offset DESC NULLS LAST) = 1
"""

DETECTOR_SERVICE = f"""
SELECT 'fraud_scoring' AS query_name, count(*) AS output_rows, count(*) AS messages FROM {sql.DECODED_PAYMENTS}
UNION ALL
SELECT 'tx_counts_5min', count(*), coalesce(sum(tx_count_last_5min), 0)::BIGINT FROM ({TX_COUNT_5MIN_STREAM})
UNION ALL
SELECT 'unique_recipients_1h', count(*), NULL FROM ({HOURLY_MESSAGE_RECIPIENTS})
"""
