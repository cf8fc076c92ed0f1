"""DuckDB reference queries for the jobs in :mod:`paysieve.plans.archive`."""

from paysieve.plans import shared_sql as sql
from paysieve.schemas import APP_SIGNALS, DATASET

SCENARIO_ROWS = f"""
SELECT coalesce(nullif(fraud_type, ''), 'none') AS scenario, count(*) AS n_payments,
    count(DISTINCT sender_id) AS n_senders, count(*) / sum(count(*)) OVER () AS share
FROM {sql.UNIQUE_PAYMENTS} GROUP BY scenario
"""

PAYMENTS_TIME_ORDER = f"""
SELECT tx_id, row_number() OVER (ORDER BY tx_ts NULLS LAST, tx_id) AS seq_no, tx_ts, sender_id
FROM {sql.UNIQUE_PAYMENTS}
"""

IP_PUBLIC = f"""
SELECT tx_id, sender_ip,
    CASE WHEN coalesce(sender_ip, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(sender_ip, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}') OR list_max(octets) > 255
            THEN 'malformed'
        WHEN octets[1] = 10 OR (octets[1] = 172 AND octets[2] BETWEEN 16 AND 31) OR octets[1:2] = [192, 168]
            THEN 'private'
        WHEN octets[1] = 127 THEN 'loopback'
        WHEN octets[1:2] = [169, 254] THEN 'link_local'
        WHEN octets[1] = 0 OR octets[1] > 223 OR octets[4] IN (0, 255) THEN 'out_of_range'
        ELSE 'public' END AS ip_class,
    ip_class = 'public' AS is_public
FROM (SELECT *, try_cast(string_split(sender_ip, '.') AS INTEGER[]) AS octets FROM {sql.UNIQUE_PAYMENTS})
"""

EMBED_APP_FIELDS = f"""
SELECT p.* EXCLUDE ({", ".join(APP_SIGNALS)}),
    {", ".join(f"if(e.event_id IS NULL, p.{name}, e.{name}) AS {name}" for name in APP_SIGNALS)}, e.event_id
FROM {sql.UNIQUE_PAYMENTS} p LEFT JOIN {sql.FIRST_EVENTS} e ON e.tx_id = p.tx_id
"""

PAYMENT_EVENT_RECONCILE = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY tx_id) AS n FROM (SELECT DISTINCT * FROM app_events WHERE tx_id IS NOT NULL))
SELECT DISTINCT coalesce(p.tx_id, e.tx_id) AS tx_id,
    CASE WHEN p.tx_id IS NULL THEN 'no_payment'
        WHEN e.tx_id IS NULL THEN 'no_event'
        WHEN n > 1 THEN 'many_events'
        WHEN user_id IS DISTINCT FROM sender_id THEN 'user_mismatch'
        WHEN coalesce(abs({sql.seconds_between("tx_ts", "event_ts")}) > 10, true) THEN 'time_mismatch'
        WHEN {" OR ".join(f"p.{name} IS DISTINCT FROM e.{name}" for name in APP_SIGNALS)} THEN 'field_mismatch'
    END AS problem,
    coalesce(n, 0) AS n_events
FROM {sql.UNIQUE_PAYMENTS} p FULL JOIN counted e ON e.tx_id = p.tx_id WHERE problem IS NOT NULL
"""

ACCOUNT_SEGMENT = """
SELECT user_id,
    CASE WHEN account_age_days BETWEEN 1 AND 30 AND avg_tx_amount >= 500 AND NOT isnan(avg_tx_amount) THEN 'fraudster'
        WHEN account_age_days BETWEEN 1 AND 90 AND monthly_tx_count BETWEEN 30 AND 200 THEN 'mule'
        ELSE 'normal' END AS segment
FROM accounts
"""

MULE_INFLOW = f"""
WITH segments AS ({ACCOUNT_SEGMENT})
SELECT tx_id, sender_id, recipient_id, amount, tx_ts, coalesce(segment, 'unknown') AS sender_segment
FROM {sql.VALID_PAYMENTS} LEFT JOIN segments ON user_id = sender_id
WHERE recipient_id IN (SELECT user_id FROM segments WHERE segment = 'mule')
"""

SENDER_PROFILE = f"""
SELECT sender_id, count(*) AS n_payments, avg(amount) AS avg_amount, min(tx_ts) AS first_ts, max(tx_ts) AS last_ts,
    ({sql.utc_date("last_ts")} - {sql.utc_date("first_ts")})::INTEGER AS age_days,
    30 * n_payments / (age_days + 1) AS tx_per_30_days
FROM {sql.VALID_PAYMENTS} GROUP BY sender_id
"""

PROFILE_ENRICH = f"""
SELECT tx_id, sender_id, amount, user_id IS NOT NULL AS has_account, home_city, account_age_days, monthly_tx_count,
    avg_tx_amount, count(*) OVER sender AS observed_count, avg(amount) OVER sender AS observed_avg_amount,
    amount / observed_avg_amount AS amount_to_observed_avg
FROM {sql.VALID_PAYMENTS} LEFT JOIN accounts ON user_id = sender_id WINDOW sender AS (PARTITION BY sender_id)
"""

UNKNOWN_DEVICE_PAYMENTS = f"""
WITH listed AS (SELECT user_id, unnest(devices) AS device FROM accounts)
SELECT tx_id, sender_id, p.device_id, if(count(listed.user_id) = 0, 'unregistered', 'untrusted') AS device_status,
    device_trusted AS claimed_trusted
FROM {sql.UNIQUE_PAYMENTS} p LEFT JOIN listed ON listed.user_id = sender_id AND listed.device.device_id = p.device_id
WHERE p.device_id IS NOT NULL AND sender_id IN (SELECT user_id FROM accounts)
GROUP BY tx_id, sender_id, p.device_id, device_trusted HAVING count(*) FILTER (listed.device.trusted) = 0
"""


def _trailing_window_sql(agg_expr: str, window_sec: int, alias: str) -> str:
    return f"""
    SELECT tx_id, sender_id, tx_ts, {agg_expr} OVER (
        PARTITION BY sender_id ORDER BY epoch_us(tx_ts)
        RANGE BETWEEN {window_sec * 1_000_000} PRECEDING AND CURRENT ROW) AS {alias}
    FROM {sql.UNIQUE_PAYMENTS} WHERE sender_id IS NOT NULL AND tx_ts IS NOT NULL"""


TX_COUNT_TRAILING_5MIN = _trailing_window_sql("count(*)", 300, "tx_count_last_5min")

UNIQUE_RECIPIENTS_TRAILING_1H = _trailing_window_sql(
    "count(DISTINCT recipient_id)", 3_600, "unique_recipients_1h"
)

UNIQUE_RECIPIENTS_1H_EXACT = f"""
WITH slotted AS (
    SELECT *, {sql.period_start("tx_ts", 3_600)} AS window_start,
        count(*) OVER (PARTITION BY sender_id, {sql.period_start("tx_ts", 300)}) AS n_in_slot
    FROM {sql.UNIQUE_PAYMENTS} WHERE tx_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 3600 SECOND AS window_end, sender_id, count(*) AS n_payments,
    count(DISTINCT recipient_id) AS unique_recipients_1h, max(n_in_slot) AS max_tx_count_5min
FROM slotted GROUP BY window_start, sender_id
"""

DATASET_EXPORT = f"""
WITH dataset AS (
    SELECT p.* EXCLUDE ({", ".join(APP_SIGNALS)}), is_fraud::INTEGER AS label, e.* EXCLUDE (user_id, tx_id)
    FROM {sql.UNIQUE_PAYMENTS} p JOIN {sql.FIRST_EVENTS} e ON e.tx_id = p.tx_id)
SELECT 'jsonl' AS file_format, * FROM dataset
UNION ALL
SELECT 'csv', * REPLACE (
    {", ".join(f"nullif({field.name}, '') AS {field.name}" for field in DATASET if field.kind == "string")})
FROM dataset
"""
