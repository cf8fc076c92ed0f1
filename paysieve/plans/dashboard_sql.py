"""DuckDB reference queries for the jobs in :mod:`paysieve.plans.dashboard`, using their default settings."""

from paysieve.plans import shared_sql as sql

_MINUTE = sql.period_start("point_ts", 60)
_LATEST_POINTS = f"""(
    SELECT * FROM alert_points WHERE point_ts >= (SELECT max({_MINUTE}) - INTERVAL 840 SECOND FROM alert_points))"""
_IS_NAMED_FRAUD = "predicted_fraud = 'true' AND fraud_type NOT IN ('none', '')"
_IS_ON_MAP = (
    "predicted_fraud = 'true' AND isfinite(sender_lat) AND isfinite(sender_lon)"
)
_ALERTS = f"""(
    SELECT * FROM (
        SELECT tx_id, point_ts AS alert_ts FROM alert_points
        UNION ALL SELECT {sql.json_field("tx_id", "string")}, broker_ts FROM {sql.with_doc("alert_messages")})
    WHERE tx_id <> '')"""

ALERT_RANGE_SCAN = f"""
SELECT tx_id, point_ts, {sql.utc_date("point_ts")} AS point_date, * EXCLUDE (tx_id, point_ts) FROM {_LATEST_POINTS}
"""

THROUGHPUT_1M = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS tx_per_min
FROM (SELECT {_MINUTE} AS window_start FROM alert_points) GROUP BY window_start
"""

FRAUD_RATE_1M = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, 100 * sum(is_fraud) / count(*) AS fraud_rate_pct,
    CASE WHEN fraud_rate_pct >= 15 THEN 'red' WHEN fraud_rate_pct >= 5 THEN 'yellow' ELSE 'green' END AS level
FROM (SELECT {_MINUTE} AS window_start, is_fraud FROM alert_points) GROUP BY window_start
"""

SCENARIO_COUNTS = f"""
SELECT fraud_type, count(*) AS n_alerts, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM alert_points WHERE {_IS_NAMED_FRAUD} GROUP BY fraud_type
"""

SCENARIO_PIVOT = f"""
SELECT count(*) FILTER (fraud_type = 'account_takeover') AS account_takeover,
    count(*) FILTER (fraud_type = 'rapid_fire') AS rapid_fire,
    count(*) FILTER (fraud_type = 'geo_anomaly') AS geo_anomaly,
    count(*) FILTER (fraud_type = 'round_trip') AS round_trip,
    count(*) FILTER (fraud_type = 'layering') AS layering,
    count(*) - account_takeover - rapid_fire - geo_anomaly - round_trip - layering AS other_types
FROM alert_points WHERE {_IS_NAMED_FRAUD}
"""

GPS_POINTS = f"SELECT point_ts, tx_id, sender_lat, sender_lon, fraud_type FROM alert_points WHERE {_IS_ON_MAP}"

POINTS_UNPIVOT = """
SELECT * FROM (
    SELECT point_ts, tx_id, unnest(['fraud_probability', 'is_fraud', 'sender_lat', 'sender_lon']) AS field_name,
        'fraud_alert' AS measurement, predicted_fraud, fraud_type,
        unnest([fraud_probability, is_fraud, sender_lat, sender_lon]) AS field_value
    FROM alert_points)
WHERE isfinite(field_value)
"""

DASHBOARD_REFRESH = f"""
WITH shown AS (SELECT *, {_MINUTE} + INTERVAL 60 SECOND AS minute_end FROM {_LATEST_POINTS})
SELECT 'map' AS panel, point_ts AS panel_ts, fraud_type, tx_id, NULL::DOUBLE AS metric, sender_lat, sender_lon
FROM shown WHERE {_IS_ON_MAP}
UNION ALL BY NAME
SELECT 'throughput' AS panel, minute_end AS panel_ts, count(*) AS metric FROM shown GROUP BY minute_end
UNION ALL BY NAME
SELECT 'fraud_rate' AS panel, minute_end AS panel_ts, 100 * avg(is_fraud) AS metric FROM shown GROUP BY minute_end
UNION ALL BY NAME
SELECT 'scenarios' AS panel, fraud_type, count(*) AS metric FROM shown WHERE {_IS_NAMED_FRAUD} GROUP BY fraud_type
"""

ALERT_RECALL_BY_SCENARIO = """
SELECT if(fraud_type = '', 'none', fraud_type) AS scenario, count(*) AS n_payments,
    count(*) FILTER (predicted_fraud = 'true') AS n_flagged, n_flagged / n_payments AS flagged_share
FROM (SELECT * FROM alert_points WHERE tx_id <> '' QUALIFY point_ts = max(point_ts) OVER (PARTITION BY tx_id))
GROUP BY scenario
"""

UNSCORED_PAYMENTS = f"""
SELECT tx_id, sender_id, tx_ts, is_fraud FROM {sql.UNIQUE_PAYMENTS} WHERE tx_id NOT IN (SELECT tx_id FROM {_ALERTS})
"""

# Exact delays for checking the approximate quantiles returned by alert_latency.
DAILY_ALERT_DELAYS = f"""
SELECT {sql.utc_date("tx_ts")} AS tx_date, list(delay_ms ORDER BY delay_ms) AS delays_ms
FROM (
    SELECT tx_ts, (epoch_us(min(alert_ts)) - epoch_us(tx_ts)) / 1e3 AS delay_ms
    FROM {sql.UNIQUE_PAYMENTS} JOIN {_ALERTS} USING (tx_id) WHERE tx_ts IS NOT NULL GROUP BY tx_id, tx_ts)
GROUP BY tx_date
"""
