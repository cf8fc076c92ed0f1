"""DuckDB reference queries for the jobs in :mod:`paysieve.plans.detection`, using their default rules."""

from paysieve.plans import shared_sql as sql
from paysieve.plans.archive_sql import MULE_INFLOW


def _inside(box: str) -> str:
    return f"sender_lat BETWEEN {box}.lat_min AND {box}.lat_max AND sender_lon BETWEEN {box}.lon_min AND {box}.lon_max"


ACCOUNT_TAKEOVER = f"""
WITH signs AS (
    SELECT p.tx_id, sender_id,
        EXISTS (FROM city_boxes b WHERE high_risk AND city <> sender_city AND {_inside("b")}) AS risky_place,
        device_trusted IS FALSE AS untrusted_device,
        e.device_changed IS TRUE AS changed_device,
        e.is_offhours_login IS TRUE AS offhours,
        (new_device_id = device_id AND starts_with(device_id, 'unknown-')) IS TRUE AS unknown_device,
        (e.pin_failures >= 3) IS TRUE AS many_pin_failures
    FROM {sql.VALID_PAYMENTS} p JOIN {sql.FIRST_EVENTS} e ON e.tx_id = p.tx_id)
SELECT *,
    risky_place::INTEGER + untrusted_device::INTEGER + changed_device::INTEGER + offhours::INTEGER
        + unknown_device::INTEGER + many_pin_failures::INTEGER AS n_signs,
    n_signs = 6 AS is_takeover
FROM signs WHERE n_signs > 0
"""

RAPID_FIRE = f"""
SELECT tx_id, sender_id, tx_ts, count(*) OVER (
    PARTITION BY sender_id ORDER BY epoch_us(tx_ts) RANGE BETWEEN 70000000 PRECEDING AND CURRENT ROW) AS n_recent
FROM {sql.VALID_PAYMENTS} WHERE amount BETWEEN 5 AND 50 QUALIFY n_recent >= 8
"""

RAPID_FIRE_SESSIONS = f"SELECT * FROM {sql.burst_members(sql.VALID_PAYMENTS)}"

GEO_ANOMALY = f"""
SELECT tx_id, sender_id, sender_city, here.city AS located_city, here.country = home.country AS same_country,
    here.high_risk,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(sender_lat - lat) / 2), 2)
        + cos(radians(sender_lat)) * cos(radians(lat)) * pow(sin(radians(sender_lon - lon) / 2), 2)))) AS distance_km
FROM {sql.VALID_PAYMENTS}
JOIN (SELECT *, (lat_min + lat_max) / 2 AS lat, (lon_min + lon_max) / 2 AS lon FROM city_boxes) home
    ON home.city = sender_city
LEFT JOIN city_boxes here ON {_inside("here")}
WHERE isfinite(sender_lat) AND abs(sender_lat) <= 90 AND isfinite(sender_lon) AND abs(sender_lon) <= 180
    AND NOT ({_inside("home")})
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY here.city) = 1
"""

ROUND_TRIP = f"""
SELECT a.tx_id AS out_tx_id, b.tx_id AS back_tx_id, a.sender_id, a.recipient_id,
    {sql.seconds_between("a.tx_ts", "b.tx_ts")} AS gap_sec, b.amount / a.amount AS amount_ratio
FROM {sql.VALID_PAYMENTS} a JOIN {sql.VALID_PAYMENTS} b ON {sql.IS_ROUND_TRIP}
"""

_IS_NEXT_HOP = (
    f"b.sender_id = a.recipient_id AND {sql.follows('a', 'b', (60, 300), (0.85, 0.98))}"
)

_CHAIN_PATHS = f"""(
    WITH RECURSIVE kept AS ({MULE_INFLOW}),
    paths AS (
        SELECT [tx_id] AS ids, [sender_id, recipient_id] AS parties, tx_ts AS first_ts, amount AS first_amount,
            recipient_id, tx_ts, amount
        FROM kept
        UNION ALL
        SELECT list_append(ids, b.tx_id), list_append(parties, b.recipient_id), first_ts, first_amount,
            b.recipient_id, b.tx_ts, b.amount
        FROM paths a JOIN kept b ON {_IS_NEXT_HOP} WHERE len(ids) < 5 AND NOT list_contains(parties, b.recipient_id))
    SELECT * FROM paths WHERE len(ids) >= 3)"""

LAYERING_CHAINS = f"""
SELECT array_to_string(ids, '>') AS chain, len(ids)::INTEGER AS n_hops, parties[1] AS origin_id,
    recipient_id AS final_id, first_ts, tx_ts AS last_ts, first_amount, amount AS last_amount
FROM {_CHAIN_PATHS}
"""

LAYERING_DEPTH = f"""
WITH RECURSIVE kept AS ({MULE_INFLOW}),
links AS (SELECT a.tx_id AS earlier, b.tx_id AS later FROM kept a JOIN kept b ON {_IS_NEXT_HOP}),
reached AS (
    SELECT tx_id, 1 AS depth, tx_id AS origin_tx_id, sender_id AS origin_id FROM kept
    UNION
    SELECT later, depth + 1, origin_tx_id, origin_id FROM reached JOIN links ON earlier = tx_id)
SELECT * FROM reached WHERE depth > 1
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY depth DESC, origin_tx_id) = 1
"""

_LAYERED_IDS = f"SELECT unnest(ids) AS tx_id FROM {_CHAIN_PATHS}"
_ROUND_TRIP_IDS = f"SELECT unnest([out_tx_id, back_tx_id]) AS tx_id FROM ({ROUND_TRIP})"

MULE_RINGS = f"""
WITH RECURSIVE linking AS (
    SELECT * FROM {sql.UNIQUE_PAYMENTS} WHERE tx_id IN ({_LAYERED_IDS} UNION {_ROUND_TRIP_IDS})),
neighbours AS (
    SELECT sender_id AS one, recipient_id AS another FROM linking UNION SELECT recipient_id, sender_id FROM linking),
reachable AS (
    SELECT one AS user_id, one AS reached FROM neighbours
    UNION
    SELECT another, reached FROM reachable JOIN neighbours ON one = user_id WHERE reached < another),
members AS (SELECT user_id, min(reached) AS ring_id FROM reachable GROUP BY user_id),
traffic AS (SELECT ring_id, count(*) AS n FROM linking JOIN members ON user_id = sender_id GROUP BY ring_id)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, n AS ring_payments
FROM members JOIN traffic USING (ring_id)
"""

ALL_DETECTORS = f"""
WITH hits AS (
    SELECT tx_id, 'account_takeover' AS scenario FROM ({ACCOUNT_TAKEOVER}) WHERE is_takeover
    UNION SELECT tx_id, 'rapid_fire' FROM ({RAPID_FIRE_SESSIONS})
    UNION SELECT tx_id, 'geo_anomaly' FROM ({GEO_ANOMALY})
    UNION SELECT tx_id, 'round_trip' FROM ({_ROUND_TRIP_IDS})
    UNION SELECT tx_id, 'layering' FROM ({_LAYERED_IDS}))
SELECT tx_id, scenario, sender_id, tx_ts FROM hits JOIN {sql.UNIQUE_PAYMENTS} USING (tx_id)
"""

DETECTOR_QUALITY = f"""
WITH flagged AS ({ALL_DETECTORS}),
labelled AS (SELECT DISTINCT tx_id, fraud_type AS scenario FROM payments),
counted AS (
    SELECT name AS scenario,
        (SELECT count(*) FROM flagged WHERE flagged.scenario = name) AS n_flagged,
        (SELECT count(*) FROM labelled WHERE labelled.scenario = name) AS n_labelled,
        (SELECT count(*) FROM flagged JOIN labelled USING (tx_id, scenario) WHERE flagged.scenario = name) AS n_both
    FROM (SELECT unnest(['account_takeover', 'rapid_fire', 'geo_anomaly', 'round_trip', 'layering']) AS name))
SELECT *, n_both / nullif(n_flagged, 0) AS "precision", n_both / nullif(n_labelled, 0) AS recall FROM counted
"""
