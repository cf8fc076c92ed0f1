"""Shared SQL fragments for the DuckDB reference queries.

The queries define each job's expected output, favouring simplicity over scalability, so that
tests can compare the Spark jobs against an independent implementation.
"""

from __future__ import annotations

from paysieve.schemas import APP_EVENT, PAYMENT, RecordSchema

_DATE_AND_TIME = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
)
_ZONE = "(Z|[+-][0-9]{2}:[0-9]{2})"
_DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def parse_iso_timestamp(expr: str) -> str:
    return f"""try_cast(CASE WHEN regexp_full_match({expr}, '{_DATE_AND_TIME}{_ZONE}') THEN {expr}
        WHEN regexp_full_match({expr}, '{_DATE_AND_TIME}') THEN {expr} || 'Z' END AS TIMESTAMPTZ)"""


def period_start(ts: str, seconds: int | str) -> str:
    period_us = f"({seconds} * 1000000::BIGINT)"
    return f"make_timestamptz(epoch_us({ts}) - (epoch_us({ts}) % {period_us} + {period_us}) % {period_us})"


def utc_date(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))::DATE"


def seconds_between(start_ts: str, end_ts: str) -> str:
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"


def parse_number(expr: str) -> str:
    number = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL}') AND isfinite({number}) THEN {number} END"


def parse_boolean(expr: str) -> str:
    return f"CASE WHEN lower({expr}) IN ('true', '1') THEN true WHEN lower({expr}) IN ('false', '0') THEN false END"


def parse_label(expr: str) -> str:
    normalised = f"lower(trim({expr}, ' '))"
    return f"""CASE WHEN {normalised} IN ('1', 'true', 'fraud', 'yes') THEN 1
        WHEN {normalised} IN ('0', 'false', 'normal', 'no') THEN 0 END"""


def json_kind(key: str) -> str:
    return f"json_type(doc, '$.{key}')"


def json_field(key: str, data_type: str) -> str:
    """Build SQL that extracts a top-level JSON field from ``doc`` as ``data_type``, or null if it is incompatible."""
    json_type = json_kind(key)
    text = f"(doc ->> '$.{key}')"
    is_number = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast({text} AS DOUBLE))"
    return {
        "string": f"CASE WHEN {json_type} IN ('VARCHAR', 'BOOLEAN') OR {is_number} THEN {text} END",
        "double": f"CASE WHEN {is_number} THEN try_cast({text} AS DOUBLE) END",
        "int": f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS INTEGER) END",
        "boolean": f"CASE WHEN {json_type} = 'BOOLEAN' THEN {text} = 'true' END",
        "timestamp": parse_iso_timestamp(text),
    }[data_type]


def with_doc(table: str, column: str = "msg_value") -> str:
    """Build a subquery that adds ``doc``: the value of ``column`` if it is a valid JSON object, otherwise null."""
    return f"""(SELECT *, CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\\s*[{{]') THEN {column} END AS doc
        FROM {table})"""


def decode_table(table: str, schema: RecordSchema, column: str = "msg_value") -> str:
    fields = ", ".join(
        f"{json_field(field.wire_name, field.kind)} AS {field.name}" for field in schema
    )
    return f"(SELECT *, {fields} FROM {with_doc(table, column)} WHERE doc IS NOT NULL)"


def follows(
    earlier: str,
    later: str,
    delay_range_sec: tuple[int, int],
    ratio_range: tuple[float, float],
) -> str:
    """Build a predicate that bounds the delay and amount ratio of payment ``later`` relative to ``earlier``."""
    return f"""{later}.tx_ts BETWEEN {earlier}.tx_ts + INTERVAL {delay_range_sec[0]} SECOND
            AND {earlier}.tx_ts + INTERVAL {delay_range_sec[1]} SECOND
        AND {later}.amount BETWEEN {earlier}.amount * {ratio_range[0]} - 0.00505
            AND {earlier}.amount * {ratio_range[1]} + 0.00505"""


def burst_members(payments: str) -> str:
    """Build a subquery that selects the small payments belonging to a burst, with that burst's aggregates."""
    return f"""(
    WITH small AS (SELECT * FROM {payments} WHERE amount BETWEEN 5 AND 50),
    paused AS (
        SELECT *, tx_ts > lag(tx_ts) OVER (PARTITION BY sender_id ORDER BY tx_ts) + INTERVAL 5 SECOND AS after_pause
        FROM small),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sender_id ORDER BY tx_ts) AS session_no FROM paused)
    SELECT tx_id, sender_id, min(tx_ts) OVER w AS burst_start, max(tx_ts) OVER w AS burst_end,
        count(*) OVER w AS n_payments, count(DISTINCT recipient_id) OVER w AS n_recipients,
        sum(amount) OVER w AS total_amount
    FROM numbered WINDOW w AS (PARTITION BY sender_id, session_no) QUALIFY n_payments >= 8)"""


IS_VALID = "tx_ts IS NOT NULL AND sender_id <> recipient_id AND isfinite(amount) AND amount > 0"
IS_ROUND_TRIP = f"b.sender_id = a.recipient_id AND b.recipient_id = a.sender_id AND {follows('a', 'b', (30, 120), (0.90, 0.99))}"

UNIQUE_PAYMENTS = "(SELECT DISTINCT * FROM payments)"
VALID_PAYMENTS = f"(SELECT DISTINCT * FROM payments WHERE {IS_VALID})"
FIRST_EVENTS = """(SELECT * FROM app_events
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY event_ts NULLS LAST, event_id) = 1)"""

DECODED_PAYMENTS = decode_table("payment_messages", PAYMENT)
DECODED_EVENTS = decode_table("app_event_messages", APP_EVENT)

ALL_MESSAGES = """(
    SELECT 'transactions' AS topic, * FROM payment_messages
    UNION ALL SELECT 'app_events', * FROM app_event_messages
    UNION ALL SELECT 'alerts', * FROM alert_messages)"""
