"""DuckDB reference queries for the jobs in :mod:`paysieve.plans.ingest`."""

from __future__ import annotations

from paysieve.plans import shared_sql as sql
from paysieve.schemas import APP_EVENT, DATASET, PAYMENT, Field

PAYMENT_DECODE = (
    f"SELECT msg_offset, {', '.join(PAYMENT.names)} FROM {sql.DECODED_PAYMENTS}"
)

APP_EVENT_DECODE = (
    f"SELECT msg_offset, {', '.join(APP_EVENT.names)} FROM {sql.DECODED_EVENTS}"
)


def _field_counts_sql(topic: str, field: Field) -> str:
    json_type = sql.json_kind(field.wire_name)
    is_valid = f"{sql.json_field(field.wire_name, field.kind)} IS NOT NULL"
    if field.kind == "string":
        is_valid = f"{json_type} = 'VARCHAR'"
    is_missing = f"""{json_type} IS NULL OR {json_type} = 'NULL'
        OR ({json_type} = 'DOUBLE' AND isnan(try_cast(doc ->> '$.{field.wire_name}' AS DOUBLE)))"""
    return f"""SELECT '{topic}' AS topic, '{field.wire_name}' AS field_name, count(*) FILTER ({is_valid}) AS n_valid,
        count(*) FILTER ({is_missing}) AS n_missing, count(*) - n_valid - n_missing AS n_mistyped
        FROM {topic}_docs WHERE doc IS NOT NULL"""


SCHEMA_VIOLATIONS = f"""
WITH transactions_docs AS {sql.with_doc("payment_messages")}, app_events_docs AS {sql.with_doc("app_event_messages")}
{" UNION ALL ".join(_field_counts_sql("transactions", field) for field in PAYMENT)}
UNION ALL {" UNION ALL ".join(_field_counts_sql("app_events", field) for field in APP_EVENT)}
"""

TOPIC_PEEK = f"""
SELECT topic, msg_offset, partition_no, msg_key,
    coalesce(
        CASE WHEN {sql.json_kind("tx_id")} = 'VARCHAR' THEN nullif(doc ->> '$.tx_id', '') END,
        CASE WHEN {sql.json_kind("event_id")} = 'VARCHAR' THEN nullif(doc ->> '$.event_id', '') END) AS record_id,
    coalesce({sql.json_field("is_fraud", "boolean")}, false) AS marked_fraud, msg_value
FROM {sql.with_doc(sql.ALL_MESSAGES)} WHERE topic <> 'alerts'
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY msg_offset) <= 10
"""

TOPIC_COUNTS = f"""
SELECT topic, partition_no, count(*) AS n_messages, count(*) - count(msg_key) AS n_keyless,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset, min(broker_ts) AS first_ts,
    max(broker_ts) AS last_ts, max(n_same_key) AS top_key_messages
FROM (SELECT *, count(msg_key) OVER (PARTITION BY topic, partition_no, msg_key) AS n_same_key FROM {sql.ALL_MESSAGES})
GROUP BY topic, partition_no
"""

LATE_PAYMENT_AUDIT = f"""
WITH timed AS (
    SELECT msg_offset, tx_ts, tx_ts <= broker_ts + INTERVAL 30 SECOND AS passes_guard,
        epoch_us({sql.period_start("broker_ts", 10)}) AS batch,
        {sql.period_start("tx_ts", 300)} + INTERVAL 300 SECOND AS window_end
    FROM {sql.DECODED_PAYMENTS} WHERE tx_ts IS NOT NULL)
SELECT msg_offset, tx_ts, max(tx_ts) OVER earlier - INTERVAL 30 SECOND AS cutoff_ts,
    max(tx_ts) FILTER (passes_guard) OVER earlier - INTERVAL 30 SECOND AS guarded_cutoff_ts,
    coalesce(window_end <= cutoff_ts, false) AS is_lost,
    coalesce(window_end <= guarded_cutoff_ts, false) AS is_lost_guarded
FROM timed WINDOW earlier AS (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_ACCEPTED_CSV_LINES = """(
    WITH cut AS (
        SELECT file_name, line_no, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN regexp_full_match(cell, '"([^"]|"")*"')
                THEN replace(substr(cell, 2, length(cell) - 2), '""', '"') ELSE cell END) AS cells
        FROM dataset_lines WHERE suffix(file_name, '.csv'))
    SELECT body.*, head.cells AS header FROM cut body JOIN cut head USING (file_name)
    WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.cells) = len(head.cells) AND body.cells <> head.cells)"""


def _csv_value_sql(field: Field) -> str:
    cell = f"nullif(cells[list_position(header, '{field.wire_name}')], '')"
    number = sql.parse_number(cell)
    expr_by_type = {
        "string": cell,
        "double": number,
        "int": f"CASE WHEN {number} = trunc({number}) THEN try_cast({number} AS INTEGER) END",
        "boolean": sql.parse_boolean(cell),
        "timestamp": sql.parse_iso_timestamp(cell),
    }
    return f"{sql.parse_label(cell) if field.name == 'label' else expr_by_type[field.kind]} AS {field.name}"


DATASET_CSV_INGEST = f"SELECT file_name, line_no, {', '.join(map(_csv_value_sql, DATASET))} FROM {_ACCEPTED_CSV_LINES}"

DATASET_JSONL_INGEST = f"""
SELECT file_name, line_no, {", ".join(DATASET.names)}
FROM {sql.decode_table("dataset_lines", DATASET, "line_text")} WHERE suffix(file_name, '.jsonl')
"""

DATASET_TARGET_DISCOVERY = f"""
SELECT file_name, line_no,
    list_filter(['label', 'is_fraud', 'target', 'fraud_label', 'fraud_type'],
        lambda candidate: list_contains(header, candidate))[1] AS target_column,
    (lower(trim(cells[list_position(header, target_column)], ' '))
        NOT IN ('', '0', 'false', 'normal', 'none', 'nan', 'no', 'not_fraud'))::INTEGER AS label
FROM {_ACCEPTED_CSV_LINES} WHERE target_column IS NOT NULL
"""
