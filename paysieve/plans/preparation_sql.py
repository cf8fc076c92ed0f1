"""DuckDB reference queries for the jobs in :mod:`paysieve.plans.preparation`."""

from paysieve.plans import shared_sql as sql
from paysieve.schemas import DATASET
from paysieve.training.cleaning import NUMERIC_COLUMNS
from paysieve.training.features import FEATURES

_FLAGS = ("device_trusted", "device_changed", "is_offhours_login")

_TYPED_ROWS = f"""(
    SELECT * REPLACE (
        {", ".join(f"{sql.parse_number(name)} AS {name}" for name in NUMERIC_COLUMNS)},
        {", ".join(f"({sql.parse_boolean(name)})::INTEGER AS {name}" for name in _FLAGS)},
        {sql.parse_iso_timestamp("tx_ts")} AS tx_ts, {sql.parse_iso_timestamp("event_ts")} AS event_ts, {sql.parse_label("label")} AS label)
    FROM training_rows)"""

_ROWS_WITH_OUTCOME = f"""(
    SELECT * EXCLUDE (broken), coalesce(broken,
        if(row_no = min(row_no) OVER (PARTITION BY broken, tx_id), 'kept', 'duplicate')) AS outcome
    FROM (
        SELECT *, CASE WHEN label IS NULL THEN 'bad_label' WHEN amount IS NULL THEN 'missing_amount'
            WHEN amount <= 0 THEN 'nonpositive_amount' WHEN sender_id IS NULL THEN 'missing_sender'
            WHEN recipient_id IS NULL THEN 'missing_recipient' WHEN sender_id = recipient_id THEN 'self_payment'
            WHEN tx_ts IS NULL THEN 'bad_time' END AS broken
        FROM {_TYPED_ROWS}))"""


def _features(has_average: str, event_delay: str) -> str:
    utc_ts = "make_timestamp(epoch_us(tx_ts))"
    passthrough_columns = ", ".join(
        f"{name}::{data_type} AS {name}" for name, data_type in FEATURES.kinds[:15]
    )
    return f"""{passthrough_columns}, hour({utc_ts})::INTEGER AS "hour", (isodow({utc_ts}) - 1)::INTEGER AS dayofweek,
        (isodow({utc_ts}) > 5)::INTEGER AS is_weekend, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log1p,
        CASE WHEN {has_average} THEN amount / sender_avg_amount END AS amount_to_sender_avg,
        {event_delay} AS event_delay_sec, sender_id || '->' || recipient_id AS sender_recipient_pair"""


LABEL_SHARE = f"""
SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM {_TYPED_ROWS} GROUP BY label
"""

PROFILE_NUMERIC = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n_present, count(*) - count(x) AS n_missing, avg(x) AS mean,
        stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {sql.parse_number(name)} AS x FROM training_rows)"""
    for name in NUMERIC_COLUMNS
)

PROFILE_TEXT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_present, count(*) AS n_distinct,
        first(x ORDER BY n DESC, x) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {name} AS x, count(*) AS n FROM training_rows WHERE {name} IS NOT NULL GROUP BY x)"""
    for name in DATASET.names
)

TRAINING_CLEAN = (
    f"SELECT * EXCLUDE (outcome) FROM {_ROWS_WITH_OUTCOME} WHERE outcome = 'kept'"
)

TRAINING_CLEAN_REPORT = f"SELECT outcome, label, count(*) AS n_rows FROM {_ROWS_WITH_OUTCOME} GROUP BY outcome, label"

CLASS_WEIGHTS = f"""
SELECT label, n_rows, sum(n_rows) OVER () / (2 * n_rows) AS balanced_weight,
    sum(if(label = 0, n_rows, 0)) OVER () / n_rows AS boost_weight
FROM (SELECT label, count(*) AS n_rows FROM ({TRAINING_CLEAN}) GROUP BY label)
"""

TRAINING_FEATURES = f"""
SELECT row_no, {_features("sender_avg_amount <> 0", sql.seconds_between("tx_ts", "event_ts"))}, label
FROM ({TRAINING_CLEAN})
"""

MESSAGE_FEATURES = f"SELECT msg_offset, {_features('sender_avg_amount > 0', '0::DOUBLE')} FROM {sql.DECODED_PAYMENTS}"


def _parity_sql(name: str) -> str:
    mean = f"avg({name})" if name in FEATURES.numeric else "max(NULL::DOUBLE)"
    is_unseen = f"{name} NOT IN (SELECT {name} FROM train WHERE {name} IS NOT NULL)"
    unseen_share = (
        f"avg(({is_unseen})::INTEGER)"
        if name in FEATURES.categorical
        else "max(NULL::DOUBLE)"
    )
    return f"""
    SELECT '{name}' AS feature,
        (SELECT avg(({name} IS NULL)::INTEGER) FROM train) AS train_missing_share,
        (SELECT avg(({name} IS NULL)::INTEGER) FROM serve) AS serve_missing_share,
        (SELECT {mean} FROM train) AS train_mean, (SELECT {mean} FROM serve) AS serve_mean,
        (SELECT {unseen_share} FROM serve WHERE {name} IS NOT NULL) AS unseen_share"""


TRAIN_SERVE_PARITY = f"""
WITH train AS MATERIALIZED ({TRAINING_FEATURES}), serve AS MATERIALIZED ({MESSAGE_FEATURES})
{" UNION ALL ".join(map(_parity_sql, FEATURES.names))}
"""


def _standardise_sql(name: str) -> str:
    has_variance = f"min({name}) OVER () < max({name}) OVER ()"
    return f'if({has_variance}, ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER (), 0::DOUBLE) AS "{name}"'


NUMERIC_PREPROCESS = f"""
WITH filled AS (
    SELECT row_no, {", ".join(f'coalesce({name}, median({name}) OVER ()) AS "{name}"' for name in FEATURES.numeric)}
    FROM ({TRAINING_FEATURES}))
SELECT row_no, {", ".join(map(_standardise_sql, FEATURES.numeric))} FROM filled
"""


def _categories_sql(feature_index: int, name: str) -> str:
    return f"""
    SELECT {feature_index} AS feature_no, '{name}' AS feature, coalesce({name}, fill) AS category, count(*) AS n_rows,
        bool_or(coalesce({name}, fill) = fill) AS is_fill
    FROM (SELECT {name}, (
        SELECT {name} FROM train WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1
        ) AS fill FROM train)
    WHERE fill IS NOT NULL GROUP BY category"""


CATEGORY_VOCABULARY = f"""
WITH train AS MATERIALIZED ({TRAINING_FEATURES})
SELECT feature, category, n_rows, is_fill, row_number() OVER (ORDER BY feature_no, category) - 1 AS slot
FROM ({" UNION ALL ".join(_categories_sql(*indexed_feature) for indexed_feature in enumerate(FEATURES.categorical))})
"""


def _slot(name: str) -> str:
    fill_value = (
        f"(SELECT category FROM vocabulary WHERE feature = '{name}' AND is_fill)"
    )
    return f"(SELECT slot FROM vocabulary WHERE feature = '{name}' AND category = coalesce({name}, {fill_value}))"


ONE_HOT_ENCODE = f"""
WITH vocabulary AS MATERIALIZED ({CATEGORY_VOCABULARY})
SELECT msg_offset, {", ".join(f"{_slot(name)} AS {name}_slot" for name in FEATURES.categorical)},
    (SELECT count(*) FROM vocabulary) AS vector_size
FROM ({MESSAGE_FEATURES})
"""
