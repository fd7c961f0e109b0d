"""DuckDB reference queries for the ``monitoring`` plans."""

from topicferry.plans import common_sql as sql

_MESSAGE_SIZES = f"""
WITH {sql.TEXTS_CTE}, {sql.WRITER_SCHEMA_CTE}, {sql.JOB_KINDS_CTE}
SELECT topic, partition_no, msg_offset, job_kind,
    coalesce(octet_length(msg_value), 0) AS input_bytes,
    strlen({sql.published("job_kind")}) // 2 AS output_bytes
FROM texts, writer, kinds WHERE output_bytes IS NOT NULL
"""

PARTITION_POSITIONS = """
SELECT topic, partition_no, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS next_offset,
    count(*) AS messages, next_offset - earliest_offset - messages AS missing_offsets
FROM topic_messages GROUP BY topic, partition_no
"""

INPUT_QUALITY_BY_TOPIC = f"""
WITH {sql.TEXTS_CTE}
SELECT topic, count(*) AS messages,
    count(*) FILTER (msg_value IS NULL) AS null_values,
    count(*) FILTER (text = '') AS empty_values,
    count(*) FILTER (encode(text) <> msg_value) AS repaired_values,
    count(*) FILTER (regexp_matches(text, '[{sql.ESCAPED_CHARACTERS}]')) AS escaped_values,
    count(msg_key) AS dropped_keys,
    count(*) FILTER (len(headers) > 0) AS dropped_headers
FROM texts GROUP BY topic
"""

AVRO_BLOCKING_MESSAGES = """
SELECT topic, partition_no, blocking_offset,
    count(*) FILTER (blocking_offset IS NULL OR msg_offset < blocking_offset) AS passed,
    count(*) FILTER (msg_offset >= blocking_offset) AS blocked
FROM (
    SELECT *, min(msg_offset) FILTER (msg_value IS NULL) OVER (PARTITION BY topic, partition_no)
        AS blocking_offset
    FROM topic_messages
) GROUP BY ALL
"""

LATE_MESSAGES_BY_TOPIC = """
SELECT topic, count(*) AS messages, count(*) FILTER (msg_time < newest) AS late,
    count(*) FILTER (msg_time + INTERVAL 1 MINUTE < newest) AS over_a_minute,
    count(*) FILTER (msg_time + INTERVAL 1 HOUR < newest) AS over_an_hour,
    count(*) FILTER (msg_time + INTERVAL 1 DAY < newest) AS over_a_day,
    max(epoch_us(newest) - epoch_us(msg_time)) // 1000000 AS max_delay_seconds
FROM (
    SELECT *, max(msg_time) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS newest
    FROM topic_messages
) GROUP BY topic
"""

ENCODED_SIZE_BY_FORMAT = f"""
SELECT topic, job_kind, count(*) AS messages, sum(input_bytes)::BIGINT AS input_bytes,
    sum(output_bytes)::BIGINT AS output_bytes, max(output_bytes) AS max_bytes
FROM ({_MESSAGE_SIZES}) GROUP BY topic, job_kind
"""

ENCODED_SIZE_QUANTILES = f"""
SELECT topic, job_kind, count(*) AS messages, quantile_disc(output_bytes, 0.5) AS p50_bytes,
    quantile_disc(output_bytes, 0.95) AS p95_bytes, quantile_disc(output_bytes, 0.99) AS p99_bytes
FROM ({_MESSAGE_SIZES}) GROUP BY topic, job_kind
"""

OVERSIZE_OUTPUTS = f"SELECT * FROM ({_MESSAGE_SIZES}) WHERE output_bytes > 1048576"

LATEST_VALUE_PER_KEY = f"""
WITH {sql.TEXTS_CTE}
SELECT topic, hex(msg_key) AS key_hex, msg_time, text AS value
FROM texts WHERE msg_key IS NOT NULL
QUALIFY text IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY topic, msg_key ORDER BY msg_time DESC, partition_no DESC, msg_offset DESC)
"""

RELAY_VOLUME_BY_HOUR = f"""
WITH {sql.TEXTS_CTE}
SELECT date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS input_bytes,
    sum(strlen({sql.prefixed("text")}))::BIGINT AS output_bytes
FROM texts WHERE topic = 'transactions' GROUP BY hour_start
"""
