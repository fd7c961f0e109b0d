"""DuckDB reference queries for the ``upkeep`` plans."""

ARCHIVE_INPUT_TOPICS = """
SELECT topic, partition_no, msg_offset, msg_time, time_type,
    hex(msg_key) AS key_hex, hex(msg_value) AS value_hex,
    CASE WHEN len(headers) = 0 THEN '' ELSE array_to_string(
        [coalesce(h.key, '') || coalesce('=' || hex(h.value), '') FOR h IN headers], ';')
    END AS headers_text
FROM (
    SELECT *, 1 AS arrival FROM archived_messages
    UNION ALL BY NAME
    SELECT *, 2 AS arrival FROM topic_messages
)
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset ORDER BY arrival) = 1
"""

# Partition assignment is an implementation detail of the job, so partition and offset are omitted.
NON_EMPTY_LINES = """
SELECT doc_id, line_no::INTEGER AS line_no, value
FROM (
    SELECT doc_id, unnest(lines) AS value, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
)
WHERE value <> ''
"""
