"""DuckDB reference queries for the ``schemas`` plans."""

from topicferry.plans import common_sql as sql

LATEST_SCHEMA_PER_SUBJECT = """
SELECT subject, version, schema_id, schema_text FROM schema_versions
QUALIFY version = max(version) OVER (PARTITION BY subject)
"""

CHECK_SCHEMA_VERSIONS = f"""
WITH {sql.SCHEMAS_CTE}
SELECT subject, version, verdict, name_nullable, is_latest FROM schemas
"""

REGISTER_SCHEMAS = """
WITH turns AS (
    SELECT subject, schema_text, row_number() OVER (ORDER BY requested_at, request_id) AS turn
    FROM schema_requests WHERE subject <> '' AND schema_text <> ''
), additions AS (
    SELECT subject, schema_text, row_number() OVER (PARTITION BY subject ORDER BY min(turn)) AS nth
    FROM turns ANTI JOIN schema_versions USING (subject, schema_text)
    GROUP BY subject, schema_text
), ids AS (
    SELECT schema_text, min(schema_id) AS schema_id FROM schema_versions GROUP BY schema_text
    UNION ALL
    SELECT schema_text, row_number() OVER (ORDER BY min(turn))
        + (SELECT coalesce(max(schema_id), 0) FROM schema_versions)
    FROM turns ANTI JOIN schema_versions USING (schema_text)
    GROUP BY schema_text
), highest AS (
    SELECT subject, max(version) AS version FROM schema_versions GROUP BY subject
)
SELECT subject, version, schema_id, schema_text, false AS added FROM schema_versions
UNION ALL
SELECT subject, (coalesce(version, 0) + nth)::INTEGER, schema_id, schema_text, true
FROM additions JOIN ids USING (schema_text) LEFT JOIN highest USING (subject)
"""

SCHEMA_USAGE = """
WITH frames AS (
    SELECT DISTINCT partition_no, msg_offset, msg_time,
        ('0x' || hex(msg_value)[3:10])::BIGINT AS frame_id
    FROM published_messages
    WHERE topic = 'export-framed' AND regexp_matches(hex(msg_value), '^00.{8}')
)
SELECT frame_id AS schema_id, count(*) AS messages, min(msg_time) AS first_time,
    max(msg_time) AS last_time,
    (SELECT count(DISTINCT subject) FROM schema_versions v WHERE v.schema_id = frame_id)
        AS subjects,
    frame_id IS NOT DISTINCT FROM (
        SELECT arg_max(v.schema_id, version) FROM schema_versions v
        WHERE subject = 'stream-out-value'
    ) AS is_latest
FROM frames GROUP BY frame_id
"""
