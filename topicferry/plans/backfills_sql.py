"""DuckDB reference queries for the ``backfills`` plans."""

from topicferry.plans import common_sql as sql

_JOBS_CTE = """
jobs AS (
    SELECT job_id, job_kind, coalesce(job_name, 'PublishJsonJob') AS job_name,
        coalesce(input_topic, if(job_kind = 'modify', 'transactions', 'stream-in')) AS in_topic,
        coalesce(output_topic, if(job_kind = 'modify', 'fraud', 'stream-out')) AS out_topic
    FROM job_configs
)"""

DECODE_VALUES = f"""
WITH {sql.TEXTS_CTE}
SELECT topic, partition_no, msg_offset, text AS value,
    coalesce(encode(text) <> msg_value, false) AS repaired
FROM texts
"""

BUILD_RECORDS = f"""
WITH {sql.TEXTS_CTE}
SELECT partition_no, msg_offset, text AS name, 'PublishJsonJob' AS job, text IS NOT NULL AS valid
FROM texts WHERE topic = 'stream-in'
"""

BACKFILL_PREFIXED = f"""
WITH {sql.TEXTS_CTE}
SELECT topic, partition_no, msg_offset, msg_time::DATE AS msg_day, {sql.prefixed("text")} AS value
FROM texts
"""

BACKFILL_JSON = f"""
WITH {sql.TEXTS_CTE}
SELECT topic, partition_no, msg_offset, {sql.json_record("text")} AS value FROM texts
"""

BACKFILL_AVRO = f"""
WITH {sql.TEXTS_CTE}
SELECT topic, partition_no, msg_offset, if(text IS NULL, 'null_refused', 'published') AS status,
    {sql.avro_record("text")} AS value_hex
FROM texts
"""

_SELECT_FRAMED_WITH_STATUS = f"""
SELECT topic, partition_no, msg_offset, schema_id,
    CASE WHEN subject IS NULL THEN 'no_subject'
        WHEN verdict <> 'usable' THEN 'unusable_schema'
        WHEN text IS NULL AND NOT name_nullable THEN 'null_refused'
        ELSE 'published' END AS status,
    CASE WHEN status = 'published' THEN {sql.framed_record("schemas", "text")} END AS value_hex
"""

BACKFILL_FRAMED_BY_TOPIC = f"""
WITH {sql.TEXTS_CTE}, {sql.SCHEMAS_CTE}
{_SELECT_FRAMED_WITH_STATUS}
FROM texts LEFT JOIN schemas ON subject = topic || '-value' AND is_latest
"""

BACKFILL_FRAMED_AS_OF = f"""
WITH {sql.TEXTS_CTE}, {sql.SCHEMAS_CTE},
dated AS (
    SELECT *, (
        SELECT max(version)
        FROM schema_versions LEFT JOIN schema_registrations USING (subject, version)
        WHERE subject = topic || '-value' AND coalesce(registered_at <= msg_time, true)
    ) AS latest_then
    FROM texts
)
{_SELECT_FRAMED_WITH_STATUS}
FROM dated LEFT JOIN schemas ON subject = topic || '-value' AND version = latest_then
"""

PUBLISH_DOCUMENTS_AVRO = f"""
SELECT doc_id, {sql.avro_record("text")} AS value_hex FROM documents WHERE text IS NOT NULL
"""

RUN_CONFIGURED_JOBS = f"""
WITH {sql.TEXTS_CTE}, {sql.WRITER_SCHEMA_CTE}, {_JOBS_CTE}
SELECT job_id, partition_no, msg_offset, out_topic,
    {sql.published("job_kind", "job_name")} AS value_hex
FROM texts JOIN jobs ON topic = in_topic LEFT JOIN writer ON verdict = 'usable'
WHERE value_hex IS NOT NULL
"""

RELAY_CASCADE = f"""
WITH RECURSIVE {sql.TEXTS_CTE}, {_JOBS_CTE},
links AS (SELECT * FROM jobs WHERE job_kind IN ('modify', 'json')),
reached(job_id, topic) AS (
    SELECT job_id, out_topic FROM links
    UNION
    SELECT reached.job_id, out_topic FROM reached JOIN links ON topic = in_topic
), accepted AS (
    SELECT * FROM links ANTI JOIN reached ON links.job_id = reached.job_id AND topic = in_topic
), carried(topic, partition_no, msg_offset, route, hops, out_topic, value) AS (
    SELECT topic, partition_no, msg_offset, NULL::VARCHAR, 0, topic, text FROM texts
    UNION ALL
    SELECT topic, partition_no, msg_offset, concat_ws('>', route, job_id), hops + 1,
        accepted.out_topic,
        if(job_kind = 'modify', {sql.prefixed("value")}, {sql.json_record("value", "job_name")})
    FROM carried JOIN accepted ON carried.out_topic = in_topic
)
SELECT * FROM carried WHERE hops > 0
"""
