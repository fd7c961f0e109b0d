"""DuckDB reference queries for the ``publishing`` plans."""

from topicferry.plans import common_sql as sql

_JOB_NAME_LITERAL = "'night \"run\"'"

MODIFY_AND_RELAY = f"""
WITH {sql.TEXTS_CTE}
SELECT partition_no, msg_offset, msg_time, 'fraud' AS out_topic, {sql.prefixed("text")} AS value
FROM texts WHERE topic = 'transactions'
"""

PUBLISH_JSON = f"""
WITH {sql.TEXTS_CTE}
SELECT partition_no, msg_offset, msg_time, 'stream-out' AS out_topic,
    {sql.json_record("text")} AS value
FROM texts WHERE topic = 'stream-in'
"""

PUBLISH_AVRO = f"""
WITH {sql.TEXTS_CTE}
SELECT partition_no, msg_offset, msg_time, 'stream-out' AS out_topic,
    {sql.avro_record("text")} AS value_hex
FROM texts WHERE topic = 'stream-in' AND msg_value IS NOT NULL
"""

PUBLISH_FRAMED_AVRO = f"""
WITH {sql.TEXTS_CTE}, {sql.WRITER_SCHEMA_CTE}
SELECT partition_no, msg_offset, msg_time, 'stream-out' AS out_topic,
    {sql.framed_record("writer", "text")} AS value_hex
FROM texts JOIN writer ON msg_value IS NOT NULL OR name_nullable
WHERE topic = 'stream-in'
"""

PUBLISH_ALL_FORMATS = f"""
WITH {sql.TEXTS_CTE}, {sql.WRITER_SCHEMA_CTE}, {sql.JOB_KINDS_CTE}
SELECT job_kind, partition_no, msg_offset, {sql.published("job_kind")} AS value_hex
FROM texts, writer, kinds
WHERE topic = 'stream-in' AND job_kind <> 'modify' AND value_hex IS NOT NULL
"""

LAUNCH_WITH_ARGUMENTS = f"""
WITH {sql.TEXTS_CTE}, {sql.WRITER_SCHEMA_CTE}, {sql.JOB_KINDS_CTE}
SELECT job_kind, partition_no, msg_offset, 'staff-out' AS out_topic,
    {sql.published("job_kind", _JOB_NAME_LITERAL)} AS value_hex
FROM texts, writer, kinds
WHERE topic = 'staff-updates' AND value_hex IS NOT NULL
"""

RELAY_THEN_PUBLISH_AVRO = f"""
WITH {sql.TEXTS_CTE}
SELECT msg_time, {sql.avro_record(sql.prefixed("text"))} AS value_hex
FROM texts WHERE topic = 'transactions'
"""

PUBLISH_EVENTS_JSON = (
    f"SELECT event_id, {sql.json_record('props')} AS value FROM events"
)
