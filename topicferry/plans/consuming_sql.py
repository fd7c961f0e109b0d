"""The results of ``consuming`` as DuckDB SQL.

Unlike the jobs, it checks JSON against a grammar and walks Avro records field by field.
"""

from topicferry.plans import common_sql as sql

_JSON_STRING_PATTERN = (
    rf'"(?:[^{sql.ESCAPED_CHARACTERS}]|\\["\\bfnrt]'
    r'|\\u(?:000[0-7BEF]|00[189][0-9A-F]|007F|20[0-9A-F]{2}))*"'
)


def _build_reader_ctes(topic: str) -> str:
    """A topic's ``dump`` and, by their bytes, its ``json_records`` and ``avro_records``."""
    return rf"""{sql.WRITER_SCHEMA_CTE},
dump AS (
    SELECT partition_no, msg_offset, hex(msg_value) AS bytes, try(decode(msg_value)) AS text,
        CASE WHEN regexp_matches(bytes, '^00.{{8}}') THEN ('0x' || bytes[3:10])::BIGINT END
            AS schema_id
    FROM published_messages WHERE topic = '{topic}'
), known_schemas AS (
    SELECT DISTINCT schema_id, verdict, fields FROM schemas
), json_records AS (
    SELECT DISTINCT bytes, try_cast(text AS JSON) ->> 'Name' AS name,
        try_cast(text AS JSON) ->> 'Job' AS job
    FROM dump
    WHERE regexp_full_match(text, '\{{"Name": (?:null|{_JSON_STRING_PATTERN}), "Job": {_JSON_STRING_PATTERN}\}}')
), walk(bytes, is_framed, fields, rest, name, job) AS (
    (SELECT bytes, true, fields, bytes[11:], NULL::VARCHAR, NULL::VARCHAR
    FROM dump JOIN known_schemas USING (schema_id) WHERE verdict = 'usable'
    UNION
    SELECT bytes, false,
        [{{'name': n, 'string_tag': '', 'null_tag': NULL::VARCHAR}} FOR n IN ['Name', 'Job']],
        bytes, NULL, NULL
    FROM dump)
    UNION ALL
    SELECT bytes, is_framed, fields[2:], rest[len(taken) + 1:],
        if(fields[1].name = 'Name', found, name), if(fields[1].name = 'Job', found, job)
    FROM (
        SELECT *, coalesce(fields[1].string_tag || {sql.avro_string("found")}, fields[1].null_tag)
            AS taken
        FROM (
            SELECT *, CASE WHEN fields[1].name IN ('Name', 'Job')
                AND starts_with(rest, fields[1].string_tag)
                THEN try(decode(unhex(substr(rest, len(fields[1].string_tag || size) + 1, list_sum([
                    ('0x' || size[2 * i + 1:2 * i + 2])::BIGINT % 128 << 7 * i
                    FOR i IN range(len(size) // 2)])::BIGINT)))) END AS found
            FROM (
                SELECT *, regexp_extract(
                    rest[len(fields[1].string_tag) + 1:], '^(?:[89A-F].){{0,4}}[0-7].') AS size
                FROM walk WHERE len(fields) > 0
            )
        )
    ) WHERE starts_with(rest, taken)
), avro_records AS (
    SELECT bytes, is_framed, name, job FROM walk
    WHERE len(fields) = 0 AND rest = '' AND job IS NOT NULL
), framed_outcomes AS (
    SELECT DISTINCT partition_no, msg_offset, schema_id,
        CASE WHEN schema_id IS NULL THEN 'no_frame'
            WHEN verdict IS NULL THEN 'unknown_schema'
            WHEN verdict <> 'usable' THEN 'unusable_schema'
            WHEN job IS NULL THEN 'bad_body'
            ELSE 'ok' END AS status,
        name, job
    FROM dump LEFT JOIN known_schemas USING (schema_id)
    LEFT JOIN (FROM avro_records WHERE is_framed) USING (bytes)
)"""


READ_JSON_RECORDS = f"""
WITH RECURSIVE {_build_reader_ctes("export-json")}
SELECT DISTINCT partition_no, msg_offset, job IS NOT NULL AS valid, name, job
FROM dump LEFT JOIN json_records USING (bytes)
"""

READ_AVRO_RECORDS = f"""
WITH RECURSIVE {_build_reader_ctes("export-avro")}
SELECT DISTINCT partition_no, msg_offset, job IS NOT NULL AS valid, name, job
FROM dump LEFT JOIN (FROM avro_records WHERE NOT is_framed) USING (bytes)
"""

READ_FRAMED_RECORDS = f"WITH RECURSIVE {_build_reader_ctes('export-framed')} SELECT * FROM framed_outcomes"

REFRAME_TO_LATEST_SCHEMA = f"""
WITH RECURSIVE {_build_reader_ctes("export-framed")}
SELECT partition_no, msg_offset,
    CASE WHEN old.status <> 'ok' THEN 'unreadable'
        WHEN old.name IS NULL AND NOT name_nullable THEN 'null_refused'
        WHEN old.schema_id = writer.schema_id THEN 'unchanged'
        ELSE 'rewritten' END AS status,
    CASE WHEN old.status = 'ok' THEN {sql.framed_record("writer", "old.name", "old.job")} END
        AS value_hex
FROM framed_outcomes old, writer
"""

SPLIT_MIXED_TOPIC = f"""
WITH RECURSIVE {_build_reader_ctes("stream-out")},
records AS (
    SELECT DISTINCT ON (bytes) * FROM (
        SELECT bytes, if(is_framed, 'framed', 'avro') AS job_kind, name, job FROM avro_records
        UNION ALL
        SELECT bytes, 'json', name, job FROM json_records
    ) ORDER BY list_position(['framed', 'json', 'avro'], job_kind)
)
SELECT partition_no, msg_offset, coalesce(job_kind, 'other') AS job_kind, name, job
FROM dump LEFT JOIN records USING (bytes)
"""

DROP_REPLAYED_OUTPUTS = """
SELECT DISTINCT topic, msg_time, hex(msg_value) AS value_hex FROM published_messages
"""
