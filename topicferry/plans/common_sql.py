"""Building blocks of the ``*_sql`` modules.

Those state the result of each ready-made run as DuckDB SQL over tables of the same names, without
sharing any code with the jobs. The tests compare the two. Bytes are handled as upper-case hex.
"""

# UTF-8 by the Unicode standard: a well-formed character, and the start of one that breaks off.
_UTF8_CONTINUATION_PATTERN = "[89AB]."
_UTF8_CHARACTER_PATTERN = (
    f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_PATTERN}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_PATTERN}|F48.){_UTF8_CONTINUATION_PATTERN}{_UTF8_CONTINUATION_PATTERN}"
)
_UTF8_TRUNCATED_PATTERN = f"E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_PATTERN}|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_PATTERN}|F48.)(?:{_UTF8_CONTINUATION_PATTERN})?"

ESCAPED_CHARACTERS = r'"\\\x00-\x1F\x7F-\x9F\x{2000}-\x{20FF}'


def decode_utf8(value: str) -> str:
    """SQL for bytes as repaired text."""
    return f"""coalesce(try(decode({value})), array_to_string(list_transform(
        regexp_extract_all(hex({value}), '(?:{_UTF8_CHARACTER_PATTERN})+|{_UTF8_TRUNCATED_PATTERN}|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))"""


def prefixed(text: str) -> str:
    """SQL for the relayed form of a text."""
    return f"('modified value:' || coalesce({text}, 'null'))"


def json_string(text: str) -> str:
    """SQL for a text in quotes and with its escapes."""
    return rf"""coalesce('"' || array_to_string(list_transform(
        regexp_extract_all({text}, '[^{ESCAPED_CHARACTERS}]+|(?s:.)'),
        lambda piece: CASE
            WHEN piece IN ('"', '\') THEN '\' || piece
            WHEN unicode(piece) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(piece) - 7]
            WHEN regexp_matches(piece, '^[{ESCAPED_CHARACTERS}]')
                THEN printf('\u%04X', unicode(piece))
            ELSE piece END), '') || '"', 'null')"""


def json_record(name: str, job: str = "'PublishJsonJob'") -> str:
    """SQL for the JSON text of a record."""
    return f"""('{{"Name": ' || {json_string(name)} || ', "Job": ' || {json_string(job)} || '}}')"""


def varint(number: str) -> str:
    """SQL for the zig-zag varint of a non-negative number."""
    rest = f"(({number})::BIGINT * 2 >> shift)"
    return f"""array_to_string([
        printf('%02X', {rest} % 128 + CASE WHEN {rest} >= 128 THEN 128 ELSE 0 END)
        FOR shift IN [0, 7, 14, 21, 28] IF shift = 0 OR {rest} > 0], '')"""


def avro_string(text: str) -> str:
    """SQL for a text in Avro's binary encoding."""
    return f"({varint(f'strlen({text})')} || hex(encode({text})))"


def avro_record(name: str, job: str = "'PublishAvroJob'") -> str:
    """SQL for a bare Avro record."""
    return f"({avro_string(name)} || {avro_string(job)})"


def framed_record(schema: str, name: str, job: str = "'PublishFramedAvroJob'") -> str:
    """SQL for a framed record in a row of ``SCHEMAS``; null if that refuses the name."""
    return f"""CASE WHEN {name} IS NOT NULL OR {schema}.name_nullable THEN
        printf('00%08X', {schema}.schema_id) || array_to_string(list_transform(
            {schema}.fields,
            lambda field: CASE field.name
                WHEN 'Name' THEN coalesce(field.string_tag || {avro_string(name)}, field.null_tag)
                WHEN 'Job' THEN field.string_tag || {avro_string(job)}
                ELSE field.null_tag END), '') END"""


def published(kind: str, job_name: str = "'PublishJsonJob'") -> str:
    """SQL for what a kind of job publishes for a row of ``TEXTS`` joined with ``WRITER``."""
    return f"""CASE {kind}
        WHEN 'modify' THEN hex(encode({prefixed("text")}))
        WHEN 'json' THEN hex(encode({json_record("text", job_name)}))
        WHEN 'avro' THEN {avro_record("text")}
        WHEN 'framed' THEN {framed_record("writer", "text")} END"""


def _union_tag(type_name: str) -> str:
    place = f"list_position(field.types, '\"{type_name}\"')"
    return f"""CASE WHEN {place} IS NULL THEN NULL
        WHEN field.is_union THEN {varint(f"{place} - 1")} ELSE '' END"""


TEXTS_CTE = (
    f"texts AS (SELECT *, {decode_utf8('msg_value')} AS text FROM topic_messages)"
)

JOB_KINDS_CTE = "kinds(job_kind) AS (VALUES ('modify'), ('json'), ('avro'), ('framed'))"

SCHEMAS_CTE = f"""
schema_documents AS (
    SELECT *, try_cast(schema_text AS JSON) AS document,
        version = max(version) OVER (PARTITION BY subject) AS is_latest
    FROM schema_versions
), schema_declarations AS (
    SELECT *, CASE
        WHEN (document ->> 'type') = 'record' AND json_type(document, '$.fields') = 'ARRAY'
        THEN list_transform(json_extract(document, '$.fields[*]'), lambda field: {{
            'name': field ->> 'name',
            'is_union': json_type(field, '$.type') = 'ARRAY',
            'types': list_transform(
                CASE json_type(field, '$.type') WHEN 'ARRAY' THEN json_extract(field, '$.type[*]')
                    ELSE [json_extract(field, '$.type')] END,
                lambda branch: coalesce(json_extract(branch, '$.type'), branch)::VARCHAR)
        }}) END AS declared
    FROM schema_documents
), schema_fields AS (
    SELECT *, list_transform(declared, lambda field: {{
        'name': field.name, 'string_tag': {_union_tag("string")}, 'null_tag': {_union_tag("null")}
    }}) AS fields
    FROM schema_declarations
), schemas AS (
    SELECT subject, version, schema_id, is_latest, fields,
        CASE WHEN fields IS NULL THEN 'not_record'
            WHEN name_field IS NULL OR job_field IS NULL THEN 'missing_field'
            WHEN name_field.string_tag IS NULL OR job_field.string_tag IS NULL THEN 'not_string'
            WHEN len(required) > 0 THEN 'required_extra'
            ELSE 'usable' END AS verdict,
        CASE WHEN verdict = 'usable' THEN name_field.null_tag IS NOT NULL END AS name_nullable
    FROM (
        SELECT *,
            [f FOR f IN fields IF f.name = 'Name'][1] AS name_field,
            [f FOR f IN fields IF f.name = 'Job'][1] AS job_field,
            [f FOR f IN fields IF f.name NOT IN ('Name', 'Job') AND f.null_tag IS NULL] AS required
        FROM schema_fields
    )
)"""

WRITER_SCHEMA_CTE = f"""{SCHEMAS_CTE},
writer AS (SELECT * FROM schemas WHERE subject = 'stream-out-value' AND is_latest)"""
