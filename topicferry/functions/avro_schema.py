"""Avro schema parsing and compatibility checks for the framed publisher."""

from topicferry.functions import varint
from topicferry.functions.avro import frame_header
from topicferry.functions.sql import Sql

USABLE = "usable"

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def record_fields(schema_json: Sql) -> Sql:
    """Parse the top-level fields of a record schema; null for any other input.

    Each field is a struct of ``name``, ``string_tag`` and ``null_tag``. A tag is the hex-encoded
    prefix for a value of that type: the branch index for a union, otherwise empty. The tag is null
    if the field does not accept the type.
    """
    is_record = f"{_get_json_field(schema_json, 'type')} = 'record' AND {_is_single_json_value(schema_json)}"
    raw_fields = f"if({is_record}, {_get_json_field(schema_json, 'fields', 'array<string>')}, NULL)"
    union = _get_json_field("field", "type", "array<string>")
    type_name = (
        f"if(startswith(branch, '{{'), {_get_json_field('branch', 'type')}, branch)"
    )
    parsed_fields = f"""transform({raw_fields}, field -> named_struct(
        'name', {_get_json_field("field", "name")},
        'is_union', {union} IS NOT NULL,
        'types', transform(
            coalesce({union}, array({_get_json_field("field", "type")})), branch -> {type_name})))"""
    return f"""transform({parsed_fields}, field -> named_struct(
        'name', field.name,
        'string_tag', {_union_branch_tag("field", "string")},
        'null_tag', {_union_branch_tag("field", "null")}))"""


def check_schema_compatibility(fields: Sql) -> Sql:
    """Return 'usable' if ``record_fields`` allow writing only Name and Job, else an error code."""
    name_idx = _field_index(fields, "Name")
    job_idx = _field_index(fields, "Job")
    extra_fields = (
        f"filter({fields}, (field, place) -> place NOT IN ({name_idx}, {job_idx}))"
    )
    return f"""CASE
        WHEN {fields} IS NULL THEN 'not_record'
        WHEN {name_idx} < 0 OR {job_idx} < 0 THEN 'missing_field'
        WHEN get({fields}, {name_idx}).string_tag IS NULL THEN 'not_string'
        WHEN get({fields}, {job_idx}).string_tag IS NULL THEN 'not_string'
        WHEN exists({extra_fields}, field -> field.null_tag IS NULL) THEN 'required_extra'
        ELSE '{USABLE}' END"""


def framed_layout(fields: Sql, schema_id: Sql) -> Sql:
    """Build the ``RecordLayout`` struct for framed messages from a compatible schema's fields."""
    name_idx = _field_index(fields, "Name")
    job_idx = _field_index(fields, "Job")
    first_idx = f"least({name_idx}, {job_idx})"
    second_idx = f"greatest({name_idx}, {job_idx})"
    start, end = "(-1)", f"size({fields})"

    def encode_gap(left_idx: Sql, right_idx: Sql) -> Sql:
        """Encode the null fields between two indices, then the string tag at ``right_idx``."""
        null_tags = (
            f"slice({fields}.null_tag, {left_idx} + 2, {right_idx} - {left_idx} - 1)"
        )
        return (
            f"unhex(concat_ws('', {null_tags}, get({fields}, {right_idx}).string_tag))"
        )

    name_nullable = f"get({fields}, {name_idx}).null_tag IS NOT NULL"
    return f"""struct(
        {name_idx} < {job_idx} AS name_first,
        {frame_header(schema_id)} || {encode_gap(start, first_idx)} AS lead,
        {encode_gap(first_idx, second_idx)} AS middle,
        {encode_gap(second_idx, end)} AS trail,
        if({name_nullable}, {frame_header(schema_id)} || {encode_gap(start, job_idx)}, NULL) AS null_lead,
        if({name_nullable}, {encode_gap(job_idx, end)}, NULL) AS null_trail)"""


def _get_json_field(json_object: Sql, name: str, data_type: str = "string") -> Sql:
    """Extract a field from a JSON object. A nested object read as a string yields its JSON text."""
    return f"from_json({json_object}, '{name} {data_type}', {_STRICT_JSON}).{name}"


def _is_single_json_value(text: Sql) -> Sql:
    """Check that the text is one JSON value with no trailing content.

    Spark's JSON parser ignores trailing content, so parse the text as an array element followed by
    a sentinel. The sentinel is the text's own hash, so the input cannot spoof it.
    """
    sentinel = f"string(xxhash64({text}))"
    items = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON})"
    return f"get({items}, 1) = {sentinel}"


def _union_branch_tag(field: Sql, type_name: str) -> Sql:
    branch_idx = f"(array_position({field}.types, '{type_name}') - 1)"
    return f"if({branch_idx} >= 0, if({field}.is_union, hex({varint.encode(branch_idx)}), ''), NULL)"


def _field_index(fields: Sql, name: str) -> Sql:
    """Return the zero-based index of a field, or -1 if it is missing."""
    return f"int(array_position({fields}.name, '{name}') - 1)"
