"""Row-by-row Python reference implementations of the message formats, used to verify the jobs."""

import json

SHORT_ESCAPES = {
    '"': '\\"',
    "\\": "\\\\",
    "\b": "\\b",
    "\f": "\\f",
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
}

PLAIN_FIELDS = {"Name": "string", "Job": "string"}


def decode(value):
    return None if value is None else value.decode("utf-8", "replace")


def prefixed(text):
    return ("modified value:" + ("null" if text is None else text)).encode()


def json_record(name, job="PublishJsonJob"):
    return f'{{"Name": {json_string(name)}, "Job": {json_string(job)}}}'.encode()


def json_string(text):
    def escape(character):
        code = ord(character)
        needs_escape = code < 0x20 or 0x7F <= code <= 0x9F or 0x2000 <= code <= 0x20FF
        return SHORT_ESCAPES.get(
            character, f"\\u{code:04X}" if needs_escape else character
        )

    return "null" if text is None else '"' + "".join(map(escape, text)) + '"'


def varint(number):
    remaining, groups = number * 2, []
    while remaining >= 128:
        remaining, group = divmod(remaining, 128)
        groups.append(group + 128)
    return bytes([*groups, remaining])


def avro_record(name, job="PublishAvroJob", fields=PLAIN_FIELDS):
    """Encode an Avro record, or return None on a type mismatch. ``fields`` maps names to types."""
    encoded = b""
    for field, field_type in fields.items():
        value = {"Name": name, "Job": job}.get(field)
        value_type = "null" if value is None else "string"
        if isinstance(field_type, list) and value_type in field_type:
            encoded += varint(field_type.index(value_type))
        elif field_type != value_type:
            return None
        if value is not None:
            encoded += varint(len(value.encode())) + value.encode()
    return encoded


def framed_record(name, schema_id, fields=PLAIN_FIELDS, job="PublishFramedAvroJob"):
    payload = avro_record(name, job, fields)
    return None if payload is None else schema_id.to_bytes(5, "big") + payload


def schema_text(fields):
    avro_fields = [
        {"name": name, "type": field_type} for name, field_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Employee", "fields": avro_fields})


def parse_json_record(value):
    """Return (Name, Job) from a JSON record, or None if it is invalid or does not round-trip."""
    try:
        record = json.loads(value.decode())
        name, job = record["Name"], record["Job"]
        return (
            (name, job) if job is not None and json_record(name, job) == value else None
        )
    except (AttributeError, KeyError, TypeError, ValueError):
        return None


def parse_avro_record(value, fields=PLAIN_FIELDS):
    """Return (Name, Job) by trying every pair of strings in the payload, or None if none match."""
    if value is None:
        return None
    candidates = {
        decode(value[start:end])
        for start in range(len(value) + 1)
        for end in range(start, len(value) + 1)
        if value[:start].endswith(varint(end - start))
    }
    pairs = ((name, job) for name in (None, *candidates) for job in candidates)
    return next((pair for pair in pairs if avro_record(*pair, fields) == value), None)
