"""JSON serialization of records: ``{"Name": "...", "Job": "..."}``.

Consumers depend on the exact output, which matches Avro's string representation of a generic
record. It differs from Spark's ``to_json`` in its whitespace and in escaping additional characters.
"""

from typing import NamedTuple

from topicferry.functions.sql import Sql, literal


class _CodePointRange(NamedTuple):
    """A range of code points whose UTF-8 encodings share the same length and leading byte."""

    low: int
    high: int

    @property
    def pattern(self) -> str:
        return rf"\x{{{self.low:X}}}-\x{{{self.high:X}}}"

    def may_occur_in(self, text: Sql) -> Sql:
        """Check for the leading byte, a prefilter that lets most strings skip the regex."""
        return f"contains(binary({text}), {literal(chr(self.low).encode()[:1])})"

    def growth_of(self, text: Sql) -> Sql:
        """Return the number of bytes added by escaping these code points in the text."""
        occurrences = f"regexp_count({text}, {_char_class_pattern(self.pattern)})"
        extra_bytes_per_char = _ESCAPE_BYTES - len(chr(self.low).encode())
        return (
            f"if({self.may_occur_in(text)}, {extra_bytes_per_char}L * {occurrences}, 0)"
        )


# Code points that are escaped even though JSON does not require it.
_EXTRA_ESCAPE_RANGES = (
    _CodePointRange(0x7F, 0x7F),
    _CodePointRange(0x80, 0x9F),
    _CodePointRange(0x2000, 0x20FF),
)
_EXTRA_ESCAPE_CHAR_CLASS = "".join(
    code_range.pattern for code_range in _EXTRA_ESCAPE_RANGES
)
_ESCAPE_PREFIX = r"\u"
_ESCAPE_BYTES = 6

_NAME_PREFIX = '{"Name": '
_JOB_PREFIX = ', "Job": '
_RECORD_END = "}"
_MAX_LENGTH = 2**31 - 1


def json_record(name: Sql, job: Sql) -> Sql:
    """Serialize a record as JSON; a null name is written as ``null``."""
    return json_record_with_suffix(name, json_suffix(job))


def json_suffix(job: Sql) -> Sql:
    """Build the part of a record that follows the name. Compute it per job, not per message."""
    return f"concat('{_JOB_PREFIX}', {json_string(job)}, '{_RECORD_END}')"


def json_record_with_suffix(name: Sql, suffix: Sql) -> Sql:
    """Build a ``json_record`` from a precomputed ``json_suffix``."""
    return f"concat('{_NAME_PREFIX}', {json_string(name)}, {suffix})"


def json_record_size(name: Sql, job: Sql) -> Sql:
    """Return ``json_record``'s byte length as a bigint. Extra escapes are counted, not applied."""
    escape_overhead = " + ".join(
        code_range.growth_of(name) for code_range in _EXTRA_ESCAPE_RANGES
    )
    quoted_size = f"octet_length({_to_json_array(name)}) - {len('[]')}"
    return f"({escape_overhead} + {len(_NAME_PREFIX)} + {quoted_size} + octet_length({json_suffix(job)}))"


def json_string(text: Sql) -> Sql:
    """Quote and escape text as a JSON string; null input is written as ``null``."""
    may_need_escape = " OR ".join(
        code_range.may_occur_in(text) for code_range in _EXTRA_ESCAPE_RANGES
    )
    json_array = _to_json_array(text)
    return _strip_brackets(
        f"if({may_need_escape}, {_apply_extra_escapes(json_array)}, {json_array})"
    )


def needs_escape(text: Sql) -> Sql:
    """Check whether ``json_string`` would escape any character in the text."""
    escape_pattern = _char_class_pattern(rf'"\\\x00-\x1F{_EXTRA_ESCAPE_CHAR_CLASS}')
    return f"regexp_like({text}, {escape_pattern})"


def parse_json_record(text: Sql) -> Sql:
    """Parse the Name and Job fields; null if the text does not start with the record prefix.

    Parsing is lenient. For strict validation, compare ``json_record`` of the result with the input.
    """
    candidate = f"if(startswith({text}, '{_NAME_PREFIX}'), {text}, NULL)"
    parser_options = f"map('maxStringLen', '{_MAX_LENGTH}')"
    return f"from_json({candidate}, 'Name string, Job string', {parser_options})"


def _char_class_pattern(characters: str) -> Sql:
    return literal(f"[{characters}]")


def _to_json_array(text: Sql) -> Sql:
    """Apply standard JSON escaping, using an array because ``to_json`` rejects plain strings."""
    return f"to_json(array({text}))"


def _apply_extra_escapes(json: Sql) -> Sql:
    """Insert a newline before each character to escape, then split and escape those characters.

    Newline is a safe delimiter because the serialized JSON contains no literal newlines.
    """
    newline = literal("\n")
    replacement = literal("\n$0")
    delimited = f"regexp_replace({json}, {_char_class_pattern(_EXTRA_ESCAPE_CHAR_CLASS)}, {replacement})"
    lines = f"split({delimited}, {newline})"
    escaped_line = f"concat({literal(_ESCAPE_PREFIX)}, lpad(hex(ascii(line)), 4, '0'), substr(line, 2))"
    return f"concat_ws('', transform({lines}, (line, n) -> if(n = 0, line, {escaped_line})))"


def _strip_brackets(text: Sql) -> Sql:
    """Drop the last and first bytes, using a negative offset to avoid computing the length."""
    return (
        f"string(substr(substr(binary({text}), -{_MAX_LENGTH}, {_MAX_LENGTH - 1}), 2))"
    )
