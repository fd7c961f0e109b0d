"""SQL expressions for binary and string message values."""

from topicferry.functions.sql import Sql

# The prefix the relay prepends to every message, and its placeholder for null values.
PREFIX = "modified value:"
NULL_TEXT = "null"


def decode_utf8(value: Sql) -> Sql:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with U+FFFD."""
    return f"make_valid_utf8(string({value}))"


def is_malformed_utf8(value: Sql) -> Sql:
    """Check whether the bytes are invalid UTF-8; false for null input."""
    return f"(is_valid_utf8(string({value})) IS FALSE)"


def add_prefix(text: Sql) -> Sql:
    """Prepend the relay prefix to the text. The result is never null."""
    return f"concat('{PREFIX}', coalesce({text}, '{NULL_TEXT}'))"


def prefixed_size(text: Sql) -> Sql:
    """Return the byte length of ``add_prefix`` as a bigint."""
    return f"({len(PREFIX)}L + coalesce(octet_length({text}), {len(NULL_TEXT)}))"


def byte_length(value: Sql) -> Sql:
    """Return the byte length as a bigint; 0 for null input."""
    return f"coalesce(octet_length({value}), 0L)"


def fingerprint(value: Sql) -> Sql:
    """Return a comparison key of at most 32 bytes; null for null input.

    Values under 32 bytes are used as is, so they never collide with another value's SHA-256 digest.
    """
    return f"if(octet_length({value}) < 32, {value}, unhex(sha2({value}, 256)))"
