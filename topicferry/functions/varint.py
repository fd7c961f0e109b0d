"""Zig-zag varint encoding, which Avro uses for lengths and union branch indices.

The number is doubled and split into 7-bit groups. Each group takes one byte, least significant
first, with the high bit as the continuation bit. So 300 becomes 600 = 0x58 + 128 * 4, or D8 04.

SQL cannot loop over bytes, so a varint is processed in a *window*: five bytes read as one
big-endian integer. That covers the length of any value Spark can hold. Plain bitwise operations
keep the generated code short, which matters because the JVM does not JIT-compile methods larger
than 8,000 bytes.
"""

from topicferry.functions.sql import Sql

_WINDOW_BYTES = 5
_BYTE_INDICES = range(_WINDOW_BYTES)
_PAYLOAD_MASK = 0x7F
_CONTINUATION_BIT = 0x80
_WINDOW_CONTINUATION_MASK = 0x80_80_80_80_80


def encode(number: Sql) -> Sql:
    """Encode a non-negative integer as a zig-zag varint."""
    zigzag = f"shiftleft(bigint({number}), 1)"
    groups = (f"shiftright({zigzag}, {7 * i}) & {_PAYLOAD_MASK}" for i in _BYTE_INDICES)
    shifted_groups = (
        f"shiftleft({group}, {_bit_offset(i)})" for i, group in enumerate(groups)
    )
    window = f"{' | '.join(shifted_groups)} | {_WINDOW_CONTINUATION_MASK}"
    return f"unhex(hex({_leading_bytes(window, encoded_size(number))} ^ {_CONTINUATION_BIT}))"


def encoded_size(number: Sql) -> Sql:
    """Return the number of bytes that ``encode`` produces."""
    when_clauses = (
        f"WHEN {number} < {64 * 128**i} THEN {i + 1}" for i in _BYTE_INDICES
    )
    return f"CASE {' '.join(when_clauses)} END"


def read_window(value: Sql) -> Sql:
    """Read the first five bytes as a big-endian integer, right-padding shorter values."""
    return f"bigint(conv(hex(rpad({value}, {_WINDOW_BYTES})), 16, 10))"


def decode_size(window: Sql) -> Sql:
    """Return the byte length of the window's varint; null if it is unterminated."""
    when_clauses = (
        f"WHEN {window} & {_CONTINUATION_BIT << _bit_offset(i)} = 0 THEN {i + 1}"
        for i in _BYTE_INDICES
    )
    return f"CASE {' '.join(when_clauses)} END"


def decode_value(window: Sql, size: Sql) -> Sql:
    """Decode the window's varint; null if it is negative or not minimally encoded."""
    groups = (
        f"shiftright({window}, {_bit_offset(i)}) & {_PAYLOAD_MASK}"
        for i in _BYTE_INDICES
    )
    payload = " | ".join(
        f"shiftleft({group}, {7 * i})" for i, group in enumerate(groups)
    )
    zigzag = f"({payload}) & ~shiftleft(-1L, 7 * {size})"
    is_negative = f"{window} & {1 << _bit_offset(0)} <> 0"
    is_overlong = f"{size} > 1 AND {_leading_bytes(window, size)} & {_PAYLOAD_MASK} = 0"
    return f"if({is_negative} OR ({is_overlong}), NULL, shiftright({zigzag}, 1))"


def _bit_offset(byte_idx: int) -> int:
    return 8 * (_WINDOW_BYTES - 1 - byte_idx)


def _leading_bytes(window: Sql, count: Sql) -> Sql:
    return f"shiftright({window}, {8 * _WINDOW_BYTES} - shiftleft({count}, 3))"
