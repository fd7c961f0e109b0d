"""Helpers for safely embedding Python values and identifiers in SQL expressions."""

Sql = str


def literal(value: str | bytes | bool | int | None) -> Sql:
    """Render a value as a SQL literal. Strings are hex-encoded, so they never need escaping."""
    if isinstance(value, str):
        return f"string({literal(value.encode())})"
    if isinstance(value, bytes | bytearray):
        return f"X'{value.hex()}'"
    return "NULL" if value is None else str(value)


def identifier(name: str) -> Sql:
    """Quote a column name, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"
