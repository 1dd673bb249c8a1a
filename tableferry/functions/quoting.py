"""Quote identifiers and string literals for use in SQL statements."""

from collections.abc import Iterable, Mapping


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_names(names: Iterable[str]) -> str:
    return ", ".join(map(quote_name, names))


def quote_literal(text: str) -> str:
    """Return a SQL string literal. Dollar signs are also escaped to prevent Spark's ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    )
