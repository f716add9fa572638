"""Safe building blocks for SQL expression text, which is the cheapest way to state many similar columns."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Column names with their SQL types, in column order."""


def quoted(name: str) -> str:
    """A column name as an identifier; source headers contain spaces, slashes and dots."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """A finite number as a double literal that parses back to the same bits."""
    return f"({float(value)!r}D)"


def to_ddl(schema: Schema) -> str:
    """A schema in the text form that readers accept."""
    return ", ".join(f"{quoted(name)} {kind}" for name, kind in schema.items())
