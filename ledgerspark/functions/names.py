"""SQL escaping for identifiers and string literals that come from data or arguments."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are not parsed as syntax."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Return a SQL string literal. ``$`` is escaped because Spark substitutes ``${name}``."""
    return (
        "'"
        + text.translate({ord(char): f"\\u{ord(char):04x}" for char in "\\'$"})
        + "'"
    )
