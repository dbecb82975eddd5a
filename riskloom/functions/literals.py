"""Safe quoting of identifiers and literals for Spark SQL."""

import re
from collections.abc import Mapping, Sequence

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .,:/+-]*")


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal. Unsafe strings are hex-encoded to bypass escape handling and variable substitution."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number(value: float) -> str:
    """Build a full-precision double literal from a finite value."""
    return f"{float(value)!r}D"


def recode_values(value: str, mapping: Mapping[str, int]) -> str:
    """Map a string expression to its integer code by exact match. Unmapped values yield null."""
    if not mapping:
        return "CAST(NULL AS INT)"
    entries = ", ".join(f"{text(key)}, {code}" for key, code in mapping.items())
    return f"try_element_at(map({entries}), {value})"


def is_in(value: str, allowed_values: Sequence[str]) -> str:
    """Build an ``IN`` predicate over a list of strings, or ``false`` if the list is empty."""
    return (
        f"{value} IN ({', '.join(map(text, allowed_values))})"
        if allowed_values
        else "false"
    )
