"""Locale-independent string helpers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_code_sql(expression: str) -> str:
    """Build SQL that normalizes a manually entered code by trimming spaces and lowercasing ASCII letters."""
    return f"translate(trim({expression}), '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_code(column: str) -> Column:
    """Trim and ASCII-lowercase a key or action code, returning null if the result is empty."""
    return expr(f"nullif({normalize_code_sql(column)}, '')")
