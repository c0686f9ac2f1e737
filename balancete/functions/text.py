"""Text predicates with the exact matching rules of the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Sentinel written where a name or tax ID is unknown.
MISSING_TEXT = "N/A"


def is_blank_name(name: Column) -> Column:
    """Null, empty, only Unicode white space, or exactly ``N/A``."""
    blank = name.rlike(r"(?U)\A\s*\z")
    return name.isNull() | blank | (name == F.lit(MISSING_TEXT))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII A-Z only; accented letters are left as they are."""
    return F.translate(text, _UPPER, _LOWER)


def ascii_lower_text(text: str) -> str:
    """Python twin of :func:`ascii_lower` for parameters."""
    return text.translate(str.maketrans(_UPPER, _LOWER))


def contains_like(text: Column, term: str) -> Column:
    """``text LIKE '%term%'`` with ASCII-only case folding and no escape character.

    ``%`` and ``_`` inside ``term`` stay wildcards; a backslash is literal.
    """
    pattern = "%" + ascii_lower_text(term).replace("\\", "\\\\") + "%"
    return ascii_lower(text).like(pattern)
