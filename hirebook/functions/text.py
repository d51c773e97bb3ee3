"""Text predicates."""

from __future__ import annotations

from pyspark.sql import Column

# Any character that is not Unicode white space.  U+001C to U+001F count as
# white space too, because the service's whitespace test treats them so.
_NON_SPACE = r"(?U)[^\s\x{1c}-\x{1f}]"


def is_blank(text: Column) -> Column:
    """True for a text made only of white space (tabs, newlines and no-break
    spaces included); the empty text is blank.  Null stays null."""
    return ~text.rlike(_NON_SPACE)
