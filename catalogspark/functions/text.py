"""Column functions for reading dump text: whitespace normalisation and line shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# 'word: value' with a non-empty value; word characters are Unicode-aware.
KEY_LINE = r"(?U)^(\w+):\s*(.+)$"

# A category path segment: any name, then the digits of the final bracket pair.
CATEGORY_SEGMENT = r"^(.*)\[([0-9]+)\]$"

# A review line: Y-M-D then four 'label: word' pairs (customer, rating, votes, helpful).
REVIEW_LINE = r"(?U)^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( \w+: \w+){4}$"


def normalize_line(text: Column) -> Column:
    """Drop a final CR, collapse every white-space run to one space and trim."""
    no_cr = F.regexp_replace(text, "\r$", "")
    return F.trim(F.regexp_replace(no_cr, WHITESPACE_RUN, " "))


def key_of(line: Column) -> Column:
    """The key of a key line, NULL for any other line."""
    return F.when(line.rlike(KEY_LINE), F.regexp_extract(line, KEY_LINE, 1))


def value_of(line: Column) -> Column:
    """The value of a key line, NULL for any other line."""
    return F.when(line.rlike(KEY_LINE), F.regexp_extract(line, KEY_LINE, 2))

