"""Small helpers for array expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word separators of plain text: space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often the body's lambdas refer to it."""
    return F.transform(F.array(value), body)[0]


def plain_words(text: Column) -> Column:
    """The runs of characters between separators."""
    # a run of separators is entered at its start only and never given back, so its length costs linear time
    trimmed = F.regexp_replace(text, rf"^{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))
