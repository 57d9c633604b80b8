"""Tokenising of text lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(c, separator: str = " ") -> Column:
    """Split at every occurrence of ``separator`` (a regular expression).

    The default splits at each single space and nothing else. Empty pieces are
    kept, leading, trailing and between adjacent separators, so an empty line
    gives one empty token and NULL gives NULL.
    """
    column = F.col(c) if isinstance(c, str) else c
    return F.split(column, separator, -1)
