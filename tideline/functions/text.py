"""Line and token expressions.

Tokens follow the classic ``String.split(" ")`` rule used by word-count jobs:
split at every single space, keep empty tokens between adjacent spaces and
before a leading space, drop empty tokens at the end. An empty line yields one
empty token; a line of only spaces yields none. Tabs, ideographic spaces,
punctuation and case stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return, as a CRLF line ending leaves it."""
    return F.regexp_replace(line, "\r\\z", "")


def split_on_spaces(line: Column) -> Column:
    """Array of tokens of ``line`` under the single-space split rule.

    ``rtrim`` removes only U+0020, which is exactly the set of trailing empty
    tokens the rule drops.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
