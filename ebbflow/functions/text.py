"""Splitting text the way line-oriented jobs expect.

A line is cut at every occurrence of one separator character. Empty pieces
from leading or adjacent separators are kept, empty pieces at the end of the
line are dropped, an empty line yields one empty token and a line made only
of separators yields none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str, sep: str = " ") -> Column:
    """Array of tokens of ``line`` cut at the single character ``sep``."""
    col = F.col(line) if isinstance(line, str) else line
    esc = re.escape(sep)
    trimmed = F.regexp_replace(col, rf"(?:{esc})+\z", "")
    return (F.when(col == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, esc, -1)))
