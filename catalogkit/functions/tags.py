"""Topic tags of Q&A posts.

Posts carry their tags as one string such as ``<python><pandas>``. The list
form keeps the names in order of first appearance, each once, with the text
exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag name is whatever stands between '<' and '>'.
TAG_PATTERN = r"<([^<>]*)>"


def tag_list(c) -> Column:
    """``'<a><b><a>'`` -> ``['a', 'b']``; ``''`` -> ``[]``; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_distinct(F.regexp_extract_all(col, F.lit(TAG_PATTERN), 1))
