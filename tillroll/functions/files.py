"""File-name patterns of the landing folder."""

from __future__ import annotations

import re

from pyspark.sql import Column

from tillroll.functions.columns import as_col

# The warehouse loader picks up every sales file; the forecasting study reads
# only the regular chunk deliveries (re-sends included, backfills not).
LOADER_GLOB = "sales*.csv"
STUDY_GLOB = "sales_chunk_*.csv"


def glob_to_regex(glob: str) -> str:
    """Translate a shell glob (``*`` any run of characters, ``?`` one character)
    into an anchored, case-sensitive regular expression over the whole name."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def matches_glob(name, glob: str) -> Column:
    return as_col(name).rlike(glob_to_regex(glob))
