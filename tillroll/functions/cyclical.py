"""Cyclical encodings of calendar positions as sine and cosine pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import as_col


def cyclical_pair(position, period: float) -> tuple[Column, Column]:
    """``sin(2*pi*position/period)`` and ``cos(2*pi*position/period)``.

    Adding 0.0 turns a negative zero into a positive one, so equal encodings
    compare and hash equal.
    """
    angle = as_col(position).cast("double") * (2.0 * math.pi / period)
    return F.sin(angle) + F.lit(0.0), F.cos(angle) + F.lit(0.0)
