"""Product level codes and their ordinal grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import LEVEL_GRADES


def decode_level(level: Column, mapping: dict[str, int] = LEVEL_GRADES) -> Column:
    """The grade of a level code by exact string match; any other value or NULL gives NULL."""
    pairs = []
    for code, grade in mapping.items():
        pairs += [F.lit(code), F.lit(grade)]
    return F.try_element_at(F.create_map(*pairs), level).cast("int")


def indicator_below(c: Column, limit) -> Column:
    """1 when ``c < limit``, 0 when not, NULL when ``c`` is NULL."""
    return (c < F.lit(limit)).cast("int")
