"""The group-tour segment of the product catalogue, by effective day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import SEGMENT_CATEGORIES, SEGMENT_PATTERNS, SEGMENT_TYPE


def in_segment(type_col: str | None = "producttype", category_col: str = "productcategory",
               pattern_col: str = "productpattern", segment_type: str = SEGMENT_TYPE,
               categories=SEGMENT_CATEGORIES, patterns=SEGMENT_PATTERNS) -> Column:
    """Exact-string test for the segment; without ``type_col`` only category and pattern count."""
    cond = F.col(category_col).isin(list(categories)) & F.col(pattern_col).isin(list(patterns))
    if type_col is not None:
        cond = (F.col(type_col) == F.lit(segment_type)) & cond
    return cond


def effective_day(d: Column | str = "d") -> Column:
    """Partition ``d`` of a daily snapshot describes the previous day."""
    return F.date_sub(F.col(d) if isinstance(d, str) else d, 1)


def segment_products(products: DataFrame, **segment) -> DataFrame:
    """Segment rows with their effective day; repeated rows stay as they are."""
    return products.where(in_segment(**segment)).withColumn("effday", effective_day("d"))
