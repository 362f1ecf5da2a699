"""Business constants and run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The group-tour segment: product type, the four categories and the six patterns,
# in the order in which reports list them.
SEGMENT_TYPE = "L"
SEGMENT_CATEGORIES = ("国内旅游", "出境旅游", "境内N日游", "境外N日游")
SEGMENT_PATTERNS = ("跟团游", "私家团", "当地参团", "当地组团", "独立成团", "半自助游")

# Order status of a completed order, and every status a valid order may carry.
COMPLETED = "已成交"
ORDER_STATUSES = (
    "已成交", "已取消", "处理中", "未提交", "待处理", "已收款", "已成交(部分退订)", "已成交(全部退订)",
)

# Product level codes and the ordinal grade of each code.
LEVEL_CODES = ("0", "1", "2", "4", "8", "16", "32", "64")
LEVEL_GRADES = {"0": 0, "1": 0, "64": 2, "2": 3, "4": 4, "8": 5, "16": 6, "32": 7}

# Value of agent_flags.value that marks a travel agent.
AGENT_FLAG = "1"

# Separator that follows every date in a user's order-date list (U+FF1B).
DATE_LIST_SEPARATOR = "；"

# Marketing channels that bring visitors, as the page log's first referrer names them.
CHANNELS = ("direct", "seo", "ad", "wechat", "push")

# The date the scheduled reports are pinned to; pass another as_of to rerun a day.
RUN_DATE = dt.date(2026, 10, 1)


@dataclass(frozen=True)
class AnalysisParams:
    """Parameters of one analysis run.

    ``as_of`` is the run date T. Orders come from the snapshot of T-1 and were placed
    in the ``order_days`` days T-1-N..T-2; views are read for T-N-V..T-2, where V is
    ``view_days``. ``attr`` is the product attribute being compared and ``threshold``
    the share of views that marks an order as following the customer's browsing.
    """

    as_of: dt.date = RUN_DATE
    order_days: int = 10
    view_days: int = 7
    attr: str = "productpattern"
    threshold: float = 0.2
    exclude_bought: bool = True
    segment_type: str = SEGMENT_TYPE
    categories: tuple[str, ...] = SEGMENT_CATEGORIES
    patterns: tuple[str, ...] = SEGMENT_PATTERNS
    statuses: tuple[str, ...] = (COMPLETED,)
