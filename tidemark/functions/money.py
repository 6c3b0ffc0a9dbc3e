"""Money measures shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import FeedSpec, MOVEMENTS

# Exact type of every money total: sums of decimal(18,2) widened to 38 digits.
MONEY_TOTAL = "decimal(38,2)"


def net_flow(spec: FeedSpec = MOVEMENTS) -> Column:
    """Signed amount of a row: the amount for an inflow, minus it otherwise
    (an unknown direction counts as outflow).  NULL amounts stay NULL so that
    sums skip them."""
    amount = F.col(spec.amount_column)
    return F.when(F.col(spec.direction_column) == spec.inflow_code, amount).otherwise(-amount)


def money_sum(col: Column) -> Column:
    """Exact sum in currency units, NULL when every input is NULL."""
    return F.sum(col).cast(MONEY_TOTAL)


def money_sum_or_zero(col: Column) -> Column:
    """Exact sum in currency units, 0 when every input is NULL."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_TOTAL)
