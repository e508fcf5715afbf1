"""Classification labels for donors, volunteers and projects in reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (label, inclusive minimum) pairs, ordered from highest threshold to lowest.
DONOR_TIERS = (("PLATINUM", 5_000_000), ("GOLD", 1_000_000), ("SILVER", 500_000))
DONOR_CLASSES = (("LOYAL", 6), ("REGULAR", 2), ("ONE-TIME", 1))
EXPERIENCE_LEVELS = (("EXPERT", 100), ("EXPERIENCED", 50), ("ACTIVE", 10))

# Risk levels, with the percentage of income that spend must exceed.
RISK_LEVELS = (("CRITICAL", 100), ("AT RISK", 80), ("WATCH", 60))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    (label, condition), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def _label_by_threshold(
    value: Column, thresholds: Sequence[tuple[str, int]], default: str | None
) -> Column:
    return first_matching_label(
        ((label, value >= minimum) for label, minimum in thresholds), default
    )


def donor_tier(total: Column) -> Column:
    """Return the recognition tier for a donation total. A null total is BRONZE."""
    return _label_by_threshold(total, DONOR_TIERS, "BRONZE")


def donor_class(gift_count: Column) -> Column:
    """Return the retention class for a gift count, or null if there are no gifts."""
    return _label_by_threshold(gift_count, DONOR_CLASSES, None)


def experience_level(hours: Column) -> Column:
    return _label_by_threshold(hours, EXPERIENCE_LEVELS, "BEGINNER")


def balance_status(balance: Column, negative: str = "DEFICIT") -> Column:
    return first_matching_label(
        [("PROFITABLE", balance > 0), (negative, balance < 0)], "BREAK-EVEN"
    )


def risk_level(spend: Column, income: Column, flag_no_income: bool = True) -> Column:
    """Classify risk by the spend-to-income ratio, cross-multiplying to avoid rounding.

    The ratio is undefined for zero income. In that case, `flag_no_income` marks any positive
    spend as CRITICAL.
    """
    signed_spend = F.when(income > 0, spend).when(income < 0, -spend)
    cases = [
        (label, signed_spend * 100 > F.abs(income) * pct) for label, pct in RISK_LEVELS
    ]
    if flag_no_income:
        cases.append(("CRITICAL", (income == 0) & (spend > 0)))
    return first_matching_label(cases, "HEALTHY")
