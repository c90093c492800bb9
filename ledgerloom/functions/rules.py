"""Row rules as non-null boolean columns.

A rule never yields null: a null input fails unless the rule says otherwise.
That keeps counts of valid and invalid rows adding up to the row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email shape: letters, digits, underscores, dots or dashes, an @, a domain with a dot.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+$"
# Russian mobile number: +7 and ten digits.
PHONE_PATTERN = r"^\+7\d{10}$"
# Order statuses the shop database knows.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]


def _full(pattern: str, unicode: bool = True) -> str:
    """Anchor a pattern on the whole value (``$`` in Java also matches before a final newline)."""
    body = pattern.removeprefix("^").removesuffix("$")
    return ("(?U)" if unicode else "") + "^(?:" + body + r")\z"


def ok(rule: Column) -> Column:
    """Turn a possibly-null condition into a rule: null fails."""
    return F.coalesce(rule, F.lit(False))


def matches(c: Column, pattern: str, unicode: bool = True) -> Column:
    """The whole value matches ``pattern``; null fails."""
    return ok(c.rlike(_full(pattern, unicode)))


def matches_prefix(c: Column, pattern: str) -> Column:
    """The value matches ``pattern`` at its start (Python ``re.match``); null fails."""
    return ok(c.cast("string").rlike("(?U)^(?:" + pattern.removeprefix("^") + ")"))


def email_valid(c: Column) -> Column:
    return matches(c, EMAIL_PATTERN)


def phone_valid(c: Column, pattern: str = PHONE_PATTERN) -> Column:
    return matches(c, pattern, unicode=False)


def in_range(c: Column, low=None, high=None) -> Column:
    """Inclusive bounds, each optional; with any bound set a null fails."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    if low is None and high is None:
        return F.lit(True)
    return ok(cond)


def allowed(c: Column, values) -> Column:
    return ok(c.isin(list(values)))


def not_null(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond
