"""Business rules as column expressions: fraud reasons, profile status, decisions.

The reason codes and status texts are data shared with downstream consumers,
so they keep their original spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment thresholds in euros and the product risk threshold.
EXTREME_AMOUNT = 5000.0
ELEVATED_AMOUNT = 1000.0
RISK_THRESHOLD = 0.5

# Fraud reason codes written to the alert table, in rule order.
REASON_EXTREME_AMOUNT = "MONTANT_EXTREME"
REASON_HIGH_RISK = "SCORE_RISQUE_ELEVE"
REASON_OTHER = "SUSPECT"

# Profile status and the reason shown when a suspect has no blocking reason.
STATUS_SUSPECT = "SUSPECT"
STATUS_HEALTHY = "HEALTHY"
REASON_CLICKS = "Alerte Clics"

# Transaction decisions.
DECISION_REJECTED = "REJECTED"
DECISION_APPROVED = "APPROVED"
DECISION_NO_ACTIVITY = "APPROVED_NO_ACTIVITY"

MAX_CLICKS = 10


def exceeds(value: Column, threshold: float) -> Column:
    """Strictly greater, where null and NaN never exceed (false, never null).

    Spark orders NaN above every number, so ``NaN > 5000`` is true; the rule
    must treat an unreadable amount as not exceeding.
    """
    return F.coalesce((value > F.lit(threshold)) & ~F.isnan(value), F.lit(False))


def is_extreme(amount: Column, extreme: float = EXTREME_AMOUNT) -> Column:
    return exceeds(amount, extreme)


def is_suspicious(amount: Column, risk: Column, extreme: float = EXTREME_AMOUNT,
                  elevated: float = ELEVATED_AMOUNT, risk_threshold: float = RISK_THRESHOLD) -> Column:
    """``amount > extreme OR (amount > elevated AND risk > risk_threshold)``."""
    return exceeds(amount, extreme) | (exceeds(amount, elevated) & exceeds(risk, risk_threshold))


def fraud_reason(amount: Column, risk: Column, extreme: float = EXTREME_AMOUNT,
                 elevated: float = ELEVATED_AMOUNT, risk_threshold: float = RISK_THRESHOLD) -> Column:
    """First matching reason; the last branch cannot be reached after the alert filter."""
    return (F.when(exceeds(amount, extreme), F.lit(REASON_EXTREME_AMOUNT))
            .when(exceeds(amount, elevated) & exceeds(risk, risk_threshold),
                  F.lit(REASON_HIGH_RISK))
            .otherwise(F.lit(REASON_OTHER)))


def profile_status(is_blocked: Column, click_count: Column,
                   max_clicks: int = MAX_CLICKS) -> Column:
    """SUSPECT when blocked (exactly 1) or above the click limit; nulls count as false."""
    suspect = (F.coalesce(is_blocked == 1, F.lit(False))
               | F.coalesce(click_count > max_clicks, F.lit(False)))
    return F.when(suspect, F.lit(STATUS_SUSPECT)).otherwise(F.lit(STATUS_HEALTHY))


def profile_reason(status: Column, blocking_reason: Column) -> Column:
    """A suspect's reason, or the click alert when none is recorded; null when healthy."""
    shown = F.when(blocking_reason.isNull() | (blocking_reason == ""), F.lit(REASON_CLICKS)) \
        .otherwise(blocking_reason)
    return F.when(status == STATUS_SUSPECT, shown)


def transaction_decision(click_count: Column, max_clicks: int = MAX_CLICKS) -> Column:
    """REJECTED above the click limit, APPROVED at or below it, no-activity approval without a count."""
    return (F.when(click_count.isNull(), F.lit(DECISION_NO_ACTIVITY))
            .when(click_count > max_clicks, F.lit(DECISION_REJECTED))
            .otherwise(F.lit(DECISION_APPROVED)))
