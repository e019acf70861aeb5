"""Map fraud probabilities to actions and risk tiers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, when

# Threshold tuning: the target precision for blocks, and the review threshold as a fraction of the block threshold.
TARGET_PRECISION = 0.70
REVIEW_RATIO = 0.4

# Monitoring classifies probabilities above these thresholds as high and medium risk.
HIGH_RISK_THRESHOLD = 0.7
MEDIUM_RISK_THRESHOLD = 0.5


@dataclass(frozen=True)
class Thresholds:
    """Block at or above ``decision``; otherwise hold for manual review at or above ``review``."""

    decision: float = 0.5
    review: float = 0.2

    @classmethod
    def from_document(cls, document: Mapping[str, float]) -> "Thresholds":
        return cls(
            document.get("decision_threshold", cls.decision),
            document.get("review_threshold", cls.review),
        )

    def to_document(self, target_precision: float) -> dict[str, float]:
        return {
            "decision_threshold": self.decision,
            "review_threshold": self.review,
            "target_precision": target_precision,
        }


def decision_columns(
    probability: Column, thresholds: Thresholds = Thresholds()
) -> dict[str, Column]:
    """Return ``prediction``, ``status``, ``action`` and ``confidence`` (the status's probability, in percent)."""
    is_blocked = probability >= thresholds.decision
    is_flagged = probability >= min(thresholds.decision, thresholds.review)
    return {
        "prediction": is_flagged.cast("int"),
        "status": when(is_flagged, "Fraud").when(~is_flagged, "Legitimate"),
        "action": when(is_blocked, "Auto-Block")
        .when(is_flagged, "Manual Review")
        .when(~is_flagged, "Auto-Approve"),
        "confidence": F.round(
            100 * when(is_flagged, probability).otherwise(1 - probability), 2
        ),
    }


def risk_tier_counts(probability: Column) -> list[Column]:
    """Return the count aggregates ``high_risk``, ``medium_risk`` and ``low_risk``."""
    return [
        count_if(probability > HIGH_RISK_THRESHOLD).alias("high_risk"),
        count_if(
            (probability > MEDIUM_RISK_THRESHOLD) & (probability <= HIGH_RISK_THRESHOLD)
        ).alias("medium_risk"),
        count_if(probability <= MEDIUM_RISK_THRESHOLD).alias("low_risk"),
    ]
