"""Reusable column expressions: value hygiene, display rounding and business rules."""

from talentlens.functions.rules import (
    FIXED_SCORER_SQL,
    coaching_insights,
    fixed_score,
    performance_tier,
    promotion_label,
    rating_band,
)
from talentlens.functions.values import clean_text, finite, in_range, is_usable, round_binary

__all__ = [
    "FIXED_SCORER_SQL",
    "clean_text",
    "coaching_insights",
    "finite",
    "fixed_score",
    "in_range",
    "is_usable",
    "performance_tier",
    "promotion_label",
    "rating_band",
    "round_binary",
]
