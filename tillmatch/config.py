"""Thresholds, token rules and size limits used across the jobs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MatchConfig:
    """Decision thresholds and operational limits.

    The first group fixes what a match means; the second only steers the
    physical plan and never changes a result.
    """

    # Rule 2 of the cascade: a fuzzy winner below this ratio means Others.
    min_fuzzy_ratio: float = 40.0
    # Rule 3: an edit-distance winner this close is trusted outright.
    max_edit_distance: int = 2
    # Rule 4: compact-key similarity at or above this is accepted.
    min_similarity: float = 0.59
    # A tagged name may also pair with another brand's SKU at this ratio.
    cross_brand_ratio: float = 70.0
    # Significant tokens: at least this long, or listed as kept; never skipped.
    min_token_length: int = 3
    kept_short_tokens: tuple[str, ...] = ("za",)
    skipped_tokens: tuple[str, ...] = ("plus",)
    # Denylist: clean names this short are flagged unless kept.
    max_flagged_length: int = 2

    # Tables below this many rows are broadcast; beyond it a shuffle plan is used.
    broadcast_max_rows: int = 2_000_000
    # Pattern tables up to this size become one literal expression per job.
    literal_pattern_max_rows: int = 256
    # A join key holding more rows than this is split over several tasks.
    hot_key_rows: int = 1_000_000
    # Pairs per task when distinct names are spread before scoring.
    pairs_per_task: int = 2_000_000
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **changes) -> "MatchConfig":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return MatchConfig(**values)


DEFAULT_CONFIG = MatchConfig()
