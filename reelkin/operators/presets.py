"""Named configuration presets for neighbour-based prediction."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

WEIGHT_FLOOR = 0.1
STRONG_WEIGHT = 0.5


class NeighborRule(StrEnum):
    """Weight filter for selecting neighbours: non-zero, at least 0.1, or above 0.5."""

    SIGNED = "signed"
    POSITIVE = "positive"
    STRONG = "strong"

    def accepts(self, weight_col: str = "weight") -> Column:
        """Return a predicate that is true where the weight column satisfies the rule."""
        match self:
            case NeighborRule.SIGNED:
                return col(weight_col) != 0
            case NeighborRule.POSITIVE:
                return col(weight_col) >= WEIGHT_FLOOR
            case NeighborRule.STRONG:
                return col(weight_col) > STRONG_WEIGHT

    def neighbors(self, weights: DataFrame) -> DataFrame:
        """Filter the weights to those that satisfy the rule."""
        return weights.filter(self.accepts())


@dataclass(frozen=True)
class Preset:
    """A neighbour rule, a minimum number of co-rated movies and whether to keep undated ratings."""

    rule: NeighborRule
    min_shared: int
    keep_undated: bool


POSITIVE = Preset(NeighborRule.POSITIVE, min_shared=4, keep_undated=False)
SIGNED = Preset(NeighborRule.SIGNED, min_shared=3, keep_undated=True)
STRONG = Preset(NeighborRule.STRONG, min_shared=4, keep_undated=False)

PRESETS = {preset.rule.value: preset for preset in (POSITIVE, SIGNED, STRONG)}
