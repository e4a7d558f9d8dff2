"""Run configuration options. Each job uses only the options that apply to it."""

from dataclasses import dataclass, field

from feescope.functions.quotes import HELD_OUT_PCT, SEED
from feescope.operators.catalog import RECENT_PERIODS
from feescope.operators.firm_matching import MIN_TYPO_LENGTH
from feescope.operators.preparation import MIN_CORRIDOR_QUOTES


def _option(default: int, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Options:
    min_quotes: int = _option(
        MIN_CORRIDOR_QUOTES, "usable quotes that a corridor needs to be modelled"
    )
    held_out_pct: int = _option(
        HELD_OUT_PCT, "percent of the quotes that are kept from training"
    )
    seed: int = _option(SEED, "seed of the split, the folds and the tree models")
    top_features: int = _option(20, "most important features to report for each model")
    n_periods: int = _option(
        RECENT_PERIODS, "latest quarters in which a service counts as on offer"
    )
    min_typo_length: int = _option(
        MIN_TYPO_LENGTH, "characters that a firm name needs for typo matching"
    )

    def __post_init__(self):
        if not 0 <= self.held_out_pct <= 100:
            raise ValueError("held_out_pct must be from 0 to 100")
        if min(self.top_features, self.n_periods) < 1:
            raise ValueError("top_features and n_periods must be at least 1")


DEFAULTS = Options()
