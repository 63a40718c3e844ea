"""Feature specifications and hyperparameters for boosted models."""

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

TWEEDIE_POWER = 1.1


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for Tweedie gradient boosting. The defaults are for a full training run.

    ``max_bins=None`` tries a split at every distinct value, which is only suitable for integer
    features. With ``start_inputs``, a row's initial forecast is the mean of those features instead
    of 1, so the trees only need to learn deviations from its recent level. ``rows_per_block``
    controls task size; its only effect on the model is to shift bin edges by up to about 0.1% of rows.
    """

    rounds: int = 1400
    patience: int = 50
    rate: float = 0.03
    power: float = TWEEDIE_POWER
    max_leaves: int = 2047
    min_leaf_rows: int = 4095
    min_leaf_hessian: float = 1.0
    min_gain: float = 1e-9
    max_bins: int | None = 100
    row_fraction: float = 0.5
    input_fraction: float = 0.5
    start_inputs: tuple[str, ...] = ()
    seed: int = 0
    rows_per_block: int = 500_000

    def __post_init__(self):
        if not 1 <= self.power < 2:
            raise ValueError("the Tweedie power must be at least 1 and below 2")
        if not (0 < self.row_fraction <= 1 and 0 < self.input_fraction <= 1):
            raise ValueError("fractions must be above 0 and at most 1")
        if (
            min(self.rounds, self.patience, self.min_leaf_rows) < 1
            or self.max_leaves < 2
        ):
            raise ValueError(
                "a model needs a round, patience, a row per leaf and two leaves"
            )

    @property
    def fingerprint(self) -> str:
        """Settings hash that names the run directory, so a run never resumes models fitted with other settings."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:10]


# A few small trees boosted from each series' recent mean. Trains in seconds instead of hours.
QUICK_SETTINGS = BoostSettings(
    rounds=6,
    rate=0.5,
    max_leaves=4,
    min_leaf_rows=100,
    max_bins=32,
    start_inputs=("rm_14", "rm_30", "rm_60"),
)


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model to fit per segment. The ``delayed`` features are lagged by ``delay`` days."""

    settings: BoostSettings
    inputs: tuple[str, ...]
    delayed: tuple[str, ...] = ()
    delay: int = 0

    def __post_init__(self):
        allowed = self.delayed if self.delay else self.all_inputs
        if not set(self.settings.start_inputs) <= set(allowed):
            raise ValueError(
                "start_inputs must be inputs of the model, and delayed if any are"
            )

    @property
    def all_inputs(self) -> tuple[str, ...]:
        return self.inputs + self.delayed


# Models to fit for each segment, keyed by a caller-defined ``variant`` number.
Specs = Mapping[int, ModelSpec]


def input_positions(specs: Iterable[ModelSpec]) -> dict[str, int]:
    """Map each feature used by any of the models to its index in a block."""
    features = dict.fromkeys(name for spec in specs for name in spec.all_inputs)
    return {name: idx for idx, name in enumerate(features)}
