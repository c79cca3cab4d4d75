"""Column roles and window lengths shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field

# The default binary label threshold: a customer "buys again" when the
# future value is strictly above this amount.
DEFAULT_LABEL_THRESHOLD = 1.0

# Hash split cut points on a 0-99 bucket: 0-15 TEST, 16-30 VALIDATE, rest TRAIN.
DEFAULT_TEST_MAX_BUCKET = 15
DEFAULT_VALIDATE_MAX_BUCKET = 30


@dataclass(frozen=True)
class TransactionSpec:
    """Which columns of a transaction table play which role.

    ``ignore`` lists columns that never become features. The customer and
    date columns are never features; the value column is one unless ignored.
    """

    customer_col: str = "customer_id"
    date_col: str = "date"
    value_col: str = "value"
    ignore: tuple[str, ...] = field(default_factory=tuple)


@dataclass(frozen=True)
class WindowSpec:
    """Lookback and lookahead lengths in days and the anchor step.

    The lookback of anchor ``w`` is ``[w - lookback, w]`` (``lookback + 1``
    days, anchor included); the lookahead is ``[w + 1, w + lookahead]``.
    ``step_days`` thins daily anchors to every n-th spine day.
    """

    lookback: int = 365
    lookahead: int = 365
    step_days: int = 1

    def __post_init__(self):
        if self.lookback < 0 or self.lookahead < 1:
            raise ValueError("lookback must be >= 0 and lookahead >= 1")
        if self.step_days < 1:
            raise ValueError("step_days must be >= 1")
