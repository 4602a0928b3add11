"""Deterministic train/test splits that don't depend on row order or partitioning."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.functions.draws import Draws


@dataclass(frozen=True)
class Split:
    """Relative sizes of the training and test sets, and the seed used to assign rows."""

    train: float = 0.6
    test: float = 0.4
    seed: int = 11

    def __post_init__(self):
        if min(self.train, self.test) < 0 or self.train + self.test == 0:
            raise ValueError("the shares must not be negative or both zero")

    @property
    def train_share(self) -> float:
        """The probability that a row is assigned to the training set."""
        return self.train / (self.train + self.test)

    def by_key(self, df: DataFrame, *keys: str) -> DataFrame:
        """Add an ``is_train`` flag derived deterministically from the seed and the row's key columns."""
        return df.withColumn(
            "is_train",
            Draws(self.seed, *map(col, keys)).fraction("side") < self.train_share,
        )


DEFAULT_SPLIT = Split()
