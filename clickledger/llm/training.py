"""Shared classifier training utilities: fold assignment, stratified sampling and the optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from clickledger.llm.corpus import materialize
from clickledger.operators.lookup import lookup_join


def in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `folds` equals `fold`. Null ids match no fold."""
    return (crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(fold)


def balanced_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` rows (`doc_id`, `label`, ...), with an equal quota per label.

    Sampling hashes the ids, so it is independent of partitioning. `draw` is a random sort key, and
    `weight` is the inverse of the row's sampling probability.
    """
    label_counts = materialize(df.groupBy("label").count(), "label-counts")
    quota = max_rows / max(label_counts.count(), 1)
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2**53
    return (
        lookup_join(df, label_counts, "label")
        .withColumn("weight", greatest(col("count") / quota, lit(1.0)))
        .withColumn("draw", uniform_draw * col("weight"))
        .filter("draw < 1")
        .orderBy("draw", *df.columns)
        .limit(max_rows)
        .drop("count")
    )


class Adam:
    """Adam (Kingma and Ba, 2015), with linear learning rate decay to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = steps
        self.taken = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimization step, updating the parameters in place."""
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - 0.999**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        state = zip(self.parameters, gradients, self.means, self.squares, strict=True)
        for parameter, gradient, first_moment, second_moment in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
