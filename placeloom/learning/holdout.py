"""Split rows into training, test and imputation sets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TEST_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class FitResult:
    """Predictions for all rows and the model's test score (None if the test set is empty)."""

    predictions: DataFrame
    test_score: float | None


def row_use(label: Column) -> Column:
    """Assign 'fill' to unlabelled rows, otherwise 'test' or 'train' deterministically by place."""
    is_test = F.col("place_id") % _TEST_SPLIT_MODULUS == 0
    return F.when(label.isNull(), "fill").when(is_test, "test").otherwise("train")


def smoothed_rate(
    successes: Column, trials: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the success rate smoothed towards `prior`, with `prior_weight` as the pseudo-count."""
    return (successes + prior_weight * prior) / (trials + prior_weight)
