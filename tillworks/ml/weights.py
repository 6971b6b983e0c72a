"""Sample weights that correct for class imbalance and keep large customers from dominating."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import lookup_by_group
from tillworks.runtime import collect_summary

ClassCounts = Mapping[int, int]


def class_sizes(df: DataFrame, label_col: str) -> ClassCounts:
    return dict(collect_summary(df.groupBy(label_col).count()))


def balanced_weight(label_col: str, class_counts: ClassCounts) -> Column:
    """Return weights with mean 1 that give every class the same total weight."""
    weight_per_class = sum(class_counts.values()) / max(len(class_counts), 1)
    weights = {
        (label,): weight_per_class / count for label, count in class_counts.items()
    }
    return lookup_by_group([label_col], weights).cast("double")


def positive_class_weight(label_col: str, class_counts: ClassCounts) -> Column:
    """Weight positive rows by the ratio of negatives to positives, and all other rows by 1."""
    return F.when(
        F.col(label_col) == 1, class_counts.get(0, 0) / class_counts.get(1, 1)
    ).otherwise(1.0)


def inverse_value_weight(df: DataFrame, value_col: str) -> Column:
    """Return 1 / (1 + value), normalised to a mean of 1 over ``df``."""
    inverse = 1 / (1 + F.col(value_col))
    return inverse / df.agg(F.avg(inverse)).scalar()
