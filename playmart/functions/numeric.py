"""Numeric helpers shared by reports and models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, lit, when, zip_with


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over rows matching ``condition``; return 0 for groups with no matches."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def base_log_odds(positive_count: int, total_count: int) -> Column:
    """Return the log odds of an observed rate, with add-one smoothing to keep the result finite."""
    return lit(math.log((positive_count + 1) / (total_count - positive_count + 1)))
