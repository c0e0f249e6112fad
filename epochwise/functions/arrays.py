"""Array-column math: activations, softmax, log-sum-exp and argmax as Spark expressions.

Reductions are bound to a column before being used inside a ``transform``
lambda, so they are computed once per row rather than once per element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(c: Column) -> Column:
    return F.transform(c, lambda x: x.cast("double"))


def array_sum(c: Column) -> Column:
    return F.aggregate(c, F.lit(0.0), lambda a, x: a + x)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def softplus_loss(z: Column, y: Column) -> Column:
    """Binary cross-entropy from a logit without overflow: max(z,0) - z*y + ln(1 + e^-|z|)."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def argmax(c: Column) -> Column:
    """0-based index of the largest element, ties to the smaller index."""
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def log_sum_exp(c: Column, m: Column) -> Column:
    """ln(sum(e^x)) given the row maximum ``m`` (bound beforehand)."""
    return m + F.ln(F.aggregate(c, F.lit(0.0), lambda a, x: a + F.exp(x - m)))


def softmax(c: Column, lse: Column) -> Column:
    return F.transform(c, lambda x: F.exp(x - lse))


def entropy(probs: Column) -> Column:
    """-sum p * ln(p + 1e-10)."""
    return -F.aggregate(probs, F.lit(0.0), lambda a, p: a + p * F.ln(p + F.lit(1e-10)))


def relu(c: Column) -> Column:
    return F.transform(c, lambda x: F.greatest(x, F.lit(0.0)))


def leaky_relu(c: Column, slope: float = 0.01) -> Column:
    return F.transform(c, lambda x: F.when(x >= 0, x).otherwise(F.lit(slope) * x))


def sigmoid_all(c: Column) -> Column:
    return F.transform(c, sigmoid)


def tanh_all(c: Column) -> Column:
    return F.transform(c, lambda x: F.tanh(x))
