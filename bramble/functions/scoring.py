"""Naive Bayes class scores from counts.

For a category with ``n`` of ``N`` rows, ``n_d`` of them in the queried district and
``n_w`` on the queried weekday:

* ``reference``: ``L(n_d) * L(n_w) * (n/N + alpha*V)`` with ``L(m) = (m + alpha)/n``
  for ``m > 0`` and 0 otherwise. This is the project's own formula; it leaves zero
  counts unsmoothed and adds ``alpha*V`` to the prior instead of the denominators.
* ``laplace``: ``(n_d + alpha)/(n + alpha*V) * (n_w + alpha)/(n + alpha*V) * n/N``.

Both agree at ``alpha = 0``. Neither is normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _likelihood(m: Column, n: Column, alpha: float) -> Column:
    return F.when(m > 0, (m.cast("double") + F.lit(alpha)) / n.cast("double")).otherwise(F.lit(0.0))


def reference_score(n: Column, total: Column, n_d: Column, n_w: Column,
                    alpha: float, vocabulary: float) -> Column:
    prior_term = n.cast("double") / total.cast("double") + F.lit(alpha * vocabulary)
    return _likelihood(n_d, n, alpha) * _likelihood(n_w, n, alpha) * prior_term


def laplace_score(n: Column, total: Column, n_d: Column, n_w: Column,
                  alpha: float, vocabulary: float) -> Column:
    denom = n.cast("double") + F.lit(alpha * vocabulary)
    return ((n_d.cast("double") + F.lit(alpha)) / denom
            * ((n_w.cast("double") + F.lit(alpha)) / denom)
            * (n.cast("double") / total.cast("double")))


def class_score(n: Column, total: Column, n_d: Column, n_w: Column, alpha: float,
                vocabulary: float, formula: str = "laplace") -> Column:
    if alpha < 0:
        raise ValueError("alpha must be >= 0")
    if formula == "laplace":
        return laplace_score(n, total, n_d, n_w, alpha, vocabulary)
    if formula == "reference":
        return reference_score(n, total, n_d, n_w, alpha, vocabulary)
    raise ValueError(f"unknown formula {formula!r}; use 'laplace' or 'reference'")
