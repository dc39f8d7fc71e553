"""Discrete-time hazard of a stay ending, fitted by logistic regression on panel person-days."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.operators.intervals import daily_counts, count_days_inclusive
from spanpanel.operators.measures import next_value
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.panel import count_earlier_days
from spanpanel.sources.checkpoints import checkpoint, checkpoint_scope

TERMS = ("intercept", "log_day", "final_order", "previously_removed")

_MAX_STEPS = 100
_MAX_CONDITION = 1e13


def release_hazard(ranges: Timelines) -> DataFrame:
    """Estimate odds ratios for time held, final order and prior removal; null if not identified.

    Person-days with identical covariates are interchangeable, so the likelihood needs only their
    counts: four rows per day of the longest stay, regardless of the number of stays.
    """
    spark = ranges.rows().sparkSession
    with checkpoint_scope(spark):
        cells = checkpoint(risk_sets(ranges))
        coefficients = fit_logistic(cells, TERMS)
        totals = cells.agg(
            *(F.sum(name).alias(name) for name in ("person_days", "events"))
        ).first()
    odds_ratios = [None] * len(TERMS) if coefficients is None else np.exp(coefficients)
    fitted = pa.table(
        {"term": TERMS, "odds_ratio": pa.array(odds_ratios, pa.float64())}
    )
    return spark.createDataFrame(fitted).withColumns(
        {
            name: F.lit(total or 0).cast("bigint")
            for name, total in totals.asDict().items()
        }
    )


def risk_sets(ranges: Timelines) -> DataFrame:
    """Count ``person_days`` and ``events`` for each observed combination of the terms.

    All stays are shifted to a common start date so that day numbers can be aggregated as dates.
    """
    ranges = count_earlier_days(ranges).scan(
        {"_resumes": next_value(c.FIRST_DAY)}, within=[c.STAY_ID], order=c.STINT_ORDER
    )
    first_day = F.date_from_unix_date(F.col("earlier_days") + 1)
    last_day = F.date_from_unix_date(
        F.col("earlier_days") + count_days_inclusive(c.FIRST_DAY, c.LAST_DAY)
    )
    release_day = F.when(F.isnull("_resumes") & F.isnotnull(c.STAY_END_DATE), last_day)
    flags = {
        "final_order": F.col(c.FINAL_ORDER).cast("double"),
        "previously_removed": F.col("previously_removed")
        .eqNullSafe(True)
        .cast("double"),
    }
    intervals = {
        "person_days": (first_day, last_day),
        "events": (release_day, release_day),
    }
    counts = daily_counts(
        ranges.rows().withColumns(flags), list(flags), intervals, "day"
    )
    return counts.where(F.col("person_days") > 0).withColumns(
        {"intercept": F.lit(1.0), "log_day": F.ln(F.unix_date("day"))}
    )


def fit_logistic(cells: DataFrame, terms: Sequence[str]) -> np.ndarray | None:
    """Fit a logistic regression by maximum likelihood, using Newton's method.

    Returns ``None`` on collinearity or separation, both of which show up as a near-singular
    information matrix. Any other failure to converge raises ``ArithmeticError``. ``cells`` must
    contain the terms, ``person_days`` and ``events``. Each step runs one aggregation over it, so it
    should be materialized.
    """
    coefficients = np.zeros(len(terms))
    current = _likelihood(cells, terms, coefficients)
    for _ in range(_MAX_STEPS):
        eigenvalues = np.linalg.eigvalsh(current.information)
        if eigenvalues[0] * _MAX_CONDITION <= max(eigenvalues[-1], 1.0):
            return None
        step = np.linalg.solve(current.information, current.score)
        if np.abs(step).max() < 1e-8:
            return coefficients + step
        candidate = _likelihood(cells, terms, coefficients + step)
        while np.abs(step).max() > 0.1 and candidate.loss > current.loss:
            step /= 2
            candidate = _likelihood(cells, terms, coefficients + step)
        coefficients = coefficients + step
        current = candidate
    raise ArithmeticError(f"The fit has not converged after {_MAX_STEPS} Newton steps.")


class _Likelihood(NamedTuple):
    """Negative log-likelihood, score vector and information matrix at given coefficients."""

    loss: float
    score: np.ndarray
    information: np.ndarray


def _likelihood(
    cells: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> _Likelihood:
    design = list(map(F.col, terms))
    trials = F.col("person_days")
    events = F.col("events")
    log_odds = sum(term * weight for term, weight in zip(design, coefficients.tolist()))
    scored = cells.withColumns(
        {"_ends": -_softplus(-log_odds), "_lasts": -_softplus(log_odds)}
    )
    p_event = F.exp("_ends")
    p_no_event = F.exp("_lasts")
    residual = events * p_no_event - (trials - events) * p_event
    variance = trials * p_event * p_no_event
    contributions = [
        -events * F.col("_ends") - (trials - events) * F.col("_lasts"),
        *(residual * term for term in design),
        *(variance * left * right for left in design for right in design),
    ]
    loss, *sums = (
        total or 0.0 for total in scored.agg(*map(F.sum, contributions)).first()
    )
    num_terms = len(terms)
    return _Likelihood(
        loss,
        np.array(sums[:num_terms]),
        np.reshape(sums[num_terms:], (num_terms, num_terms)),
    )


def _softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
