"""Predictive models with a 75/25 train/test split by person.

Training rows with identical features are aggregated into one weighted row, so the solvers run on a
small table regardless of the size of the extract.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of
from spanpanel.functions.text import or_missing, sentinel_to_null
from spanpanel.models.features import (
    INDICATORS,
    completed_stints,
    indicators,
    is_held_out,
)
from spanpanel.operators.joins import lookup_join
from spanpanel.plans.bookings import select_stay_rows
from spanpanel.sources.checkpoints import checkpoint

# Shrinkage strength: at this many stints, a facility's data and the global model have equal weight.
PRIOR_STINTS = 6

_HASHED_FEATURES = 512


def predict_stint_lengths(raw: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return held-out stints with their observed log hours and the prediction at book-in.

    A ridge regression on the facility's types and state, the quarter and the indicators gives a
    baseline prediction. Each facility's mean residual, shrunk towards zero, is added as an offset.
    """
    group_cols = [c.FACILITY, "quarter", *INDICATORS]
    stints = completed_stints(raw).withColumns(
        {
            "quarter": F.trunc(date_of(c.BOOK_IN), "quarter").cast("string"),
            "held_out": is_held_out(),
        }
    )
    stints = checkpoint(stints.drop(c.BOOK_OUT, "minutes"))
    cells = lookup_join(
        _aggregate_by_features(stints, group_cols, "log_hours"),
        facilities,
        [c.FACILITY],
    )
    cells = _add_hashed_features(
        cells, ["type_grouped", "type_detailed", "state", "quarter"]
    )

    training = cells.where(F.col("weight") > 0)
    regression = LinearRegression(weightCol="weight", regParam=0.01, solver="normal")
    baseline = (
        F.lit(0.0)
        if training.isEmpty()
        else _linear_predictor(regression.fit(training))
    )
    cells = cells.withColumn("prediction", baseline)
    residual_sum = F.sum(F.col("weight") * (F.col("label") - F.col("prediction")))
    offset = F.zeroifnull(residual_sum) / (F.sum("weight") + PRIOR_STINTS)
    cells = cells.join(
        cells.groupBy(c.FACILITY).agg(offset.alias("offset")), c.FACILITY
    )
    predicted = (F.col("prediction") + F.col("offset")).alias("predicted_log_hours")
    scored = lookup_join(
        stints.where(F.col("held_out")),
        cells.select(*group_cols, predicted),
        group_cols,
    )
    return scored.select(*c.BOOKING_KEY, "log_hours", "predicted_log_hours")


def predict_removals(raw: DataFrame, facilities: DataFrame) -> DataFrame:
    """Predict the removal probability for each stay that is held out or has no usable reason.

    Uses a logistic regression on the indicators and on the types of the stay's first and last
    facility.
    """
    categorical_cols = ["first_type", "last_type"]
    group_cols = [*categorical_cols, *INDICATORS]
    stays = checkpoint(_labelled_stays(raw, facilities))
    cells = _add_hashed_features(
        _aggregate_by_features(stays, group_cols, "removed"), categorical_cols
    )

    removal_rate = F.col("label")
    weight = F.col("weight")
    outcomes = F.stack(
        F.lit(2),
        F.lit(1.0),
        weight * removal_rate,
        F.lit(0.0),
        weight * (1 - removal_rate),
    )
    training = cells.select("features", outcomes.alias("label", "weight")).where(
        weight > 0
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.001, family="binomial"
    )
    log_odds = (
        F.lit(0.0)
        if training.isEmpty()
        else _linear_predictor(regression.fit(training))
    )
    probabilities = cells.select(
        *group_cols, (1 / (1 + F.exp(-log_odds))).alias("removal_probability")
    )
    return lookup_join(
        stays.where(F.col("held_out") | F.isnull("removed")), probabilities, group_cols
    ).select(c.PERSON, c.STAY_START_DATE, "held_out", "removed", "removal_probability")


def _labelled_stays(raw: DataFrame, facilities: DataFrame) -> DataFrame:
    rows = select_stay_rows(
        raw, c.FACILITY, c.BOOK_IN, c.STAY_REASON, c.FINAL_ORDER, c.CONVICTION
    )
    rows = lookup_join(
        rows, facilities.select(c.FACILITY, "type_grouped"), [c.FACILITY]
    )
    booking = F.when(F.isnotnull(c.BOOK_IN), F.struct(c.BOOK_IN, "type_grouped"))
    return rows.groupBy(c.PERSON, c.STAY_START_DATE).agg(
        is_held_out().alias("held_out"),
        F.max(sentinel_to_null(c.STAY_REASON, c.TRANSFERRED) == c.REMOVED).alias(
            "removed"
        ),
        or_missing(F.min(booking)["type_grouped"]).alias("first_type"),
        or_missing(F.max(booking)["type_grouped"]).alias("last_type"),
        *indicators(),
    )


def _aggregate_by_features(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return the training row count and mean target for each combination of ``features``."""
    label = F.when(~F.col("held_out"), F.col(target).cast("double"))
    return df.groupBy(*features).agg(
        F.count(label).alias("weight"), F.avg(label).alias("label")
    )


def _add_hashed_features(
    cells: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Add the ``features`` vector. Hashing bounds its size and handles nulls and unseen values."""
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="hashed",
        numFeatures=_HASHED_FEATURES,
    )
    assembler = VectorAssembler(inputCols=["hashed", *INDICATORS], outputCol="features")
    return checkpoint(assembler.transform(hasher.transform(cells)))


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's linear predictor as a column expression.

    ``transform`` would serialize the training summary and the session it references, which fails
    in Spark 4.1 once an ``Observation`` has been used.
    """
    weights = F.from_json(
        F.lit(json.dumps(list(model.coefficients.toArray()))), "array<double>"
    )
    products = F.zip_with(
        vector_to_array(F.col("features")), weights, lambda x, w: x * w
    )
    return F.aggregate(products, F.lit(model.intercept), lambda acc, x: acc + x)
