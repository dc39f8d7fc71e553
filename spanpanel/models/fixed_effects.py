"""Least squares with two-way fixed effects and cluster-robust standard errors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import month_of
from spanpanel.models.features import INDICATORS, completed_stints
from spanpanel.operators.joins import lookup_join
from spanpanel.sources.checkpoints import (
    checkpoint,
    checkpoint_scope,
    delete_checkpoints,
)

# Convergence threshold for the solver's residual norm, relative to each variable's norm.
_TOLERANCE = 1e-11


def stint_length_effects(raw: DataFrame) -> DataFrame:
    """Regress log hours on final order and conviction, with facility and month fixed effects."""
    stints = completed_stints(raw).withColumn("month", month_of(c.BOOK_IN))
    fitted = fit_two_way(stints, "log_hours", INDICATORS, c.FACILITY, "month", c.PERSON)
    return fitted.withColumnRenamed("observations", "stints")


def fit_two_way(
    df: DataFrame,
    outcome: str,
    terms: Sequence[str],
    unit: str,
    period: str,
    cluster: str,
) -> DataFrame:
    """Estimate each term's ``coefficient`` and ``standard_error``; null unless all are identified.

    By the Frisch-Waugh-Lovell theorem, it is enough to regress the residualized outcome on the
    residualized terms. Supports any number of units, periods and clusters.
    """
    variables = [*terms, outcome]
    rows = checkpoint(df.select(unit, period, cluster, *variables))
    rows = _residualize(rows, variables, unit, period)

    # Compute per-cluster cross products of each term with each variable. Their sum gives the
    # estimate, and the sum of their outer products gives its variance.
    products = F.array(
        *(F.sum(F.col(term) * F.col(name)) for term in terms for name in variables)
    )
    clusters = rows.groupBy(cluster).agg(
        F.count("*").alias("rows"), products.alias("products")
    )
    entries = [
        F.expr(f"products[{index}]") for index in range(len(terms) * len(variables))
    ]
    num_rows, sums, outer_products = clusters.agg(
        F.zeroifnull(F.sum("rows")),
        F.array(*map(F.sum, entries)),
        F.array(*(F.sum(left * right) for left in entries for right in entries)),
    ).first()

    estimates = (
        _estimate(len(terms), num_rows, sums, outer_products)
        or [[None] * len(terms)] * 2
    )
    coefficients, std_errors = (pa.array(values, pa.float64()) for values in estimates)
    fitted = pa.table(
        {"term": terms, "coefficient": coefficients, "standard_error": std_errors}
    )
    observations = F.lit(num_rows).cast("bigint")
    return df.sparkSession.createDataFrame(fitted).withColumn(
        "observations", observations
    )


def _estimate(
    num_terms: int, num_rows: int, sums: list[float], outer_products: list[float]
) -> tuple[np.ndarray, np.ndarray] | None:
    if not num_rows:
        return None
    moments = np.reshape(sums, (num_terms, num_terms + 1))
    if np.linalg.eigvalsh(moments[:, :num_terms])[0] <= 1e-12 * num_rows:
        return None
    gram_inverse = np.linalg.inv(moments[:, :num_terms])
    coefficients = gram_inverse @ moments[:, num_terms]
    influence = np.kron(gram_inverse, np.append(-coefficients, 1))
    variances = np.diag(
        influence @ np.reshape(outer_products, (len(sums), -1)) @ influence.T
    )
    return coefficients, np.sqrt(variances.clip(min=0))


def _residualize(
    df: DataFrame, variables: list[str], unit: str, period: str
) -> DataFrame:
    """Replace each variable with its residual after removing unit and period fixed effects."""
    keys = {"_unit": F.col(unit), "_period": F.col(period)}
    count = F.count("*").alias("rows")
    totals = F.array(*map(F.sum, variables)).alias("totals")

    def pivot_effects(effects: DataFrame, key: str) -> DataFrame:
        values = (
            F.sum(F.when(F.col("variable") == index, F.col("effect"))).alias(
                f"{key}_{name}"
            )
            for index, name in enumerate(variables)
        )
        return effects.groupBy(key).agg(*values)

    with checkpoint_scope(df.sparkSession) as keep:
        cells = df.withColumns(keys).groupBy(*keys).agg(count, totals)
        cells = checkpoint(
            cells.select("*", F.posexplode("totals").alias("variable", "total"))
        )
        period_effects = _period_effects(cells, len(variables))
        mean_residual = F.sum(F.col("total") - F.col("rows") * F.col("effect")) / F.sum(
            "rows"
        )
        unit_effects = cells.join(period_effects, ["_period", "variable"]).groupBy(
            "_unit", "variable"
        )
        unit_effects = keep(
            pivot_effects(unit_effects.agg(mean_residual.alias("effect")), "_unit")
        )
        period_effects = keep(pivot_effects(period_effects, "_period"))
    df = lookup_join(
        lookup_join(df.withColumns(keys), period_effects, ["_period"]),
        unit_effects,
        ["_unit"],
    )
    return df.withColumns(
        {n: F.col(n) - F.col(f"_period_{n}") - F.col(f"_unit_{n}") for n in variables}
    )


def _period_effects(cells: DataFrame, num_variables: int) -> DataFrame:
    """Estimate each period's ``effect`` on each variable after demeaning within units.

    Solves the normal equations by conjugate gradients, preconditioned by each period's row count,
    using the variant with one round of inner products per iteration (Chronopoulos and Gear, 1989).
    The matrix is never materialized: a matrix-vector product takes two joins over the cells.
    Effects are identified only up to constants, and every solution gives the same residuals.

    In the solver state, ``lack`` is the residual, ``response`` is the matrix times the
    preconditioned residual, and ``pull`` is the matrix times the search direction.
    """
    keys = ["_period", "variable"]
    residual = F.col("lack")
    preconditioned = F.col("lack") / F.col("size")

    def sum_demeaned_by_period(df: DataFrame, output_col: str) -> DataFrame:
        mean = (F.sum("total") / F.sum("rows")).alias("mean")
        means = df.groupBy("_unit", "variable").agg(mean)
        with_means = df.join(means, ["_unit", "variable"])
        return with_means.groupBy(*keys).agg(
            F.sum(F.col("total") - F.col("rows") * F.col("mean")).alias(output_col),
            F.sum("rows").alias("size"),
        )

    def sum_by_variable(df: DataFrame, *exprs: Column) -> np.ndarray:
        sums = np.zeros((num_variables, len(exprs)))
        for variable, *values in (
            df.groupBy("variable").agg(*map(F.sum, exprs)).collect()
        ):
            sums[variable] = values
        return sums.T

    def lookup_factor(factors: np.ndarray) -> Column:
        return F.lit(factors.tolist())[F.col("variable")]

    def divide_unconverged(
        numerator: np.ndarray, denominator: np.ndarray
    ) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros(num_variables), where=unconverged
        )

    (squared_norm,) = sum_by_variable(cells, F.col("total") ** 2 / F.col("rows"))
    zeros = dict.fromkeys(["effect", "direction", "pull"], F.lit(0.0))
    state = checkpointed = checkpoint(
        sum_demeaned_by_period(cells, "lack").withColumns(zeros)
    )
    error = np.full(num_variables, np.inf)
    alpha = np.ones(num_variables)
    while True:
        weighted_cells = cells.join(state, keys).withColumn(
            "total", F.col("rows") * preconditioned
        )
        residual_matvec = sum_demeaned_by_period(weighted_cells, "response").drop(
            "size"
        )
        superseded = checkpointed
        checkpointed = checkpoint(state.join(residual_matvec, keys))
        delete_checkpoints(superseded)
        previous_error = error
        error, curvature = sum_by_variable(
            checkpointed, residual * preconditioned, F.col("response") * preconditioned
        )
        unconverged = error > _TOLERANCE**2 * squared_norm
        if not unconverged.any():
            return checkpointed.select(*keys, "effect")
        beta = divide_unconverged(error, previous_error)
        alpha = divide_unconverged(
            error, curvature - divide_unconverged(beta * error, alpha)
        )
        direction = preconditioned + lookup_factor(beta) * F.col("direction")
        direction_matvec = F.col("response") + lookup_factor(beta) * F.col("pull")
        state = checkpointed.withColumns(
            {
                "effect": F.col("effect") + lookup_factor(alpha) * direction,
                "lack": residual - lookup_factor(alpha) * direction_matvec,
                "direction": direction,
                "pull": direction_matvec,
            }
        ).drop("response")
