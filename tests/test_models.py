"""Validate models against row-level reference fits and check accuracy on held-out data."""

from datetime import datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.models import clusters, fixed_effects, forecast, prediction
from spanpanel.models.features import is_held_out
from spanpanel.models.hazard import fit_logistic
from spanpanel.queries import inputs, models
from spanpanel.queries.definitions import render_definition
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.rows import FACILITIES, at, make_dataframe, stint

COMPLETED_STINTS_SQL = f"""
    SELECT {c.PERSON} AS person, {c.FACILITY} AS facility, {c.BOOK_IN} AS book_in,
        max({c.BOOK_OUT_DATE}) = book_in::DATE AS same_day,
        ln(date_diff('minute', book_in, max({c.BOOK_OUT})) / 60) AS log_hours,
        count(*) FILTER ({c.FINAL_ORDER} = 'YES') > 0 AS final_order,
        count({c.CONVICTION}) > 0 AS conviction,
        sha256(person)[1] IN ('0', '1', '2', '3') AS held_out
    FROM ({render_definition("prepared_stints")}) WHERE detention_id IS NOT NULL
    GROUP BY person, facility, book_in
    HAVING count({c.BOOK_OUT}) = count(*) AND max({c.BOOK_OUT}) > book_in"""


@pytest.fixture(params=["messy", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def as_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    ("values", "events"),
    [
        ([0, 0, 0], [1, 2, 3]),
        ([1, 1, 1], [1, 2, 3]),
        ([0, 1, 2], [0, 0, 0]),
        ([0, 1, 2], [10, 10, 10]),
        ([0, 0, 1], [2, 3, 0]),
        ([0, 1, 1], [0, 3, 2]),
        ([1, 2, 3], [0, 4, 10]),
    ],
)
def test_fit_logistic_returns_none_on_collinearity_or_separation(spark, values, events):
    cells = pa.table(
        {"one": [1] * 3, "value": values, "person_days": [10] * 3, "events": events}
    )
    assert (
        fit_logistic(spark.createDataFrame(cells).coalesce(1), ["one", "value"]) is None
    )


def test_fit_logistic_recovers_known_coefficients_for_million_day_stay(spark):
    cells_df = spark.range(1, 1_000_001).selectExpr(
        "1 AS one", "ln(id) AS log_day", "1 + 4 * id AS person_days", "1 AS events"
    )
    np.testing.assert_allclose(
        fit_logistic(cells_df, ["one", "log_day"]), [-np.log(4), -1]
    )


def test_fixed_effects_match_dummy_variable_regression(spark, folder):
    stints = run_sql(folder, COMPLETED_STINTS_SQL).to_pandas()
    dummies = map(
        pd.get_dummies, (stints["facility"], stints["book_in"].dt.to_period("M"))
    )
    design = pd.concat(
        [stints[["conviction", "final_order"]], *dummies], axis=1
    ).to_numpy(float)
    pseudoinverse = (
        np.linalg.pinv(design.T @ design, rcond=1e-11, hermitian=True) @ design.T
    )
    coefficients = pseudoinverse @ stints["log_hours"].to_numpy()
    residuals = stints["log_hours"].to_numpy() - design @ coefficients
    scores = (
        pd.DataFrame((pseudoinverse[:2] * residuals).T).groupby(stints["person"]).sum()
    )
    fit = as_pandas(models.stint_length_effects(spark, folder)).sort_values("term")
    np.testing.assert_allclose(fit["coefficient"], coefficients[:2], rtol=1e-8)
    np.testing.assert_allclose(
        fit["standard_error"], np.sqrt((scores**2).sum()), rtol=1e-8
    )
    assert set(fit["stints"]) == {len(stints)}


def test_fixed_effects_recover_known_coefficients_over_5000_months(spark):
    rng, rows = Random(1), []
    for month, (code, minutes), _ in product(
        range(5000), {"FA": 5, "FB": 11}.items(), range(2)
    ):
        start = datetime(1700 + month // 12, month % 12 + 1, 1)
        final_order, conviction = rng.choices([0, 1], k=2)
        duration = timedelta(
            minutes=minutes * (1 + month % 7) * 2**final_order * 3**conviction
        )
        covariates = {
            c.FINAL_ORDER: ["NO", "YES"][final_order],
            c.CONVICTION: [None, "1"][conviction],
        }
        timestamps = {c.BOOK_IN: start, c.BOOK_OUT: start + duration}
        rows.append(
            {c.PERSON: f"P{len(rows)}", c.FACILITY: code, **timestamps, **covariates}
        )
    fit_df = fixed_effects.stint_length_effects(
        make_dataframe(spark, rng.sample(rows, 18_000))
    )
    assert collect_sorted_tuples(fit_df, "term", "coefficient") == [
        ("conviction", pytest.approx(np.log(3))),
        ("final_order", pytest.approx(np.log(2))),
    ]


def test_fit_logistic_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("spanpanel.models.hazard._MAX_STEPS", 1)
    cells_df = spark.createDataFrame(
        pa.table({"one": [1], "person_days": [10], "events": [1]})
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic(cells_df, ["one"])


def test_effects_are_null_when_indicator_is_collinear_with_facility(spark, messy):
    raw_df = inputs.raw_stints(spark, messy)
    raw_df = raw_df.withColumn(c.CONVICTION, F.when(F.col(c.FACILITY) == "FA", "1"))
    fit_df = fixed_effects.stint_length_effects(raw_df)
    assert (
        collect_sorted_tuples(fit_df, "coefficient", "standard_error")
        == [(None, None)] * 2
    )


def test_stint_length_model_beats_baseline_without_leakage(spark, sample):
    stints = run_sql(sample, COMPLETED_STINTS_SQL).to_pandas()
    predictions_df = models.stint_length_model(spark, sample)
    holdout = as_pandas(predictions_df)
    assert len(holdout) == stints["held_out"].sum()
    baseline_mse = (
        (holdout["log_hours"] - stints["log_hours"][~stints["held_out"]].mean()) ** 2
    ).mean()
    errors = (holdout["log_hours"] - holdout["predicted_log_hours"]).to_numpy()
    assert (errors**2).mean() < 0.5 * baseline_mse

    delayed_book_out = F.col(c.BOOK_OUT) + F.expr("INTERVAL 9 DAYS")
    should_extend = is_held_out() & F.expr(
        f"{c.BOOK_OUT} > {c.BOOK_IN} + INTERVAL 1 MINUTE"
    )
    raw_df = inputs.raw_stints(spark, sample)
    raw_df = raw_df.withColumn(
        c.BOOK_OUT, F.when(should_extend, delayed_book_out).otherwise(F.col(c.BOOK_OUT))
    )
    rerun_df = prediction.predict_stint_lengths(
        raw_df, inputs.facilities(spark, sample)
    )
    assert_same_rows(rerun_df.drop("log_hours"), predictions_df.drop("log_hours"))


def test_removal_model_meets_auc_and_calibration_thresholds_without_leakage(
    spark, sample
):
    predictions_df = models.missing_outcome_model(spark, sample)
    stays = as_pandas(predictions_df)
    assert stays["removal_probability"].between(0, 1).all()
    holdout = stays.dropna(subset="removed")
    removed = holdout["removed"].astype(bool)
    probability = holdout["removal_probability"]
    roc_auc = (probability.rank()[removed].mean() - (removed.sum() + 1) / 2) / (
        ~removed
    ).sum()
    assert holdout["held_out"].all() and len(holdout) > 500
    assert roc_auc > 0.7
    assert probability.mean() == pytest.approx(removed.mean(), abs=0.04)

    relabelled = F.when(is_held_out(), c.REMOVED).otherwise(F.col(c.STAY_REASON))
    raw_df = inputs.raw_stints(spark, sample).withColumn(c.STAY_REASON, relabelled)
    rerun_df = prediction.predict_removals(raw_df, inputs.facilities(spark, sample))
    assert_same_rows(rerun_df.drop("removed"), predictions_df.drop("removed"))


@pytest.mark.parametrize(
    "model", [models.stint_length_model, models.missing_outcome_model]
)
def test_predictions_are_finite_on_messy_data(spark, messy, model):
    predictions = as_pandas(model(spark, messy)).iloc[:, -1]
    assert len(predictions) and np.isfinite(predictions).all()


def test_models_recover_synthetic_signal_for_held_out_persons(spark):
    scenarios = [("FA", "01-20", "Removed"), ("FB", "01-01 02:00", "Released")]
    rows = [
        stint(
            f"{code}{n}",
            code,
            "01-01",
            end,
            stay_release_reason=reason if n % 9 else None,
        )
        for code, end, reason in scenarios
        for n in range(100)
    ]
    rows += [stint(None, "FB", "01-01", "09-01"), stint("no start", "FA", None, None)]
    raw_df = make_dataframe(spark, rows)
    facilities_df = make_dataframe(spark, FACILITIES, c.FACILITY_TYPES)
    lengths = as_pandas(prediction.predict_stint_lengths(raw_df, facilities_df))
    assert len(lengths) > 20
    np.testing.assert_allclose(
        lengths["predicted_log_hours"], lengths["log_hours"], atol=0.05
    )
    stays = as_pandas(prediction.predict_removals(raw_df, facilities_df))
    assert stays["removed"].isna().sum() == 24
    assert (
        (stays["removal_probability"] > 0.5) == stays[c.PERSON].str.startswith("FA")
    ).all()


def test_clusters_are_compact_with_stable_labels(spark, folder):
    result = (
        as_pandas(models.facility_clusters(spark, folder))
        .set_index(c.FACILITY)
        .sort_index()
    )
    reference_sql = f"""
        SELECT ln(count(*)), avg(log_hours), avg(same_day::INT) FROM ({COMPLETED_STINTS_SQL})
        GROUP BY facility HAVING count(*) >= 5 ORDER BY facility"""
    features = result[list(clusters.FEATURES)]
    labels = result["cluster_id"]
    np.testing.assert_allclose(features, run_sql(folder, reference_sql).to_pandas())
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(labels).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), labels - 1]
    assert list(labels.drop_duplicates()) == [1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= (points**2).to_numpy().sum() / 2


def test_cluster_count_is_capped_at_distinct_feature_vectors(spark):
    end_times = {"FA": "10:00", "FB": "12:00", "FC": "10:00"}
    rows = [
        stint(p, code, "01-01", f"01-01 {end}")
        for code, end in end_times.items()
        for p in "ABCDE"
    ]
    clusters_df = clusters.facility_clusters(make_dataframe(spark, rows))
    assert collect_sorted_tuples(clusters_df, c.FACILITY, "cluster_id") == [
        ("FA", 1),
        ("FB", 2),
        ("FC", 1),
    ]


def test_clustering_logs_low_explained_variance(spark, monkeypatch, caplog):
    """With k=2, no clustering of a cube's vertices explains half the variance."""
    monkeypatch.setattr(clusters, "_MAX_STARTS", 1)
    vertices = [(list(vertex),) for vertex in product([-1.0, 1.0], repeat=3)]
    clusters._assign_clusters(
        spark.createDataFrame(vertices, "point array<double>").coalesce(1), 2
    )
    assert "explained half the variance" in caplog.text


def test_forecast_is_exact_for_constant_weekly_seasonality(spark):
    mondays = [at("01-01") + timedelta(weeks=week) for week in range(12)]
    arrivals = [
        ("A", "FA"),
        ("A", "FA"),
        ("B", "FA"),
        ("C", "FB"),
        (None, "FB"),
        ("D", ""),
    ]
    rows = [
        dict(zip(c.BOOKING_KEY, (*arrival, monday)))
        for monday in mondays
        for arrival in arrivals
    ]
    result = as_pandas(forecast.arrival_forecast(make_dataframe(spark, rows)))
    assert (len(result), result["arrivals"].sum()) == (2 * 28, 4 * 3)
    np.testing.assert_allclose(result["forecast_arrivals"], result["arrivals"])


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    daily_sql = f"""
        SELECT facility, book_in::DATE AS day, count(*) AS n
        FROM ({render_definition("recorded_stints")}) GROUP BY ALL"""
    counts = {
        (r["facility"], r["day"]): r["n"]
        for r in run_sql(sample, daily_sql).to_pylist()
    }
    cutoff = max(day for _, day in counts) - timedelta(days=27)
    predictions_df = models.arrival_forecast(spark, sample)
    rows = collect_sorted_tuples(predictions_df)
    assert len(rows) == 28 * len({code for code, day in counts if day < cutoff})
    model_sse = naive_sse = 0
    for code, day, arrivals, predicted in rows:
        assert arrivals == counts.get((code, day), 0) and predicted >= 0
        baseline_day = cutoff + timedelta(days=(day - cutoff).days % 7 - 7)
        model_sse += (arrivals - predicted) ** 2
        naive_sse += (arrivals - counts.get((code, baseline_day), 0)) ** 2
    assert model_sse < naive_sse
    recent_arrivals = sum(
        n for (_, day), n in counts.items() if 0 < (cutoff - day).days <= 28
    )
    assert sum(row[3] for row in rows) == pytest.approx(recent_arrivals)

    raw_df = inputs.raw_stints(spark, sample)
    extra_df = raw_df.where(f"{c.BOOK_IN} >= '{cutoff}' AND {c.PERSON} <> ''")
    rerun_df = forecast.arrival_forecast(
        raw_df.union(extra_df.withColumn(c.PERSON, F.lit("extra")))
    )
    assert_same_rows(rerun_df.drop("arrivals"), predictions_df.drop("arrivals"))
