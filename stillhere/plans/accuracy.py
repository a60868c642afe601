"""Plans that evaluate the goodness of fit and predictive accuracy of the stored parameters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from stillhere.operators import diagnostics, evaluation, forecasts
from stillhere.operators.audience import count_daily_clients
from stillhere.operators.learning import recalibrate
from stillhere.operators.ranges import active_day_prediction_intervals
from stillhere.operators.scoring import HORIZONS
from stillhere.params import DEFAULT_INITIAL_PARAMS
from stillhere.periods import MONTH_DAYS, DayRange, add_days, scoring_window
from stillhere.plans.dataset import SCORE_DATE, WINDOW, Dataset

FORTNIGHT = 14


def holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for expected active days at each published horizon."""
    data = Dataset(spark, data_dir)
    return evaluation.errors_by_horizon(
        data.trial(max(HORIZONS)), data.params(), HORIZONS
    )


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual activity by frequency, recency and opportunities to locate miscalibration."""
    data = Dataset(spark, data_dir)
    return evaluation.calibration(data.trial(FORTNIGHT), data.params(), FORTNIGHT)


def segment_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors by country and OS to show where the global model over- or underpredicts."""
    data = Dataset(spark, data_dir)
    dims = ("country", "os")
    return evaluation.errors_by_segment(
        data.trial(FORTNIGHT, dims), data.params(), dims, FORTNIGHT
    ).drop("rmse")


def active_days_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's 90% prediction interval for active days in the next 28, and flag actuals outside it."""
    data = Dataset(spark, data_dir)
    return active_day_prediction_intervals(data.trial(MONTH_DAYS), data.params())


def mau_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reliability table of predicted 28-day return probabilities against observed returns."""
    data = Dataset(spark, data_dir)
    return evaluation.reliability_table(data.trial(MONTH_DAYS), data.params(), bins=10)


def mau_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from the predicted 28-day return probability to the observed return rate."""
    data = Dataset(spark, data_dir)
    return recalibrate(
        evaluation.reliability_table(data.trial(MONTH_DAYS), data.params(), bins=100)
    )


def score_ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of the scores, frequency and last active day as predictors of a client returning."""
    data = Dataset(spark, data_dir)
    return evaluation.ranking_auc(data.trial(MONTH_DAYS), data.params())


def daily_active_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual daily active counts of existing clients over the next 28 days."""
    data = Dataset(spark, data_dir)
    return forecasts.daily_forecast(data.trial(MONTH_DAYS), data.params())


def weekday_adjusted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the daily forecast for day-of-week seasonality, estimated from the last eight weeks."""
    data = Dataset(spark, data_dir)
    return forecasts.weekday_adjusted_forecast(
        data.history(WINDOW.widened(after=MONTH_DAYS)), WINDOW, data.params()
    )


def total_mau_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total MAU for the next 28 days as expected returning clients plus new clients."""
    data = Dataset(spark, data_dir)
    history = data.history(WINDOW.widened(before=MONTH_DAYS, after=MONTH_DAYS))
    return forecasts.forecast_total_mau(history, WINDOW, data.params())


def return_after_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates by days of inactivity, to help choose a churn threshold."""
    data = Dataset(spark, data_dir)
    return evaluation.returns_by_days_inactive(data.trial(MONTH_DAYS), data.params())


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two-week forecast on six past dates, using the parameters in effect on each date."""
    data = Dataset(spark, data_dir)
    effective_params = data.param_store.in_force_on(
        add_days(date(2024, 5, 5), FORTNIGHT * step) for step in range(6)
    )
    history = data.history(
        DayRange.covering(map(scoring_window, effective_params)).widened(
            after=FORTNIGHT
        )
    )
    errors_df = evaluation.backtest(
        history, {day: row.params for day, row in effective_params.items()}, FORTNIGHT
    )
    params_dates = map_from_arrays(
        lit(list(effective_params)),
        lit([row.valid_from for row in effective_params.values()]),
    )
    return errors_df.select(
        "run_date",
        params_dates[col("run_date")].alias("params_date"),
        *errors_df.columns[1:],
    )


def window_length_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare errors for 30-, 60-, 90- and 120-day scoring windows on clients active in the last 30 days."""
    data = Dataset(spark, data_dir)
    windows = [scoring_window(SCORE_DATE, length) for length in (30, 60, 90, 120)]
    return evaluation.errors_by_window_length(
        data.history(WINDOW.widened(after=FORTNIGHT)), data.params(), windows
    )


def frequency_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed frequency distribution with the one the model predicts."""
    data = Dataset(spark, data_dir)
    return diagnostics.frequency_fit(data.summary(), data.params(), len(WINDOW))


def params_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the latest refit changed scores on the same activity. Empty if there are fewer than two fits."""
    data = Dataset(spark, data_dir)
    latest_params = [row.params for row in data.param_store.newest(SCORE_DATE, 2)]
    if len(latest_params) < 2:
        return diagnostics.change_impact(
            data.summary().limit(0), DEFAULT_INITIAL_PARAMS, DEFAULT_INITIAL_PARAMS
        )
    return diagnostics.change_impact(
        data.summary(),
        old=latest_params[1],
        new=latest_params[0],
        window_days=len(WINDOW),
    )


def params_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective scoring parameters and their age for each day with activity."""
    data = Dataset(spark, data_dir)
    return diagnostics.with_effective_params(
        count_daily_clients(data.activity(None)), data.param_store.read()
    )
