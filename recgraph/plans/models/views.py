"""Regression and forecasting models for channels' daily view gains."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.config import STUDY, Period, Study
from recgraph.functions.dates import days_between
from recgraph.operators.shaping import literal_table
from recgraph.plans.export.audiences import (
    shift_to_report_dates,
    compute_audience_sizes,
    build_audiences,
)
from recgraph.plans.export.edges import build_edges, compute_daily_exposure
from recgraph.plans.export.stats import STATS_KEY, compute_daily_stats
from recgraph.plans.models.evaluation import score, get_score_table
from recgraph.scratch import materialize, resolve_output_folder
from recgraph.sources.readers import Sources
from recgraph.sources.tables import store

PREDICTORS = ("recommendations", "audience", "subscribers")
FIT_SCHEMA = "term string, coefficient double, observations bigint, r_squared double"

# Predictors count as collinear when their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-10

# Half-life of the exponential decay that weights forecast input rows by age.
HALF_LIFE_DAYS = 10.0


def build_growth_observations(
    stats: DataFrame, exposure: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Build the log-transformed predictors and next-day view gain for each channel and day."""
    date_window = Window.partitionBy("channel_id").orderBy("creation_date")
    has_next_day = (
        days_between("creation_date", F.lead("creation_date").over(date_window)) == 1
    )
    return (
        stats.withColumn(
            "next_gain", F.when(has_next_day, F.lead("view_count").over(date_window))
        )
        .filter(
            F.col("next_gain").isNotNull() & (F.col("cumulative_subscriber_count") >= 0)
        )
        .join(exposure, STATS_KEY, "left")
        .join(audiences, STATS_KEY, "left")
        .select(
            F.log1p("next_gain").alias("outcome"),
            F.log1p(F.zeroifnull("recommendations")).alias("recommendations"),
            F.log1p(F.zeroifnull("user_count")).alias("audience"),
            F.log1p("cumulative_subscriber_count").alias("subscribers"),
        )
    )


def fit_least_squares(
    df: DataFrame, outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept; coefficients are null if the fit isn't unique.

    Means and covariances are aggregated in one pass, leaving just one equation per predictor.
    """
    columns = [*predictors, outcome]
    row_count, means, has_variance, covariances = df.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in columns)),
        F.array(*(F.min(name) < F.max(name) for name in columns)),
        F.array(*(F.array(*(F.covar_pop(x, y) for y in columns)) for x in columns)),
    ).first()

    coefficients, r_squared = [None] * len(columns), None
    if all(has_variance[:-1]):
        covariances = np.array(covariances)
        cov_xx = covariances[:-1, :-1]
        cov_xy = covariances[:-1, -1]
        stddevs = np.sqrt(np.diag(cov_xx))
        if (
            np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs)).min()
            > COLLINEARITY_TOLERANCE
        ):
            slopes = np.linalg.solve(cov_xx, cov_xy)
            coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
            r_squared = (
                float(slopes @ cov_xy / covariances[-1, -1])
                if has_variance[-1]
                else None
            )
    terms = zip(["intercept", *predictors], coefficients)
    fit_rows = [(*term, row_count, r_squared) for term in terms]
    return literal_table(df.sparkSession, fit_rows, FIT_SCHEMA)


def forecast_gains(
    history: DataFrame,
    horizon: Period,
    min_rows: int,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return each channel's predicted and latest view gain for every ``day`` of ``horizon``.

    On a log scale, the forecast is the channel's median, which is robust to spikes and resets, plus
    a weekday effect pooled over all channels. Both use every row, weighted by its age.
    """
    date_window = Window.partitionBy("channel_id").orderBy("creation_date")
    previous_date = F.lag("creation_date").over(date_window)
    elapsed_days = F.coalesce(days_between(previous_date, "creation_date"), F.lit(1))
    channel_window = Window.partitionBy("channel_id")
    age_days = days_between(
        "creation_date", F.max("creation_date").over(channel_window)
    )

    def with_weighted_median(
        df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        cumulative_weight = F.sum("weight").over(
            channel_window.orderBy(value_col, "creation_date")
        )
        is_upper_half = 2 * F.col("reached") >= F.max("reached").over(channel_window)
        flagged = df.withColumn("reached", cumulative_weight).withColumn(
            "upper", is_upper_half
        )
        return flagged.withColumn(
            output_col,
            F.min(F.when(F.col("upper"), F.col(value_col))).over(channel_window),
        )

    weighted = history.withColumns(
        {
            "log_gain": F.log1p(F.col("view_count") / elapsed_days),
            "weekday": F.dayofweek("creation_date"),
            "rows": F.count("*").over(channel_window),
            "weight": F.pow(0.5, age_days / half_life_days),
        }
    ).filter(F.col("rows") >= min_rows)
    weighted = materialize(with_weighted_median(weighted, "log_gain", "usual"))
    # Broadcast the seven weekday effects. Clipping limits the influence of outliers, and rounding
    # removes differences caused by floating-point summation order.
    clipped_residual = F.greatest(
        F.least(F.col("log_gain") - F.col("usual"), F.lit(1.0)), F.lit(-1.0)
    )
    effect = F.round(
        F.sum(clipped_residual * F.col("weight")) / F.sum("weight"), 6
    ).alias("effect")
    weekday_effects = F.broadcast(
        weighted.filter("weight > 0").groupBy("weekday").agg(effect)
    )

    adjusted = weighted.join(weekday_effects, "weekday").withColumn(
        "adjusted", F.expr("log_gain - effect")
    )
    levels = (
        with_weighted_median(adjusted, "adjusted", "level")
        .groupBy("channel_id", "level")
        .agg(F.max_by("view_count", "creation_date").alias("naive_view_count"))
    )
    predicted_gain = F.greatest(
        F.expm1(F.col("level") + F.zeroifnull("effect")), F.lit(0.0)
    )
    return (
        levels.withColumn(
            "day", F.explode(F.sequence(F.lit(horizon.first), F.lit(horizon.last)))
        )
        .withColumn("weekday", F.dayofweek("day"))
        .join(weekday_effects, "weekday", "left")
        .select(
            "channel_id",
            "day",
            predicted_gain.alias("predicted_view_count"),
            "naive_view_count",
        )
    )


def exposure_regression(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Regress next-day views on a channel's recommendations, audience and subscribers.

    Uses ordinary least squares over all channel-days, with every variable transformed to ln(1 + x)
    so that the coefficients approximate elasticities. Returns one row per term, with null
    coefficients if the fit is not unique.
    """
    sources = Sources(spark, data_dir)
    observations = build_growth_observations(
        compute_daily_stats(sources.snapshots, study.period),
        compute_daily_exposure(build_edges(sources, study)),
        compute_audience_sizes(
            shift_to_report_dates(build_audiences(sources, study), study)
        ),
    )
    return fit_least_squares(observations, "outcome", PREDICTORS)


def forecast_channel_views(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    output: str | None = None,
    horizon_days: int = 7,
    min_rows: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each channel's view gains for the study's last days, as a benchmark for growth.

    Returns one row per horizon day and channel with at least ``min_rows`` earlier rows, including
    the actual gain and a naive last-value forecast. The errors of both forecasts are stored.
    """
    horizon = Period(study.end - timedelta(days=horizon_days - 1), study.end)
    stats = compute_daily_stats(Sources(spark, data_dir).snapshots, study.period)
    gains = materialize(stats.select(*STATS_KEY, "view_count"))
    history = gains.filter(F.col("creation_date") < horizon.first)
    forecast = forecast_gains(history, horizon, min_rows, half_life_days)
    actuals = gains.toDF("day", "channel_id", "actual_view_count")
    forecast_with_actuals = forecast.join(
        actuals, ["channel_id", "day"], "left"
    ).select(
        "channel_id",
        "day",
        "predicted_view_count",
        "actual_view_count",
        "naive_view_count",
    )
    folder = resolve_output_folder(spark, output)
    stored_forecast = store(forecast_with_actuals, folder / "view_forecast")
    errors = (
        F.avg(F.abs(F.log1p(forecast_col) - F.log1p("actual_view_count")))
        for forecast_col in ("predicted_view_count", "naive_view_count")
    )
    get_score_table(folder, "view_forecast").replace(
        score(
            stored_forecast,
            "mean_absolute_log_error",
            *errors,
            F.count("actual_view_count"),
        )
    )
    return stored_forecast
