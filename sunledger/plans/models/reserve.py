"""Predict at dusk the probability that a site's state of charge (SOC) drops to the red threshold before dawn."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import local_day, local_hour
from sunledger.functions.grading import DAWN_HOUR, DUSK_HOUR, RED_SOC_THRESHOLD
from sunledger.functions.rounding import coalesce_zero
from sunledger.operators.periods import ReportTime
from sunledger.session import checkpoint_to_shared_folder

_EVENING_HOUR = 16
_PRIOR_RISK = 0.5

# A site's earlier nights are bucketed by evening SOC and weighted by a Gaussian kernel. The bucket size and the
# kernel bandwidth are in percentage points. Each outcome starts with a pseudocount of `_PRIOR_NIGHTS`.
_SOC_STEP = 5
_SOC_BANDWIDTH = 8
_PRIOR_NIGHTS = 0.25

_REGULARISATION = 0.01
_COEFFICIENT_PLACES = 5


def build_night_samples(readings: DataFrame, zone: str) -> DataFrame:
    """Compute the mean SOC in the two hours before dusk and the minimum SOC until dawn, per site and `night_of`."""
    hour, soc = local_hour(zone), F.col("battery_soc")
    is_night = (hour >= DUSK_HOUR) | (hour < DAWN_HOUR)
    evening_soc = F.when(~is_night, soc)
    return (
        readings.filter(soc.isNotNull() & (is_night | (hour >= _EVENING_HOUR)))
        .groupBy(
            "site_name",
            F.date_sub(local_day(zone), (hour < DAWN_HOUR).cast("int")).alias(
                "night_of"
            ),
        )
        .agg(
            F.try_divide(F.sum(evening_soc).cast("double"), F.count(evening_soc)).alias(
                "evening_soc"
            ),
            F.min(F.when(is_night, soc)).cast("double").alias("lowest_soc"),
        )
        .dropna()
        .withColumn("ran_low", F.col("lowest_soc") <= RED_SOC_THRESHOLD)
    )


def overnight_reserve_risk(
    readings: DataFrame, report_time: ReportTime, nights: int = 4
) -> DataFrame:
    """Backtest the `risk` for each of the last `nights`, using a logistic regression trained on earlier nights."""
    is_training = F.col("night_of") < report_time.today - timedelta(days=nights)
    samples = build_night_samples(readings, report_time.zone).filter(
        F.col("night_of") < report_time.today
    )
    samples = checkpoint_to_shared_folder(_with_features(samples, is_training))
    risk = _fit_risk_model(samples.filter(is_training))
    return samples.filter(~is_training).select(
        "site_name", "night_of", "evening_soc", "ran_low", risk.alias("risk")
    )


def _with_features(samples: DataFrame, is_training: Column) -> DataFrame:
    """Add a `features` array built from the evening SOC and statistics of the site's earlier training nights."""
    history_window = (
        Window.partitionBy("site_name")
        .orderBy("night_of")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    evening_soc = F.col("evening_soc")
    soc_bucket = F.round(
        F.least(F.greatest(evening_soc, F.lit(0)), F.lit(100)) / _SOC_STEP
    )

    def running_counts(outcome: Column) -> Column:
        buckets = range(100 // _SOC_STEP + 1)
        return F.array(
            *(
                F.count_if(is_training & outcome & (soc_bucket == bucket)).over(
                    history_window
                )
                for bucket in buckets
            )
        )

    with_history = samples.withColumns(
        {
            "low_nights": running_counts(F.col("ran_low")),
            "safe_nights": running_counts(~F.col("ran_low")),
            "usual_evening": F.avg(F.when(is_training, evening_soc)).over(
                history_window
            ),
            "usual_lowest": F.avg(F.when(is_training, F.col("lowest_soc"))).over(
                history_window
            ),
        }
    )
    margins = (
        evening_soc,
        evening_soc - F.col("usual_evening"),
        F.col("usual_lowest") - RED_SOC_THRESHOLD,
    )
    # Clip the margins so that a spike in the recorded SOC cannot produce a physically impossible value.
    clipped_margins = [
        F.greatest(F.least(coalesce_zero(margin), F.lit(100)), F.lit(-100))
        for margin in margins
    ]
    features = F.array(
        _log_odds(float("inf")), _log_odds(_SOC_BANDWIDTH), *clipped_margins
    )
    return with_history.select(*samples.columns, features.alias("features"))


def _log_odds(width: float) -> Column:
    """Return the log-odds of a low battery on the site's earlier nights, kernel-weighted by evening SOC similarity."""

    def apply_kernel(night_count: Column, bucket: Column) -> Column:
        return night_count * F.exp(
            -F.pow((bucket * _SOC_STEP - F.col("evening_soc")) / width, 2)
        )

    def weighted_count(counts_col: str) -> Column:
        return F.aggregate(
            F.transform(counts_col, apply_kernel),
            F.lit(_PRIOR_NIGHTS),
            lambda acc, x: acc + x,
        )

    return F.log(weighted_count("low_nights") / weighted_count("safe_nights"))


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over `features`."""
    sample_count, positive_count = training.select(
        F.count("*"), F.count_if("ran_low")
    ).first()
    if positive_count in (0, sample_count):
        return F.lit((positive_count + _PRIOR_RISK) / (sample_count + 1))
    labelled = training.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("ran_low").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(labelled)
    # Round away floating-point differences caused by partition summation order, so that reruns are deterministic.
    intercept, *slopes = (
        round(float(value), _COEFFICIENT_PLACES)
        for value in (model.intercept, *model.coefficients)
    )
    logit = sum(
        (F.col("features")[index] * slope for index, slope in enumerate(slopes)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-logit))
