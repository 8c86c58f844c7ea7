"""Predict the delivery time that a platform would quote.

The prediction is the global mean plus one correction per level in `LEVELS`, from coarse to fine.
Each correction is the mean residual after the previous levels, shrunk towards zero for small
groups. The model is therefore a set of tables that scale with the address panel, and an unseen
address falls back to its zone's corrections.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.calendar import start_of_day
from offerlens.functions.measures import ETA
from offerlens.functions.money import ratio
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import RECORD_KEY, filter_available, deduplicate_records
from offerlens.operators.skew import skew_aware_join
from offerlens.session import checkpoint_reliably

LEVELS = {
    "market_level": ("platform", "zone_type", "daypart"),
    "zone_level": ("city", "zone"),
    "store_level": ("address_id", "restaurant"),
}
# Group size at which a correction is shrunk by half.
SHRINKAGE_RECORDS = 20
DEFAULT_ETA_MINUTES = 30.0


def predict_etas(
    observations: DataFrame, predict_from: date, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Predict an ETA for each record on or after `predict_from`, training only on earlier ones."""
    # Hash each level's columns into a compact, null-safe join key.
    join_keys = {
        level: F.xxhash64(*columns, *map(F.isnull, columns))
        for level, columns in LEVELS.items()
    }
    records = (
        filter_available(observations)
        .where(F.col("scrape_status") != "error")
        .withColumns(
            {"daypart": market.daypart("observed_at"), "eta_mid": ETA.of_record()}
        )
        .withColumns(join_keys)
    )
    in_scoring_period = F.col("observed_at") >= start_of_day(predict_from)
    training_stats = checkpoint_reliably(
        deduplicate_records(
            records.where(~in_scoring_period).dropna(subset="eta_mid"),
            *LEVELS,
            "eta_mid",
        )
        .groupBy(*LEVELS)
        .agg(F.sum("eta_mid").alias("minutes"), F.count("*").alias("n_records"))
    )
    global_mean = training_stats.agg(
        ratio(F.sum("minutes"), F.sum("n_records"))
    ).first()[0]
    baseline = F.lit(DEFAULT_ETA_MINUTES if global_mean is None else global_mean).alias(
        "predicted_eta"
    )

    scoring_df = records.where(in_scoring_period)
    fitted = training_stats.select("*", baseline)
    predictions = deduplicate_records(scoring_df, *LEVELS, "eta_mid", baseline)
    residual_sum = F.sum(F.col("minutes") - F.col("predicted_eta") * F.col("n_records"))
    correction = (residual_sum / (F.sum("n_records") + SHRINKAGE_RECORDS)).alias(
        "correction"
    )
    for level in LEVELS:
        corrections = checkpoint_reliably(fitted.groupBy(level).agg(correction))
        fitted = _apply_correction(
            skew_aware_join(
                fitted, corrections, [level], "left", sized_by=training_stats
            )
        )
        predictions = _apply_correction(
            skew_aware_join(
                predictions, corrections, [level], "left", sized_by=scoring_df
            )
        )
    return predictions.select(*RECORD_KEY, "eta_mid", "predicted_eta")


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return the count of known ETAs, mean absolute error and mean signed error per platform."""
    error = F.col("predicted_eta") - F.col("eta_mid")
    return predictions.groupBy("platform").agg(
        F.count(error).alias("n_known"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("bias"),
    )


def _apply_correction(df: DataFrame) -> DataFrame:
    corrected = F.col("predicted_eta") + F.coalesce("correction", F.lit(0.0))
    return df.withColumn("predicted_eta", corrected).drop("correction")
