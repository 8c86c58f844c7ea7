"""Predict the zones where the cheap rival will cut its delivery fee next week."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.calendar import week_start_of
from offerlens.functions.money import mean_amount, mean_is_at_most, ratio
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available, deduplicate_records
from offerlens.session import checkpoint_reliably

MIN_CUT_PCT = 20
REGULARISATION = 0.01


def predict_cuts(
    observations: DataFrame, predict_from: date, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Predict the probability of a fee cut for each zone and week on or after `predict_from`.

    A logistic regression is trained on the earlier weeks. `was_cut` is the observed outcome,
    or null if the following week has no fee data.
    """
    zone_weeks = checkpoint_reliably(_build_zone_week_features(observations, market))
    in_scoring_period = F.col("week_start") >= F.lit(predict_from)
    training_df = zone_weeks.where(~in_scoring_period & F.isnotnull("was_cut"))
    n_examples, n_cuts = training_df.agg(F.count("*"), F.count_if("was_cut")).first()

    scoring_df = zone_weeks.where(in_scoring_period)
    if 0 < n_cuts < n_examples:
        labelled_df = training_df.withColumn("label", F.col("was_cut").cast("double"))
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARISATION, tol=1e-3
        )
        scoring_df = estimator.fit(labelled_df).transform(scoring_df)
        probability = F.col("prediction")
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((n_cuts + 1) / (n_examples + 2))
    return scoring_df.select(
        "city",
        "zone",
        "week_start",
        "avg_fee",
        "was_cut",
        probability.alias("cut_probability"),
    )


def evaluate_ranking(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled zone-weeks, the number of cuts and the ROC AUC.

    The AUC is null unless both classes are present.
    """
    labelled_df = predictions.dropna(subset="was_cut").withColumn(
        "label", F.col("was_cut").cast("int")
    )
    n_weeks, n_cuts = labelled_df.agg(F.count("*"), F.count_if("was_cut")).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="cut_probability", numBins=0
    )
    auc = evaluator.evaluate(labelled_df) if 0 < n_cuts < n_weeks else None
    return predictions.sparkSession.range(1, numPartitions=1).select(
        F.lit(n_weeks).cast("long").alias("n_weeks"),
        F.lit(n_cuts).cast("long").alias("n_cuts"),
        F.lit(auc).cast("double").alias("roc_area"),
    )


def _build_zone_week_features(observations: DataFrame, market: Market) -> DataFrame:
    """Compute the rival's mean positive fee, the label and the features per zone and week."""
    fee = F.col("delivery_fee")
    is_rival = F.col("platform") == market.cheap_rival
    paid_delivery_df = (
        filter_available(observations).where(fee > 0).dropna(subset=["city", "zone"])
    )
    zone_window = Window.partitionBy("city", "zone").orderBy("week_start")
    this_week = F.col("fee_sum"), F.col("n_fees")
    next_week = (F.lead(column).over(zone_window) for column in this_week)
    was_cut = F.when(
        F.datediff(F.lead("week_start").over(zone_window), "week_start") == 7,
        mean_is_at_most(100 - MIN_CUT_PCT, *next_week, *this_week),
    )

    # A cut is more likely when the fee is high relative to its history or to other platforms;
    # zone type and past cuts also matter. Labels for prior weeks are known by the end of the
    # current week, so the features have no look-ahead bias.
    cumulative_window = zone_window.rowsBetween(Window.unboundedPreceding, 0)
    prior_window = zone_window.rowsBetween(Window.unboundedPreceding, -1)

    def log_ratio_to(baseline: Column) -> Column:
        return F.coalesce(F.log(F.col("avg_fee") / baseline), F.lit(0.0))

    features = F.array(
        F.log("avg_fee"),
        log_ratio_to(F.col("others_fee")),
        log_ratio_to(F.avg("others_fee").over(cumulative_window)),
        log_ratio_to(F.avg("avg_fee").over(cumulative_window)),
        log_ratio_to(F.min("avg_fee").over(cumulative_window)),
        (F.count_if("was_cut").over(prior_window) + 0.5)
        / (F.count("was_cut").over(prior_window) + 2),
        F.coalesce(F.lag("was_cut").over(zone_window).cast("double"), F.lit(0.0)),
    )
    zone_type_shares = [
        F.avg(F.col("zone_type").eqNullSafe(zone_type).cast("int"))
        for zone_type in market.urban_zone_types
    ]
    week_start = week_start_of("observed_at").alias("week_start")
    return (
        deduplicate_records(
            paid_delivery_df, "city", "zone", "zone_type", week_start, fee
        )
        .groupBy("city", "zone", "week_start")
        .agg(
            F.sum(F.when(is_rival, fee)).alias("fee_sum"),
            F.count_if(is_rival).alias("n_fees"),
            mean_amount(F.when(~is_rival, fee)).alias("others_fee"),
            F.array(*zone_type_shares).alias("zone_type_shares"),
        )
        .where(F.col("n_fees") > 0)
        .withColumns({"avg_fee": ratio(*this_week), "was_cut": was_cut})
        .withColumn("features", array_to_vector(F.concat(features, "zone_type_shares")))
    )
