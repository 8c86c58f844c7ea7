"""Price and fee trends by week, by time of day and against a rolling baseline.

All window functions run on data already aggregated to daily or coarser grain, so window
partitions grow only with the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.calendar import day_of, week_start_of
from offerlens.functions.measures import ETA
from offerlens.functions.money import mean_amount, mean_is_at_most, ratio
from offerlens.market import DEFAULT_MARKET, Market
from offerlens.observations import filter_available, deduplicate_records


def weekly_trends(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return weekly mean focus price and fee per platform and city, with week-over-week change."""
    week_window = Window.partitionBy("platform", "city").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )

    def compute_change_pct(metric: str) -> Column:
        previous_value = F.when(is_consecutive_week, F.lag(metric).over(week_window))
        return ratio(F.col(metric) - previous_value, previous_value) * 100

    records = deduplicate_records(
        filter_available(observations).dropna(subset="city"),
        "city",
        week_start_of("observed_at").alias("week_start"),
        F.when(market.is_focus(), F.col("price_product")).alias("focus_price"),
        "delivery_fee",
    )
    return (
        records.groupBy("platform", "city", "week_start")
        .agg(
            F.count("*").alias("n_records"),
            mean_amount("focus_price").alias("focus_price"),
            mean_amount("delivery_fee").alias("avg_fee"),
        )
        .withColumns(
            {
                "price_change_pct": compute_change_pct("focus_price"),
                "fee_change_pct": compute_change_pct("avg_fee"),
            }
        )
    )


def peak_hour_surge(
    observations: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compare lunch and dinner fees and ETAs with off-peak hours, per platform and zone type."""
    zone_type_window = Window.partitionBy("platform", "zone_type")

    def get_off_peak_value(metric: str) -> Column:
        return F.max(F.when(F.col("daypart") == "off_peak", F.col(metric))).over(
            zone_type_window
        )

    records = deduplicate_records(
        filter_available(observations).dropna(subset="zone_type"),
        "zone_type",
        market.daypart("observed_at").alias("daypart"),
        "delivery_fee",
        ETA.of_record().alias("eta_mid"),
    )
    surge_cols = {
        "fee_surge": ratio(F.col("avg_fee"), get_off_peak_value("avg_fee")),
        "eta_delay": F.col("avg_eta") - get_off_peak_value("avg_eta"),
    }
    return (
        records.groupBy("platform", "zone_type", "daypart")
        .agg(
            F.count("*").alias("n_records"),
            mean_amount("delivery_fee").alias("avg_fee"),
            F.avg("eta_mid").alias("avg_eta"),
        )
        .withColumns(surge_cols)
    )


def detect_zone_fee_drops(
    observations: DataFrame,
    market: Market = DEFAULT_MARKET,
    baseline_days: int = 14,
    min_drop_pct: int = 20,
) -> DataFrame:
    """Find days when a rival's mean fee in a zone was at least `min_drop_pct`% below baseline.

    The baseline is the mean fee over the preceding `baseline_days` days.
    """
    zone_key = ["platform", "city", "zone"]
    required_cols = ["city", "zone", "delivery_fee"]
    rival_fees = (
        filter_available(observations)
        .where(~market.is_own())
        .dropna(subset=required_cols)
    )
    baseline_window = (
        Window.partitionBy(*zone_key)
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_totals = F.col("fee_sum"), F.col("n_fees")
    baseline_totals = F.col("baseline_sum"), F.col("baseline_count")
    return (
        deduplicate_records(
            rival_fees, *required_cols, day_of("observed_at").alias("obs_date")
        )
        .groupBy(*zone_key, "obs_date")
        .agg(F.sum("delivery_fee").alias("fee_sum"), F.count("*").alias("n_fees"))
        .withColumn("baseline_sum", F.sum("fee_sum").over(baseline_window))
        .withColumn("baseline_count", F.sum("n_fees").over(baseline_window))
        .where(
            (F.col("baseline_sum") > 0)
            & mean_is_at_most(100 - min_drop_pct, *daily_totals, *baseline_totals)
        )
        .select(
            *zone_key,
            "obs_date",
            "n_fees",
            ratio(*daily_totals).alias("avg_fee"),
            ratio(*baseline_totals).alias("baseline_fee"),
        )
        .withColumn(
            "drop_pct", (1 - ratio(F.col("avg_fee"), F.col("baseline_fee"))) * 100
        )
    )
