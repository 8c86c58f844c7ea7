"""Entry points that fit each model on a data directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlens.models import (
    conversion_odds,
    delivery_time,
    fee_cuts,
    price_effects,
    segments,
)
from offerlens.session import new_scratch_path
from offerlens.sources.stored import StoredTable
from offerlens.sources.tables import Tables

logger = logging.getLogger(__name__)


def expected_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's price with the expected price for its platform, address and product."""
    return price_effects.estimate_expected_prices(
        Tables(spark, data_dir)["observations"]
    )


def segment_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into four market segments by own and rival fees and delivery times."""
    tables = Tables(spark, data_dir)
    return segments.cluster_addresses(tables["observations"], tables.market)


def conversion_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how a delivery fee premium over rivals affects conversion odds per zone type."""
    tables = Tables(spark, data_dir)
    inputs = tables.read("observations", "funnel_days", "addresses", "zone_types")
    return conversion_odds.estimate_conversion_odds(*inputs, tables.market)


def predict_rival_fee_cuts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    predict_from: date = date(2025, 4, 7),
) -> DataFrame:
    """Save the low-cost rival's next-week fee cut probability per zone, with quality metrics."""
    output = output or new_scratch_path(spark, "fee-cuts")
    tables = Tables(spark, data_dir)
    predictions = fee_cuts.predict_cuts(
        tables["observations"], predict_from, tables.market
    )
    predictions = StoredTable(spark, f"{output}/fee_cut_predictions").replace(
        predictions
    )
    _save_quality_report(
        fee_cuts.evaluate_ranking(predictions), f"{output}/fee_cut_quality"
    )
    return predictions


def predict_delivery_eta(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    predict_from: date = date(2025, 4, 14),
) -> DataFrame:
    """Save predicted ETAs from `predict_from` onward, with errors where actuals are known."""
    output = output or new_scratch_path(spark, "delivery-times")
    tables = Tables(spark, data_dir)
    predictions = delivery_time.predict_etas(
        tables["observations"], predict_from, tables.market
    )
    predictions = StoredTable(spark, f"{output}/eta_predictions").replace(predictions)
    _save_quality_report(
        delivery_time.compute_prediction_errors(predictions), f"{output}/eta_errors"
    )
    return predictions


def _save_quality_report(metrics: DataFrame, path: str) -> None:
    for row in (
        StoredTable(metrics.sparkSession, path).replace(metrics).toLocalIterator()
    ):
        logger.info("Quality on held-out data: %s", row.asDict())
