"""Job that computes and writes the executive briefing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from offerlens.briefing import comparisons, overview
from offerlens.promotions.classes import BRIEFING_TAXONOMY
from offerlens.promotions.mix import promo_mix
from offerlens.report.publish import build_report_aggregates
from offerlens.sources.stored import save_tables
from offerlens.sources.tables import Tables


def write_briefing(
    observations: DataFrame, config: Tables, output_dir: str
) -> DataFrame:
    """Write the briefing tables to `output_dir` and return the executive summary.

    `config` supplies the market, the addresses and the label tables.
    """
    addresses, platforms, zone_types = config.read(
        "addresses", "platforms", "zone_types"
    )
    market = config.market
    aggregates = build_report_aggregates(observations, market)
    table_builders = {
        "focus_price_distribution": partial(
            overview.focus_price_distribution, observations, platforms, market
        ),
        "promo_mix_short": partial(promo_mix, observations, BRIEFING_TAXONOMY),
        "address_coverage": partial(overview.address_coverage, addresses, zone_types),
        "briefing_findings": partial(comparisons.findings, aggregates, market),
        "briefing_chart_series": partial(
            comparisons.chart_series, aggregates, platforms, market
        ),
        "executive_summary": partial(
            overview.executive_summary, aggregates, platforms, market
        ),
        "platform_summary": partial(overview.platform_summary, aggregates, market),
        "availability_by_city": partial(overview.availability_by_city, aggregates),
        "cost_structure_gap": partial(
            comparisons.cost_structure_gap, aggregates, market
        ),
    }
    return save_tables(config.spark, output_dir, table_builders)["executive_summary"]
