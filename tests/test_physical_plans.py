"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from offerlens import Tables
from offerlens.catalog import get_query_registry
from offerlens.competition.head_to_head import cheapest_platform_share
from offerlens.history.trends import weekly_trends
from offerlens.sources import snapshots
from tests.support import get_physical_plan

QUERIES = get_query_registry()


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.01"))
    )


def count_nodes(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("parse_eta_range", 0),
        ("clean_promo_tags", 0),
        ("match_store_card", 0),
        ("kpi_by_platform", 1),
        ("competitor_findings", 1),
        ("market_expectation_check", 1),
        ("approx_frequent_promos", 1),
        ("cheapest_platform_share", 2),
        ("matched_price_index", 2),
        ("market_gap_scan", 2),
        ("rival_offer_as_of", 1),
        ("unavailability_spells", 2),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(plan, name, n_shuffles):
    plan_text = plan(name)
    assert (count_nodes(plan_text, "Scan"), count_nodes(plan_text, "Exchange")) == (
        1,
        n_shuffles,
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("cost_structure_gap")
    assert (
        "EqualTo(restaurant_available,true), EqualTo(product_id,torre_doble)"
        in plan_text
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_text)
    assert read_schema.count(":") == 7


def test_label_enrichment_does_not_shuffle_observations(plan):
    assert count_nodes(plan("enrich_valid_observations"), "Exchange") == 0


def test_basket_costs_use_single_shuffle(plan):
    assert count_nodes(plan("basket_costs"), "Exchange") == 1


@pytest.mark.parametrize("analysis", [weekly_trends, cheapest_platform_share])
def test_bucketing_avoids_shuffling_observations(spark, data_root, tmp_path, analysis):
    source_df = Tables(spark, str(data_root / "sf0.001"))["observations"]
    name = analysis.__name__
    source_df.write.bucketBy(4, "run_id", "address_id").saveAsTable(
        name, path=f"{tmp_path}/table"
    )
    before, after = (
        get_physical_plan(analysis(df)) for df in (source_df, spark.table(name))
    )
    assert count_nodes(after, "Exchange") == count_nodes(before, "Exchange") - 1
    assert not re.search(r"hashpartitioning\(.*run_id", after)


def test_per_city_limit_is_applied_before_shuffle(plan):
    assert "row_number(), 3, Partial" in plan("worst_zones_by_city")


def test_snapshot_body_is_parsed_once(plan):
    assert plan("snapshot_load_audit").count("from_json(") == 1


def test_parseable_body_is_dropped_before_explode(spark, data_root):
    files = Tables(spark, str(data_root / "sf0.001"))["snapshot_files"]
    plan_text = get_physical_plan(snapshots.parse_snapshot_files(files, "body"))
    assert plan_text.count("from_json(StructField") == 1
    assert plan_text.index("THEN body") < plan_text.index(") Generate")
