"""Validate sketch-based estimates against exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlens import Tables
from offerlens.definitions import load_sql_definitions
from offerlens.estimates import queries
from offerlens.estimates.sketches import (
    QUANTILES,
    estimate_coverage_counts,
    find_frequent_promos,
)
from tests.support import run_sql, values


@pytest.fixture(params=["collected", "awkward"])
def folder(request, data_root, awkward_folder):
    return awkward_folder if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = run_sql(
        folder,
        """SELECT platform, date_trunc('week', observed_at)::DATE AS week_start,
                  count(*) AS n_records, count(DISTINCT address_id) AS n_addresses,
                  count(DISTINCT (address_id, product_id)) AS n_offers,
                  list_unique(flatten(list(discounts_active))) AS n_promo_texts
           FROM observations GROUP BY platform, ROLLUP (week_start)""",
    ).to_pylist()
    estimates = {
        row[:2]: row for row in queries.approx_coverage_counts(spark, folder).collect()
    }
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        row = estimates[expected["platform"], expected["week_start"]]
        assert row.n_records == expected["n_records"]
        for name in ("n_addresses", "n_offers", "n_promo_texts"):
            assert row[name] == pytest.approx(expected[name], rel=0.05)


@pytest.mark.parametrize("n_partitions", [1, 5, 60])
def test_distinct_counts_ignore_duplicates_and_row_order(spark, folder, n_partitions):
    observations = Tables(spark, folder)["observations"]
    duplicated_df = observations.union(observations).repartition(n_partitions)
    expected, actual = (
        estimate_coverage_counts(df).drop("n_records")
        for df in (observations, duplicated_df)
    )
    assert values(expected) == values(actual)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact_rows = run_sql(
        folder,
        """SELECT platform, product_id, list(final_price_total::DOUBLE) AS totals FROM observations
           WHERE restaurant_available AND final_price_total IS NOT NULL GROUP BY ALL""",
    ).to_pylist()
    estimates = {
        row[:2]: row for row in queries.approx_cost_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        row, totals = (
            estimates[expected["platform"], expected["product_id"]],
            expected["totals"],
        )
        quantiles = [
            float(row.min_total),
            *(row[name] for name in QUANTILES),
            float(row.max_total),
        ]
        assert quantiles == sorted(quantiles)
        assert (row.n_totals, quantiles[0], quantiles[-1]) == (
            len(totals),
            min(totals),
            max(totals),
        )
        for name, p in QUANTILES.items():
            assert (
                sum(total < row[name] for total in totals)
                <= (p + 0.01) * len(totals) + 1
            )
            assert (
                sum(total <= row[name] for total in totals)
                >= (p - 0.01) * len(totals) - 1
            )


def test_returns_all_frequent_promos_and_excludes_rare_ones(spark, folder):
    exact_rows = run_sql(folder, load_sql_definitions()["classify_promos"]).to_pylist()
    entry_counts = Counter()
    for expected in exact_rows:
        entry_counts[expected["platform"]] += expected["n_promos"]
    estimates = {
        row[:2]: row for row in queries.approx_frequent_promos(spark, folder).collect()
    }
    for expected in exact_rows:
        row = estimates.pop((expected["platform"], expected["promo_text"]), None)
        total = entry_counts[expected["platform"]]
        if row is None:
            assert expected["n_promos"] < 0.01 * total
        else:
            assert expected["n_promos"] >= 0.005 * total and row.n_entries == total
            assert abs(row.n_estimate - expected["n_promos"]) <= 0.005 * total
    assert not estimates


def test_finds_frequent_promo_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    promo_text = (
        F.when(row_id % 100 == 0, "one percent")
        .when(row_id % 250 == 1, "rarer")
        .otherwise(row_id.cast("string"))
    )
    columns = {
        "platform": F.lit("own"),
        "restaurant_available": F.lit(True),
        "discounts_active": F.array(promo_text),
    }
    (row,) = find_frequent_promos(spark.range(500_000).withColumns(columns)).collect()
    assert (row.promo_text, row.n_estimate) == (
        "one percent",
        pytest.approx(5000, abs=500),
    )
