"""Tests for address sampling and clustering."""

from collections import Counter

import pytest

from offerlens.panel import clusters, queries, sampling
from offerlens.sources.config_files import read_address_lists
from offerlens.sources.stored import VersionedDirectory
from tests.support import table, values, write_folder

SIZES = {"A": 1, "a": 10, "": 11, "B": 30, "Big": 700, None: 5}
ADDRESSES = [
    {"address_id": f"{city}-{i}", "city": city, "zone_type": "mid"}
    for city, size in SIZES.items()
    for i in range(size)
]


def test_samples_ten_percent_per_stratum_and_saves_address_list(spark, tmp_path):
    folder = write_folder(tmp_path / "data", addresses=ADDRESSES)
    sample = queries.stratified_address_sample(spark, folder, str(tmp_path))
    sample_sizes = Counter(row.city for row in sample.collect())
    assert sample_sizes == {"A": 1, "a": 1, "": 2, "B": 3, "Big": 70}
    for row in sample.collect():
        assert row.weight * sample_sizes[row.city] == row.n_stratum == SIZES[row.city]
    saved = read_address_lists(
        spark, VersionedDirectory(spark, f"{tmp_path}/address_list").newest()
    )
    assert values(saved, "address_id", "city") == values(sample, "address_id", "city")


@pytest.mark.parametrize("options, n_lists", [({}, 1), ({"n_lists": 3}, 3)])
def test_sample_list_count_is_configurable_and_defaults_to_one(
    spark, tmp_path, options, n_lists
):
    folder = write_folder(tmp_path / "data", addresses=ADDRESSES)
    queries.stratified_address_sample(spark, folder, str(tmp_path), **options)
    assert len(list(tmp_path.glob("address_list/*/list_id=*/part-*"))) == n_lists


def test_sample_is_deterministic_for_given_seed(spark, request):
    sample = values(
        sampling.stratified_sample(table(spark, "addresses", *ADDRESSES), seed=1)
    )
    request.getfixturevalue("as_if_huge")
    shuffled_df = table(spark, "addresses", *reversed(ADDRESSES)).repartition(5)
    assert values(sampling.stratified_sample(shuffled_df, seed=1)) == sample
    assert values(sampling.stratified_sample(shuffled_df, seed=2)) != sample


def test_sampling_is_uniform_within_stratum(spark):
    rows = [
        {"address_id": f"{city}-{position}", "city": str(city), "zone_type": "mid"}
        for city in range(1000)
        for position in range(5)
    ]
    sample = sampling.stratified_sample(table(spark, "addresses", *rows))
    position_counts = Counter(row.address_id[-1] for row in sample.collect())
    assert all(150 < position_counts[str(position)] < 250 for position in range(5))


def test_rejects_invalid_sampling_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        sampling.stratified_sample(table(spark, "addresses"), share=1.5)


def test_clustering_is_transitive_and_ungeocoded_addresses_are_singletons(spark):
    lats = {
        "c": 1.0,
        "a": 1.0008,
        "b": 1.0016,
        "far": 1.003,
        "zero": 0.0,
        "nil": 0.0,
        "x": None,
    }
    rows = [
        {"address_id": name, "lat": lat, "lng": 0.0, "list_id": int(name == "b")}
        for name, lat in lats.items()
    ]
    assert values(clusters.cluster_addresses(table(spark, "addresses", *rows))) == [
        *((name, "a", 3, 2) for name in "abc"),
        *((name, name, 1, 1) for name in ("far", "nil", "x", "zero")),
    ]
