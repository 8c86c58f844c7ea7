"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from offerlens.llm import near_duplicates
from offerlens.llm.near_duplicates import ChosenPathConfig, find_near_duplicate_groups
from tests.llm.corpora import (
    awkward,
    collect_by_id,
    documents,
    replace_random_words,
    make_random_text,
)
from tests.support import brute_force_components


def brute_force_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple(text.encode().lower().split())
        shingles[doc_id] = {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    ]
    labels = brute_force_components(texts, edges)
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    }


def groups(docs_df, config):
    return collect_by_id(
        find_near_duplicate_groups(docs_df, config),
        "n_shingles",
        "component_id",
        "kept",
    )


def test_handles_edge_cases_transitive_chains_and_exact_threshold(spark):
    words = make_random_text(1, 200).split()
    at_threshold = [" ".join(words[:11]), " ".join(words[:9])]
    below_threshold = [" ".join(words[20:120]), " ".join(words[20:100])]
    chain_words = make_random_text(2, 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(200, 0, -10)]
    docs_df, texts = awkward(
        spark, [*at_threshold, *below_threshold, *chain, chain[0].upper()]
    )
    actual = groups(docs_df, ChosenPathConfig(shingle_words=2))
    assert actual == brute_force_groups(texts, 2)
    assert [actual[doc_id][1] for doc_id in (1, 3, 23, 24)] == [0, 3, 4, 4]


def test_splitting_large_cluster_preserves_matches_near_threshold(spark, as_if_huge):
    base_text = make_random_text(3, 150)
    passage = make_random_text(4, 40)
    cluster = [replace_random_words(base_text, seed, seed % 7) for seed in range(140)]
    outlier_variants = [
        replace_random_words(text, "again", 1) for text in cluster[6::7]
    ]
    shared_passage_texts = [
        f"{passage} {make_random_text(seed, 4 + seed % 30)}" for seed in range(100, 160)
    ]
    texts = dict(enumerate([*outlier_variants, *cluster, *shared_passage_texts]))
    config = ChosenPathConfig(leaf_size=30, block_shingles=4000)
    assert groups(documents(spark, texts.items()), config) == brute_force_groups(
        texts, 5
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    template = make_random_text("template", 100)
    templated_texts = [
        f"{template} {make_random_text(seed, 25 + seed % 3)}" for seed in range(300)
    ]
    texts = dict(
        enumerate(
            [
                *templated_texts,
                *(replace_random_words(text, 1, 1) for text in templated_texts[::50]),
            ]
        )
    )
    compared_row_counts = []
    original_compare_tiles = near_duplicates._compare_tiles

    def compare_tiles_spy(df, config):
        compared_row_counts.append(df.count())
        return original_compare_tiles(df, config)

    monkeypatch.setattr(near_duplicates, "_compare_tiles", compare_tiles_spy)
    actual = groups(
        documents(spark, texts.items()), ChosenPathConfig(block_shingles=2000)
    )
    assert actual == brute_force_groups(texts, 5)
    assert len(compared_row_counts) == 2 and sum(compared_row_counts) < 3 * len(texts)


def test_higher_recall_requires_more_trees():
    assert ChosenPathConfig(recall=0.9).n_trees < ChosenPathConfig().n_trees
    assert ChosenPathConfig(threshold_percent=100).n_trees == 1
    assert (1 - ChosenPathConfig().survival) ** ChosenPathConfig().n_trees < 1e-5
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)
