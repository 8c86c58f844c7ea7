"""Tests for the work lists of collection runs."""

from offerlens.plans import queries, work_lists
from offerlens.sources.stored import StoredTable
from tests.support import at, table, values, write_folder


def test_address_limit_follows_file_order_across_blocks(spark):
    size = 2 * work_lists.BLOCK_SIZE + 5
    reversed_rows = [{"address_id": str(n), "pos": -3 * n} for n in range(size)]
    addresses = table(spark, "addresses", *reversed_rows)
    limits = [None, 0, 1, work_lists.BLOCK_SIZE, work_lists.BLOCK_SIZE + 1, size + 9]
    runs = table(
        spark, "runs", *({"address_limit": limit} for limit in limits), {"list_id": 2}
    )
    expected = [
        (run_id, str(n))
        for run_id, limit in enumerate(limits, start=1)
        for n in list(reversed(range(size)))[: limit or None]
    ]
    planned_visits = work_lists.build_planned_visits(runs, addresses)
    assert values(planned_visits, "run_id", "address_id") == sorted(expected)


def test_products_are_grouped_into_one_visit_per_store(spark):
    products = table(
        spark,
        "products",
        {"product_id": "unasked", "restaurant": "B"},
        {"product_id": "z", "restaurant": "A"},
        {"product_id": "y", "restaurant": "B"},
        {"product_id": "x", "restaurant": "A"},
    )
    run = {
        "product_ids": ["x", "y", "z", "x", None, "unknown"],
        "platform_keys": ["p", None, "p"],
    }
    runs = table(spark, "runs", run)
    addresses = table(spark, "addresses", {})
    visits = work_lists.build_store_visits(runs, addresses, products)
    assert values(visits) == [
        (1, "p", "a1", "A", 1, ["z", "x"]),
        (1, "p", "a1", "B", 2, ["y"]),
    ]


def test_resume_collection_is_idempotent(spark, tmp_path):
    failed = {
        "address_id": "a2",
        "failure": "Timeout",
        "visit_id": 9,
        "visited_at": at(hours=2),
    }
    folder = write_folder(
        tmp_path / "data",
        runs=[{}, {"normalised": True}],
        addresses=[{"address_id": f"a{n}"} for n in (1, 2, 3)],
        visits=[{}, {"site_loaded": False, "visited_at": at(hours=1)}, failed, failed],
    )
    for _ in range(2):
        queries.resume_collection(spark, folder, str(tmp_path))
    assert values(StoredTable(spark, f"{tmp_path}/remaining_visits").read()) == [
        (1, "own", "a2", "failed", 1, at(hours=2)),
        (1, "own", "a3", "never_visited", 0, None),
    ]
