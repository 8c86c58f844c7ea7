"""Helpers for building small test tables and comparing results."""

import math
import random
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offerlens.operators.skew import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from offerlens.sources.schemas import TABLE_SCHEMAS

MONDAY = datetime(2025, 3, 3)

# Force small inputs through the large-data code paths: disable broadcasts, trigger skew handling.
LARGE_DATA_SETTINGS = {
    MAX_GROUP_ROWS: "40",
    MAX_BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DEFAULTS = {
    "observations": {
        "platform": "own",
        "observed_at": MONDAY,
        "scrape_status": "success",
        "address_id": "a1",
        "city": "Valdoria",
        "zone": "Centro",
        "zone_type": "popular",
        "product_id": "torre_doble",
        "product_name": "Torre Doble",
        "product_category": "fast_food",
        "restaurant": "Brasa",
        "discounts_active": [],
        "restaurant_available": True,
        "loaded_at": MONDAY,
    },
    "runs": {
        "started_at": MONDAY,
        "list_id": 1,
        "platform_keys": ["own"],
        "product_ids": ["torre_doble"],
        "normalised": False,
    },
    "visits": {
        "run_id": 1,
        "platform": "own",
        "address_id": "a1",
        "visited_at": MONDAY,
        "site_loaded": True,
    },
    "captures": {
        "visit_id": 1,
        "restaurant": "Brasa",
        "captured_at": MONDAY,
        "card_texts": ["Brasa"],
    },
    "menu_lines": {"capture_id": 1},
    "addresses": {"address_id": "a1", "list_id": 1},
    "products": {
        "product_id": "torre_doble",
        "product_name": "Torre Doble",
        "restaurant": "Brasa",
    },
    "platforms": {
        "platform": "own",
        "platform_label": "Own",
        "service_rate": 0.08,
        "fee_rule": "free_first",
    },
    "snapshot_files": {"folder": "team", "written_at": MONDAY},
    "funnel_days": {"address_id": "a1", "funnel_date": MONDAY.date(), "channel": "app"},
}
# These columns default to the 1-based row number.
AUTO_INCREMENT_COLUMNS = ("run_id", "visit_id", "capture_id", "file_id", "pos", "ord")


def at(days=0, hours=0, **kwargs):
    """Return a naive local datetime at the given offset from `MONDAY` at midnight."""
    return MONDAY + timedelta(days=days, hours=hours, **kwargs)


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from partial row dicts, using defaults for omitted columns."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    full_rows = []
    for row_number, overrides in enumerate(rows, start=1):
        row = (
            dict.fromkeys(AUTO_INCREMENT_COLUMNS, row_number)
            | DEFAULTS.get(table_name, {})
            | overrides
        )
        decimal_values = {
            key: Decimal(str(row[key]))
            for key in decimal_columns
            if row.get(key) is not None
        }
        full_rows.append(row | decimal_values)
    return pa.Table.from_pylist(full_rows, schema)


def table(spark, table_name, *rows):
    """Build a DataFrame from partial row dicts. See `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_folder(folder, **rows_by_table):
    """Write every input table to `folder` as Parquet. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def values(df, *columns):
    """Collect `columns` (all by default) as a sorted list of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])


def run_sql(folder, sql):
    """Run `sql` in DuckDB over the tables in `folder` and return an Arrow table."""
    # Disable spilling: a brute-force query should fail on OOM, not fill the working directory.
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "3GB"}
    ) as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches an Arrow table, in any row order, within float tolerance."""
    assert df.columns == expected.column_names
    actual_rows = _sorted_rows(df.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    # `explain` can only print, which interleaves the plans of concurrent checks.
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@contextmanager
def counting_rows_read(spark):
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            row_counts.append(
                jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


@contextmanager
def measuring_stages(spark):
    """Yield a list that is filled on exit with the Spark metrics of each stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stage_metrics = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stage_metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage_metrics.append(jvm_context.statusStore().lastStageAttempt(stage_id))


def make_wide_observations(n_rows):
    """Generate `observations` rows, each with a random 2,000-character address."""
    rng = random.Random(0)
    return [
        {
            "run_id": n,
            "observed_at": at(minutes=20 * n),
            "full_address": rng.randbytes(1000).hex(),
        }
        for n in range(n_rows)
    ]


def _sorted_rows(arrow_table):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def _same_value(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted and type(found) is type(wanted)
