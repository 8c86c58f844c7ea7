"""Run Python functions over partitions in bounded memory and materialise intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from offerlens.operators.skew import HeavyKeys, salted_join, repartition_by_keys
from offerlens.session import session_settings, materialise_to_parquet

# Maximum number of rows buffered as Python objects, for both input and output.
ROW_BATCH_SIZE = 512

# At Spark's 64 MB default, several copies of a batch are held off-heap and never released.
ARROW_BATCH_SETTING, ARROW_BATCH_BYTES = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    2 << 20,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialise `rows` to Parquet in the shared directory and clean up its shuffle files."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise_to_parquet(rows)


def find_heavy_groups(groups: DataFrame, key: str) -> HeavyKeys:
    """Find the heavy keys in a materialised table with one row per `key` and its size `n_rows`."""
    (max_group_size,) = groups.agg(F.max("n_rows")).first()
    return HeavyKeys.of(groups, [key], "n_rows", max_group_size or 0)


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to the materialised `groups` table on `key`, salting heavy keys."""
    return salted_join(rows, groups, [key], find_heavy_groups(groups, key), how)


def split_large_groups(rows: DataFrame, target_size: int, *id_cols: str) -> DataFrame:
    """Salt each group of `n_rows` rows into `n_parts` of about `target_size`, indexed by `part`."""
    rows = rows.withColumn("n_parts", F.ceil(F.col("n_rows") / target_size))
    return rows.withColumn("part", F.pmod(F.xxhash64(*id_cols), "n_parts"))


def map_partitions(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as tuples. Arrays are passed as NumPy arrays.

    Sets the session's `ARROW_BATCH_SETTING` to `ARROW_BATCH_BYTES` unless it is already set.
    """
    if rows.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        columns = map(pa.array, zip(*records), arrow_schema.types)
        return pa.record_batch(list(columns), schema=arrow_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, bytes_read = [], 0

        def iter_input_rows() -> Iterator[tuple]:
            nonlocal bytes_read
            for batch in batches:
                bytes_read += batch.nbytes
                yield from _batch_to_tuples(batch)

        # Flush on bytes read as well as row count, so very long texts do not accumulate in memory.
        for result in func(iter_input_rows()):
            buffer.append(result)
            if len(buffer) == ROW_BATCH_SIZE or bytes_read > ARROW_BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, bytes_read = [], 0
        if buffer:
            yield to_record_batch(buffer)
        # Workers are reused across tasks and would otherwise retain peak memory in later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return rows.mapInArrow(process_batches, spark_schema)


def map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over `rows`, passing each row's values as positional arguments."""
    return map_partitions(
        rows, lambda partition: chain.from_iterable(starmap(func, partition)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map `func(*keys, group_rows)` over the groups, each of which must be bounded in size.

    `group_rows` are tuples of `value_cols`, sorted by the first column. Unlike `applyInArrow`, this
    sends many groups to Python in one batch, which matters when most have two or three rows.
    """
    sorted_rows = repartition_by_keys(
        rows.select(*keys, *value_cols), *keys
    ).sortWithinPartitions(*keys, value_cols[0])
    n_keys = len(keys)

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, group_rows in groupby(partition, lambda row: row[:n_keys]):
            yield from func(*key, [group_row[n_keys:] for group_row in group_rows])

    return map_partitions(sorted_rows, process_partition, schema)


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    for offset in range(0, batch.num_rows, ROW_BATCH_SIZE):
        yield from zip(
            *map(_column_to_list, batch.slice(offset, ROW_BATCH_SIZE).columns)
        )


def _column_to_list(column: pa.Array) -> list:
    # NumPy converts several times faster, but would turn integers with nulls into floats.
    if column.null_count and pa.types.is_integer(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
