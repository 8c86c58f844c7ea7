"""Heavy key detection and skew-aware joins."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.session import get_shuffle_parallelism

# Session config keys and their defaults.
MAX_GROUP_ROWS = "spark.offerlens.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.offerlens.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.offerlens.maxBroadcastBytes"
_DEFAULTS = {
    MAX_GROUP_ROWS: 1_000_000,
    MAX_BROADCAST_ROWS: 500_000,
    MAX_BROADCAST_BYTES: 32 << 20,
}

# Heavy key metadata in the query plan scales with shuffle parallelism, not with data volume.
HEAVY_KEYS_PER_TASK = 16
PIECES_PER_TASK = 64

_BYTES_PER_TASK = 128 << 20
_SALT = "_salt"

logger = logging.getLogger(__name__)


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _hash_keys(keys: Sequence[Column | str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


@dataclass(frozen=True)
class HeavyKeys:
    """Row counts (`sizes`) and split counts (`pieces`) of a table's skewed keys, by key hash.

    Treating a key as heavy changes how it is processed but never the result, so hash
    collisions are harmless.
    """

    sizes: dict[int, int]
    pieces: dict[int, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        largest: float = math.inf,
    ) -> HeavyKeys:
        """Detect heavy keys in one pre-aggregated pass, optionally weighting rows by `weight`.

        The scan is skipped if `largest`, an upper bound on rows per key, rules out heavy keys.

        A key is heavy if it exceeds `MAX_GROUP_ROWS`, or exceeds both a tenth of that and the
        average rows per task. Logs a warning if there are too few shuffle partitions to meet the
        limit; no key or split then holds more than a sixteenth of what a task reads anyway.
        """
        n_tasks = get_shuffle_parallelism(df.sparkSession)
        max_threshold = _get_int_setting(df, MAX_GROUP_ROWS)
        min_threshold = max_threshold // 10
        max_keys = HEAVY_KEYS_PER_TASK * n_tasks
        if largest <= min_threshold:
            return cls({}, {})
        size = F.sum(weight or F.lit(1)).alias("size")
        # Small keys share a null fingerprint, which sorts first so they count towards the total.
        sizes = dict(
            df.groupBy(_hash_keys(keys).alias("key"))
            .agg(size)
            .groupBy(
                F.when(F.col("size") > min_threshold, F.col("key")).alias("fingerprint")
            )
            .agg(F.sum("size").alias("size"))
            .orderBy(F.col("fingerprint").isNotNull(), F.desc("size"))
            .take(max_keys + 2)
        )
        threshold = min(
            max_threshold, max(min_threshold, sum(sizes.values()) // n_tasks)
        )
        heavy_sizes = {
            key: size
            for key, size in sizes.items()
            if key is not None and size > threshold
        }
        rows_per_split = max(
            threshold / 2, sum(heavy_sizes.values()) / (PIECES_PER_TASK * n_tasks)
        )
        if len(heavy_sizes) > max_keys or rows_per_split > max_threshold:
            logger.warning(
                "Some groups of %s stay above %s; raise spark.sql.shuffle.partitions",
                ", ".join(keys),
                MAX_GROUP_ROWS,
            )
        return cls(
            heavy_sizes,
            {
                key: math.ceil(size / rows_per_split)
                for key, size in heavy_sizes.items()
            },
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def include(self, keys: Sequence[Column | str]) -> Column:
        """Return whether a row's `keys` match a heavy key."""
        return _hash_keys(keys).isin(*self.sizes)

    def pieces_of(self, keys: Sequence[Column | str]) -> Column:
        """Return the number of splits for a row's `keys`, or 1 if they are not heavy."""
        splits_by_hash = F.map_from_arrays(
            F.lit(list(self.pieces)).cast("array<long>"),
            F.lit(list(self.pieces.values())),
        )
        return F.when(self.include(keys), splits_by_hash[_hash_keys(keys)]).otherwise(1)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` ahead of a step that is expensive per row.

    Adaptive execution sizes partitions by input bytes and would coalesce that work into one task.
    """
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured size of `df` is within the broadcast row and byte limits.

    Each task stops reading at the row limit, so a huge table costs no more to measure. One
    task is enough unless there is a large input to filter.
    """
    max_rows = _get_int_setting(df, MAX_BROADCAST_ROWS)
    input_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_tasks = min(
        input_bytes // _BYTES_PER_TASK + 1, get_shuffle_parallelism(df.sparkSession)
    )
    n_rows, n_bytes = (
        df.select(F.octet_length(F.struct("*").cast("string")).alias("size"))
        .coalesce(n_tasks)
        .limit(max_rows + 1)
        .agg(F.count("*"), F.sum("size"))
        .first()
    )
    return n_rows <= max_rows and (n_bytes or 0) <= _get_int_setting(
        df, MAX_BROADCAST_BYTES
    )


def get_broadcast_capacity(df: DataFrame, row_bytes: int) -> int:
    """Return how many rows of size `row_bytes` fit the broadcast limits of `df`'s session."""
    max_rows_by_bytes = _get_int_setting(df, MAX_BROADCAST_BYTES) // row_bytes
    return min(max_rows_by_bytes, _get_int_setting(df, MAX_BROADCAST_ROWS))


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table with few rows per key.

    A small lookup table is broadcast. Otherwise the rows of each heavy key are salted across
    several tasks, and that key's lookup rows are replicated for every salt. `how` is 'inner',
    'left', 'left_semi' or 'left_anti'. The size check adds a scan of `lookup`, so checkpoint it
    if it is expensive to compute. If given, `sized_by` is used to detect heavy keys: it is a
    cheaper table with the same skew as `df`, in which each row represents `weight` rows.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    heavy_keys = HeavyKeys.of(df if sized_by is None else sized_by, keys, weight)
    return salted_join(df, lookup, keys, heavy_keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    heavy_keys: HeavyKeys,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, salting `heavy_keys` to spread their rows across several tasks."""
    if not heavy_keys:
        return df.join(lookup, list(keys), how)

    # Salting by input partition splits even a group of identical rows and, unlike a random salt,
    # routes rows deterministically when a failed task is retried.
    salted = df.withColumn(_SALT, F.spark_partition_id() % heavy_keys.pieces_of(keys))
    lookup_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    salts = F.sequence(F.lit(0), heavy_keys.pieces_of(lookup_keys) - 1)
    return salted.join(
        lookup.withColumn(_SALT, F.explode(salts)), [*keys, _SALT], how
    ).drop(_SALT)
