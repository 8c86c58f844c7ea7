"""Read and write the address list and product catalog config files, each a single JSON array."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from offerlens.functions.json_text import parse_object_array, cast_json_field
from offerlens.functions.text import matching_condition_names
from offerlens.operators.skew import repartition_by_keys
from offerlens.session import checkpoint_reliably
from offerlens.sources.folders import find_empty_files, require_path
from offerlens.sources.schemas import TABLE_SCHEMAS
from offerlens.sources.stored import VersionedDirectory

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConfigFormat:
    """A configuration file format. `aliases` maps field names to alternative JSON keys."""

    title: str
    table: str
    required: Sequence[str]
    aliases: Mapping[str, str]

    @property
    def fields(self) -> list[StructField]:
        """The table's schema fields, excluding the file metadata columns `list_id` and `pos`."""
        return [
            f for f in TABLE_SCHEMAS[self.table] if f.name not in ("list_id", "pos")
        ]


ADDRESS_LIST = ConfigFormat(
    "Address list",
    "addresses",
    required=("address_id", "city", "zone", "zone_type", "full_address"),
    aliases={"address_id": "id", "address_label": "label", "landmark": "referencia"},
)
PRODUCT_CATALOG = ConfigFormat(
    "Product catalog",
    "products",
    required=(
        "product_id",
        "product_name",
        "category",
        "restaurant",
        "reference_price_mxn",
    ),
    aliases={"product_id": "id", "product_name": "name"},
)


def read_address_lists(spark: SparkSession, *paths: str) -> DataFrame:
    """Load address lists from files or directories, adding `file_pos` and `missing_fields`.

    `list_id` comes from a `list_id=<n>` parent directory, falling back to a hash of the file path.
    """
    entries_df = _read_entries(spark, paths, ADDRESS_LIST)
    parsed_list_id = F.regexp_extract("file", r"/list_id=(-?\d+)/[^/]*$", 1).try_cast(
        "long"
    )
    list_id = F.coalesce(parsed_list_id, F.xxhash64("file")).alias("list_id")
    return entries_df.select(
        "address_id", list_id, *entries_df.drop("address_id", "file").columns
    )


def read_product_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load the product catalog, defaulting null `search_terms` to the product name."""
    entries_df = _read_entries(spark, [path], PRODUCT_CATALOG)
    entries_df = entries_df.withColumn(
        "search_terms", F.coalesce("search_terms", F.array("product_name"))
    )
    return entries_df.select(
        "product_id", *entries_df.drop("product_id", "file").columns
    )


def write_address_lists(addresses: DataFrame, path: str) -> str:
    """Write one file per `list_id`, ordered by `pos`, and return the output directory."""
    return _write_entries(
        repartition_by_keys(addresses, "list_id"), path, ADDRESS_LIST, ["list_id"]
    )


def write_product_catalog(products: DataFrame, path: str) -> str:
    """Write the catalog as a single file, ordered by `pos`, and return the output directory."""
    if products.isEmpty():
        empty_array_df = products.sparkSession.range(1, numPartitions=1).select(
            F.lit("[]")
        )
        return VersionedDirectory(products.sparkSession, path).add(
            empty_array_df.write.format("text")
        )
    return _write_entries(products, path, PRODUCT_CATALOG, [])


def _read_entries(
    spark: SparkSession, paths: Sequence[str], config: ConfigFormat
) -> DataFrame:
    error_prefix = f"{config.title} is not a JSON array of objects: "
    for path in paths:
        require_path(spark, path, config.title)
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    if empty_files := find_empty_files(files_df):
        raise ValueError(error_prefix + ", ".join(empty_files))
    file_path = F.col("path")
    json_text = F.col("content").cast("string")
    json_keys = [*(field.name for field in config.fields), *config.aliases.values()]
    parse_error = F.raise_error(F.concat(F.lit(error_prefix), file_path))
    objects = F.coalesce(parse_object_array(json_text, json_keys), parse_error)

    def extract_field(field: StructField) -> Column:
        candidate_keys = dict.fromkeys(
            (field.name, config.aliases.get(field.name, field.name))
        )
        raw_value = F.coalesce(*(F.col("entry")[key] for key in candidate_keys))
        return cast_json_field(raw_value, field.dataType).alias(field.name)

    missing_fields = matching_condition_names(
        {name: F.isnull(name) for name in config.required}
    )
    entries_df = checkpoint_reliably(
        files_df.select(
            file_path.alias("file"), F.posexplode(objects).alias("index", "entry")
        )
        .select(
            "file",
            (F.col("index") + 1).alias("file_pos"),
            *map(extract_field, config.fields),
        )
        .withColumn("missing_fields", missing_fields)
    )
    n_incomplete = entries_df.where(F.size("missing_fields") > 0).count()
    if n_incomplete:
        logger.warning(
            "%s: %d entries lack required fields", config.title, n_incomplete
        )
    return entries_df


def _write_entries(
    entries_df: DataFrame,
    path: str,
    config: ConfigFormat,
    partition_cols: Sequence[str],
) -> str:
    # Serialise each entry as one line, including its array bracket or comma, so the file is
    # streamed row by row instead of being built in memory as a single value.
    sort_cols = ["pos", config.fields[0].name]
    file_window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    line = F.concat(
        F.when(F.row_number().over(file_window) == 1, "[").otherwise(" "),
        F.to_json(
            F.struct(*(field.name for field in config.fields)),
            {"ignoreNullFields": "true"},
        ),
        F.when(F.lead("pos").over(file_window).isNull(), "]").otherwise(","),
    )
    lines_df = (
        entries_df.withColumn("line", line)
        .sortWithinPartitions(*partition_cols, *sort_cols)
        .select(*partition_cols, "line")
    )
    writer = (
        lines_df.write.format("text")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
    )
    return VersionedDirectory(entries_df.sparkSession, path).add(writer)
