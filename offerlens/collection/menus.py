"""Match catalog products against captured menus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import page_text
from offerlens.functions.money import mean_amount
from offerlens.functions.text import strip
from offerlens.operators.skew import skew_aware_join
from offerlens.session import checkpoint_reliably

# The item name is the text before the first line break, middle dot or price.
ITEM_NAME = r"^[^\n·$]*"
# Qualifiers and currency markers that precede a price, as in 'desde MX$99'.
PRICE_PREFIX = r"(?:(?:desde|a partir de|precio:?) *)?(?:mxn? ?)?\$"
MAX_NAME_WORDS = 12


def match_menu_lines(
    captures: DataFrame, products: DataFrame, menu_lines: DataFrame
) -> DataFrame:
    """Return the first priced menu line that matches a search term, per capture and product.

    Products with no matching line are omitted.
    """
    return _get_first_priced_match(
        _find_product_matches(captures, products, menu_lines)
    )


def extract_product_prices(
    captures: DataFrame, products: DataFrame, menu_lines: DataFrame
) -> DataFrame:
    """Return one row per capture and product of its restaurant, with the menu price if found."""
    return _get_first_priced_match(
        _matches_with_placeholders(captures, products, menu_lines)
    )


def compute_match_quality(
    captures: DataFrame, products: DataFrame, menu_lines: DataFrame
) -> DataFrame:
    """Count how often each product's search terms match a price, and how often it is suspect.

    A price is suspect if a later matching line is cheaper. The first match is then likely a
    bundle that includes the product, and the search terms should be more specific.
    """
    matches = _matches_with_placeholders(captures, products, menu_lines)
    price_excess = F.nullif(F.col("price_product") - F.col("lowest_price"), F.lit(0))
    return (
        _get_first_priced_match(matches, F.min("price_product").alias("lowest_price"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.count("price_product").alias("n_priced"),
            F.count(price_excess).alias("n_doubtful"),
            mean_amount(price_excess).alias("avg_excess"),
        )
    )


def find_catalog_candidates(
    captures: DataFrame, products: DataFrame, menu_lines: DataFrame
) -> DataFrame:
    """Find each restaurant's priced items that match no catalog product, with their menu counts.

    A description often follows the item name without a separator, so each text is grouped under
    the restaurant's most frequent item name that is a prefix of it. Pages opened without a
    restaurant name match are excluded because they may belong to another store.
    """
    has_name_match = page_text.find_card_position(
        F.col("card_texts"), F.col("restaurant")
    ).isNotNull()
    lines = _get_candidate_price_lines(captures.where(has_name_match), menu_lines)
    # The size of each collected set is bounded by the number of terms in the catalog.
    terms = (
        _get_search_terms(products)
        .groupBy("restaurant")
        .agg(F.collect_set("term").alias("terms"))
    )
    in_catalog = F.exists(
        "terms", lambda term: F.col("words").contains(term)
    ).eqNullSafe(True)
    before_price = F.regexp_extract(
        F.regexp_replace("words", PRICE_PREFIX, "\n"), ITEM_NAME, 0
    )
    item_text = F.nullif(strip(before_price), F.lit("")).alias("text")
    items = checkpoint_reliably(
        skew_aware_join(lines, terms, ["restaurant"], "left")
        .where(~in_catalog)
        .groupBy("restaurant", item_text, "capture_id")
        .agg(F.min(page_text.amount(_extract_price_text())).alias("price"))
        .dropna()
    )
    return (
        skew_aware_join(
            items,
            checkpoint_reliably(_resolve_item_names(items)),
            ["restaurant", "text"],
        )
        .groupBy("restaurant", "item", "capture_id")
        .agg(F.min("price").alias("price"))
        .groupBy("restaurant", "item")
        .agg(F.count("*").alias("n_menus"), mean_amount("price").alias("avg_price"))
    )


def _resolve_item_names(items: DataFrame) -> DataFrame:
    """Map each `text` to its canonical `item`: the restaurant's most frequent text prefixing it.

    Ties go to the shortest prefix.
    """
    text_counts = items.groupBy("restaurant", "text").count()
    prefixes = F.transform(
        F.sequence(F.lit(1), F.lit(MAX_NAME_WORDS)),
        lambda n_words: F.call_function(
            "substring_index", F.col("text"), F.lit(" "), n_words
        ),
    )
    item = F.explode(F.array_union(prefixes, F.array("text"))).alias("item")
    candidates = text_counts.select("restaurant", "text", item)
    return (
        candidates.join(
            text_counts.withColumnRenamed("text", "item"), ["restaurant", "item"]
        )
        .groupBy("restaurant", "text")
        .agg(F.min_by("item", F.struct(-F.col("count"), "item")).alias("item"))
    )


def _get_search_terms(products: DataFrame) -> DataFrame:
    """Return each product's distinct lowercase terms, using its name if `search_terms` is null."""
    terms = F.transform(F.coalesce("search_terms", F.array("product_name")), F.lower)
    term = F.explode(F.array_distinct(terms)).alias("term")
    return products.select("restaurant", "product_id", term)


def _get_candidate_price_lines(captures: DataFrame, menu_lines: DataFrame) -> DataFrame:
    """Return lines that may contain a price, lowercased as `words`, with their restaurant."""
    lines = menu_lines.where(F.col("line_text").contains("$")).select(
        "capture_id", "pos", F.lower("line_text").alias("words")
    )
    restaurants = captures.select("capture_id", "restaurant")
    return skew_aware_join(lines, restaurants, ["capture_id"], sized_by=menu_lines)


def _extract_price_text() -> Column:
    return F.regexp_extract("words", page_text.MENU_PRICE, 1)


def _find_product_matches(
    captures: DataFrame, products: DataFrame, menu_lines: DataFrame
) -> DataFrame:
    """Find lines containing a product's search term; `line_pos` is null if the line has no price.

    Each line is compared only with its own restaurant's terms, as the residual condition of an
    equi-join. Prices are extracted only from the matching lines.
    """
    price_text = F.col("number")
    return (
        skew_aware_join(
            _get_candidate_price_lines(captures, menu_lines),
            _get_search_terms(products),
            ["restaurant"],
        )
        .where(F.col("words").contains(F.col("term")))
        .withColumn("number", _extract_price_text())
        .select(
            "capture_id",
            "product_id",
            F.when(price_text != "", F.col("pos")).alias("line_pos"),
            page_text.amount(price_text).alias("price_product"),
        )
    )


def _matches_with_placeholders(
    captures: DataFrame, products: DataFrame, menu_lines: DataFrame
) -> DataFrame:
    """Union the matches with a placeholder row per capture and product to avoid an extra join."""
    catalog = products.select("restaurant", "product_id")
    placeholders = skew_aware_join(
        captures.select("capture_id", "restaurant"), catalog, ["restaurant"]
    )
    return _find_product_matches(captures, products, menu_lines).unionByName(
        placeholders, allowMissingColumns=True
    )


def _get_first_priced_match(matches: DataFrame, *extra_aggs: Column) -> DataFrame:
    return matches.groupBy("capture_id", "product_id").agg(
        F.min("line_pos").alias("line_pos"),
        F.min_by("price_product", "line_pos").alias("price_product"),
        *extra_aggs,
    )
