"""Rule-based document quality filtering, with hosts scored by their rule failure rate.

Raw failure rates are unreliable for hosts with few documents, so each rate is shrunk towards the
mean across hosts using an empirical Bayes beta prior. Only built-in column functions are used,
and text metrics are computed map-side, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.corpus import WORD_PATTERN, deduplicate_by_key
from offerlens.llm.tasks import stored
from offerlens.operators.skew import skew_aware_join

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_WEIGHT_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first three define the base rules, enforced regardless of host."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 12)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure condition for each base rule, keyed by rule name."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions that count towards a host's rate, keyed by rule name."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return self.base_failures() | {
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def evaluate_document_quality(
    documents: DataFrame,
    source_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Apply the quality rules to each document and join in the host-level results.

    `source_col` names a column of URLs or host names. Returns the columns of `measure` plus
    `failed_rules`, `base_failed`, the smoothed `host_failure_rate` and `kept`. A document is kept
    if it passes the base rules and its host's failure rate is at or below the threshold.

    Null text counts as zero words, and documents without a source skip the host check. Rows with
    a null id are dropped, duplicate ids are deduplicated by keeping the greatest text, and other
    columns are ignored. Empty input returns an empty result.
    """
    deduplicated = deduplicate_by_key(
        documents.select(
            "doc_id", "text", extract_host(F.col(source_col)).alias("host")
        )
    )
    failed_rules = F.array(
        *(F.when(fails, name) for name, fails in rules.failures().items())
    )
    rule_columns = {
        "failed_rules": F.array_compact(failed_rules),
        "base_failed": F.greatest(*rules.base_failures().values()),
    }
    evaluated = stored(measure(deduplicated, rules.window_words)).withColumns(
        rule_columns
    )
    host_quality = evaluate_host_quality(evaluated, rules.max_host_failure_rate).drop(
        "n_documents", "n_failed"
    )
    is_kept = ~F.col("base_failed") & F.coalesce("host_passed", F.lit(True))
    return skew_aware_join(evaluated, host_quality, ["host"], "left").select(
        *evaluated.columns, "host_failure_rate", is_kept.alias("kept")
    )


def extract_host(source: Column) -> Column:
    """Extract a URL's host, falling back to the input text, then lowercase it and strip `www.`."""
    text = F.trim(source.cast("string"))
    host = F.lower(F.coalesce(F.try_parse_url(text, F.lit("HOST")), text))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def measure(documents: DataFrame, window_words: int) -> DataFrame:
    """Return `doc_id`, `host` and the text metrics used by the quality rules.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_lines` (lines containing a word),
    `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words covered by an n-gram
    of `window_words` words that occurs more than once in the text).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    tokenized = documents.select(
        "doc_id",
        "host",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    # Put each array in its own column so it is evaluated once per row, not once per element.
    repeats = (
        tokenized.withColumn("windows", _windows(words, window_words))
        .withColumn("ordered", _sort_if_has_duplicates(F.col("windows")))
        .withColumn("starts", _duplicate_window_starts(F.col("ordered")))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_positions(F.col("starts"), window_words),
    }
    return repeats.select(
        "doc_id",
        "host",
        *(col.cast("long").alias(name) for name, col in metrics.items()),
    )


def evaluate_host_quality(evaluated: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return `n_documents`, `n_failed`, smoothed `host_failure_rate` and `host_passed` per host."""
    n_failed = F.count_if(F.size("failed_rules") > 0).alias("n_failed")
    by_host = evaluated.where(F.col("host").isNotNull()).groupBy("host")
    host_stats = stored(by_host.agg(F.count("*").alias("n_documents"), n_failed))
    alpha, beta = fit_beta_prior(host_stats)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_passed": rate <= max_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments and return (alpha, beta).

    Hosts are weighted equally so that the largest does not dominate the fit. Sampling variance is
    subtracted to estimate the true between-host variance.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    moments = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents"))
    )
    mean, variance, mean_inverse_size = (moment or 0.0 for moment in moments.first())
    min_weight, max_weight = PRIOR_WEIGHT_RANGE
    weight = max_weight
    if variance > mean * (1 - mean) * mean_inverse_size and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        weight = min(max(1 / correlation - 1, min_weight), max_weight)
    return mean * weight, (1 - mean) * weight


def _windows(words: Column, width: int) -> Column:
    start_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        start_words,
        lambda _, pos: F.concat_ws(" ", *(words[pos + i] for i in range(width))),
    )


def _sort_if_has_duplicates(windows: Column) -> Column:
    indexed = F.transform(
        windows, lambda words, i: F.struct(words.alias("words"), i.alias("at"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(indexed)
    )


def _duplicate_window_starts(sorted_windows: Column) -> Column:
    def has_equal_neighbour(window: Column, index: Column) -> Column:
        previous = F.get(sorted_windows, index - 1)
        following = F.get(sorted_windows, index + 1)
        return (window["words"] == previous["words"]) | (
            window["words"] == following["words"]
        )

    return F.sort_array(F.filter(sorted_windows, has_equal_neighbour)["at"])


def _count_covered_positions(starts: Column, width: int) -> Column:
    lengths = F.transform(
        starts, lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(width))
    )
    return F.coalesce(F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x), F.lit(0))
