"""Quality rules that filter out short and repetitive documents.

Maximal repeats are found with a word-level suffix array for each document. Documents are evaluated
independently within their input partitions, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.llm.batches import apply_text_kernel
from studytide.llm.kernels.repetition import MEASURES, measure


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them
    in repeated trigrams. In addition, repeats of at least ``min_repeat_words`` words may cover at most
    ``max_covered_fraction`` of the word characters, and no repeat may exceed ``max_longest_repeat`` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the metrics below and the ``base_failed`` and ``kept`` flags for each input row.

    - ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and their total code points
    - ``n_symbols``: number of characters from ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words in repeated trigrams, including the first occurrence
    - ``n_repeat_spans``, ``covered_chars``, ``covered_fraction``: span count and coverage of the merged long repeats
    - ``longest_repeat``: length of the longest repeated word sequence; occurrences may overlap

    Null text is treated as empty, so it has zero metrics and fails. Ids pass through unchanged, including
    nulls and duplicates. Long texts are not truncated, so memory use is proportional to text length.
    Empty input returns an empty DataFrame.
    """
    return _apply_quality_rules(docs.select("doc_id", _quality_metrics(rules)), rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return (
        _apply_quality_rules(
            docs.select(F.struct("*").alias("doc"), _quality_metrics(rules)), rules
        )
        .filter("kept")
        .select("doc.*")
    )


def _quality_metrics(rules: QualityRules) -> Column:
    kernel = partial(measure, min_repeat_words=rules.min_repeat_words)
    return apply_text_kernel(
        kernel, ", ".join(f"{name} bigint" for name in MEASURES), "text"
    ).alias("measures")


def _apply_quality_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    covered_fraction = F.coalesce(
        F.try_divide("covered_chars", "word_chars"), F.lit(0.0)
    )
    within_repeat_limits = (covered_fraction <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    result_columns = {
        "covered_fraction": covered_fraction,
        "base_failed": base_failed,
        "kept": ~base_failed & within_repeat_limits,
    }
    return (
        metrics.select("*", "measures.*").drop("measures").withColumns(result_columns)
    )
