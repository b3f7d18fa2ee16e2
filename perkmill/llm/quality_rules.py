"""Threshold-based document quality filters, compiled into one projection with no Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.frames import temp_column_name
from perkmill.llm.text_statistics import STOP_WORDS, text_statistics
from perkmill.plans.barriers import with_column_once


class Threshold(NamedTuple):
    """The inclusive valid range of a statistic, for texts with at least ``from_words`` words."""

    statistic: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, statistics: Column) -> Column:
        """Return whether the ``statistics`` struct violates this threshold."""
        value = statistics[self.statistic]
        out_of_range = F.coalesce(
            (value < self.least) | (value > self.most), F.lit(False)
        )
        return out_of_range & (statistics["n_words"] >= self.from_words)


# Baseline filters for any corpus: reject very short or highly repetitive texts.
BASE_THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("repeat_word_ratio", most=0.2),
)

# Prose filters based on Rae et al., "Scaling Language Models". Stop word and line ratios are
# unreliable for short texts.
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=2, most=12),
    Threshold("symbol_ratio", most=0.1),
    Threshold("capital_ratio", most=0.5),
    Threshold("stop_word_ratio", least=0.02, from_words=50),
    Threshold("dup_line_ratio", most=0.5, from_words=50),
    Threshold("bullet_line_ratio", most=0.9, from_words=50),
    Threshold("ellipsis_line_ratio", most=0.3, from_words=50),
)


def apply_thresholds(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    report: Sequence[str] = (),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the statistics in ``report``, ``failed`` (out-of-range statistic names) and ``kept``.

    Each row is evaluated only on its full ``text``, so duplicate rows get the same result. Empty
    input returns an empty result. Null text is treated as empty, with all statistics equal to 0.
    Existing columns with the same name as an added column are overwritten; others pass through.
    """
    required_stats = [
        "n_words",
        *report,
        *(threshold.statistic for threshold in thresholds),
    ]
    stats_col = temp_column_name()
    statistics = F.col(stats_col)
    violations = [
        F.when(rule.is_broken(statistics), rule.statistic) for rule in thresholds
    ]
    failed = F.array_compact(F.array(*violations).cast("array<string>"))
    report_columns = {name: statistics[name] for name in report}
    return (
        with_column_once(docs, stats_col, text_statistics(required_stats, stop_words))
        .withColumns({**report_columns, "failed": failed, "kept": F.size(failed) == 0})
        .drop(stats_col)
    )


def filter_by_thresholds(
    docs: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> DataFrame:
    """Return the rows that pass :func:`apply_thresholds`, unchanged."""
    evaluated_docs = apply_thresholds(
        docs.selectExpr("struct(*) AS row", "text"), thresholds
    )
    return evaluated_docs.filter("kept").select("row.*")
