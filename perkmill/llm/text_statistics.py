"""Document-level text statistics, computed as a single SQL expression of Spark built-ins.

A word is a run of characters other than ASCII whitespace. Lines are split on line feeds, and blank
lines are ignored. Null text is treated as empty, and a ratio with a zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as at be by for from have in is it of on or that the this to was with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au avec dans de du en est et la le les par pas pour que qui sur un une".split(),
    *"al con del el es las lo los no para por se su una y".split(),
)

REPEAT_WINDOW = 5

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def text_statistics(
    names: Iterable[str], stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the requested counts and ratios for the ``text`` column.

    Only the required counts are computed, and each is evaluated once.
    """
    names = list(dict.fromkeys(names))
    count_exprs = _count_expressions(stop_words)
    required = dict.fromkeys(
        count for name in names for count in RATIOS.get(name, [name])
    )
    if unknown := required.keys() - count_exprs.keys():
        raise ValueError(f"unknown statistics: {', '.join(sorted(unknown))}")
    parts_sql = f"""struct(
        regexp_extract_all(whole, {_WORD_PATTERN}, 0) AS words,
        filter(split(whole, r'\\n'), line -> line RLIKE {_WORD_PATTERN}) AS lines)"""
    count_fields = ", ".join(
        f"bigint({count_exprs[name]}) AS {name}" for name in required
    )
    output_fields = ", ".join(f"{_statistic_sql(name)} AS {name}" for name in names)
    result_sql = _let("counts", f"struct({count_fields})", f"struct({output_fields})")
    return F.expr(
        _let("whole", "coalesce(text, '')", _let("parts", parts_sql, result_sql))
    )


def _count_expressions(stop_words: Sequence[str]) -> dict[str, str]:
    stop_words_sql = (
        ", ".join(f"string(X'{word.encode().hex()}')" for word in stop_words) or "''"
    )
    return {
        "n_words": "size(parts.words)",
        "word_chars": "length(concat_ws('', parts.words))",
        "n_symbols": _count_characters_sql("[#*$%&|<>]"),
        "n_capitals": _count_characters_sql(r"\p{Lu}"),
        "n_digits": _count_characters_sql("[0-9]"),
        "n_stop_words": f"size(filter(parts.words, word -> lower(word) IN ({stop_words_sql})))",
        "n_distinct_words": "size(array_distinct(parts.words))",
        "n_repeat_words": _count_repeated_words_sql(),
        "n_lines": "size(parts.lines)",
        "n_dup_lines": "size(parts.lines) - size(array_distinct(parts.lines))",
        "n_bullet_lines": _count_lines_sql("left(ltrim(line), 1) IN ('-', '*', '•')"),
        "n_ellipsis_lines": _count_lines_sql(
            "endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')"
        ),
    }


def _statistic_sql(name: str) -> str:
    if name not in RATIOS:
        return f"counts.{name}"
    numerator, denominator = RATIOS[name]
    return f"counts.{numerator} / greatest(counts.{denominator}, 1)"


def _count_characters_sql(character_class: str) -> str:
    return f"regexp_count(whole, r'{character_class}')"


def _count_lines_sql(condition: str) -> str:
    return f"size(filter(parts.lines, line -> {condition}))"


def _count_repeated_words_sql() -> str:
    """Build SQL that counts the words covered by duplicate n-grams.

    Most texts short-circuit because their n-gram hashes are all distinct. For the rest, sorting
    makes duplicates adjacent, and each adds only the words not covered by the previous one.
    """
    starts = f"sequence(0, size(parts.words) - {REPEAT_WINDOW})"
    words = ", ".join(f"parts.words[at + {offset}]" for offset in range(REPEAT_WINDOW))
    hashes = f"array_distinct(transform({starts}, at -> xxhash64({words})))"
    ngrams = f"sort_array(transform({starts}, at -> struct(concat_ws(' ', {words}) AS key, at)))"
    duplicate_starts = """sort_array(filter(windows, (one, i) ->
        one.key = get(windows, i - 1).key OR one.key = get(windows, i + 1).key).at)"""
    covered_count = f"""aggregate(
        transform(repeated, (at, i) -> least({REPEAT_WINDOW}, at - get(repeated, i - 1))),
        0, (total, added) -> total + added)"""
    return f"""CASE WHEN size(parts.words) <= {REPEAT_WINDOW} THEN 0
        WHEN size({hashes}) > size(parts.words) - {REPEAT_WINDOW} THEN 0
        ELSE {_let("windows", ngrams, _let("repeated", duplicate_starts, covered_count))} END"""


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` within ``body``, evaluating the value once."""
    return f"transform(array({value}), {name} -> {body})[0]"
