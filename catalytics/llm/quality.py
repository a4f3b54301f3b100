"""Quality filters with adaptive thresholds per language and source, written in pure Spark SQL.

A single pass computes per-row text statistics. Quantile sketches then estimate their distribution
for each language and source, and a join checks each document against its group's outlier bounds.
This avoids rejecting symbol-heavy code or languages with long words, as a global threshold would.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, literal, to_aliased_columns
from catalytics.llm import quantile_sketch
from catalytics.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN, text_or_empty
from catalytics.llm.frames import (
    join_lookup,
    deduplicate_by_id,
    stored,
    exclude_documents,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_GROUP_KEYS = ("lang", "source")
_CHAR_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
    "n_capitals": r"\p{Lu}",
}


class Signal(NamedTuple):
    """A text quality metric that flags high outliers, and also low outliers if ``two_sided``.

    ``least_spread`` is a lower bound on a group's spread. Without it, a group with mostly zero
    values or mostly duplicate documents would reject even the smallest deviation.
    """

    value: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols / n_words", 0.03),
    "repeated_lines": Signal("n_dup_lines / n_lines", 0.09),
    "repeated_words": Signal("n_repeat_words / n_words", 0.11),
    "non_letters": Signal("n_non_letters / word_chars", 0.06),
    "capitals": Signal("n_capitals / word_chars", 0.06),
}


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the two base rules and the adaptive outlier bounds.

    Bounds lie ``spreads`` times a group's spread from its median. A source with fewer than
    ``min_documents`` in a language falls back to the statistics for the whole language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 4.0
    min_documents: int = 30


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``unusual`` for each row.

    A document is kept if it passes both base rules and every signal is within its group's inclusive
    bounds; ``unusual`` lists the signals that are not. Null texts and texts without words have zero
    counts and fail the base rules. A null language or source is treated as its own group. Every row
    is evaluated and counted regardless of its id. Columns other than ``doc_id``, ``text``, ``lang``
    and ``source`` are ignored.
    """
    signal_exprs = {
        name: f"if(n_words > 0, {signal.value}, NULL)"
        for name, signal in SIGNALS.items()
    }
    signals_df = stored(compute_text_stats(docs)).withColumns(
        to_column_map(**signal_exprs)
    )
    outlier_checks = ", ".join(
        f"if({name} < {name}_low OR {name} > {name}_high, '{name}', NULL)"
        for name in SIGNALS
    )
    flag_columns = to_column_map(
        base_failed=f"n_words < {settings.min_words}"
        f" OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words",
        unusual=f"concat_ws(',', {outlier_checks})",
    )
    evaluated_df = join_lookup(
        signals_df, compute_outlier_bounds(signals_df, settings), _GROUP_KEYS, "doc_id"
    ).withColumns(flag_columns)
    return evaluated_df.selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "NOT base_failed AND unusual = '' AS kept",
        "unusual",
    )


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Deduplicate by id and drop null ids and low-quality documents, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, evaluate_quality(docs, settings).filter("NOT kept"))


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's id, group keys and the counts used by the rules and signals.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a word trigram that occurs more than once, including its first occurrence.
    """
    tokenized_df = docs.select(
        "doc_id", *_GROUP_KEYS, text_or_empty().alias("text")
    ).withColumns(
        to_column_map(
            words=f"array_remove(split(text, {literal(WHITESPACE_PATTERN + '+')}), '')",
            lines=f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
        )
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        # Each repeated trigram adds only the words not covered by the previous one.
        "n_repeat_words": "aggregate(transform(repeats, (at, i) -> least(at - get(repeats, i - 1),"
        " 3)), 0, (total, more) -> total + more)",
    }
    for name, pattern in _CHAR_COUNT_PATTERNS.items():
        count_exprs[name] = f"regexp_count(text, {literal(pattern)})"
    count_columns = to_aliased_columns(
        **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
    )
    return _with_repeated_trigrams(tokenized_df).select(
        "doc_id", *_GROUP_KEYS, *count_columns
    )


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start offsets of word trigrams that occur more than once.

    Each trigram is packed into a long, with its hash in the high bits and its offset in the low
    bits. Sorting these is cheap and leaves few candidates. Only those are then sorted by their
    text, which rules out hash collisions and makes the result exact.
    """

    def filter_adjacent_duplicates(array_col: str, key_template: str) -> str:
        current_key, prev_key, next_key = map(
            key_template.format,
            ("x", f"get({array_col}, i - 1)", f"get({array_col}, i + 1)"),
        )
        return f"filter({array_col}, (x, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"

    column_exprs = {
        "keys": "sort_array(transform(slice(words, 3, size(words)),"
        " (third, at) -> shiftleft(xxhash64(words[at], words[at + 1], third), 32) + at))",
        "suspects": f"transform({filter_adjacent_duplicates('keys', 'shiftright({}, 32)')},"
        f" key -> int(key & {2**32 - 1}))",
        "grams": "sort_array(transform(suspects,"
        " at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS gram, at)))",
        "repeats": f"sort_array({filter_adjacent_duplicates('grams', '{}.gram')}.at)",
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df


def compute_outlier_bounds(
    signals_df: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute ``<signal>_low`` and ``<signal>_high`` per language and source from non-blank texts.

    The spread is twice the distance from the median to the nearer quartile. Unlike the
    interquartile range, it stays robust when outliers make up well over a quarter of a group.
    """
    unpivoted_df = signals_df.unpivot(
        list(_GROUP_KEYS), list(SIGNALS), "signal", "value"
    )
    sketches = stored(
        quantile_sketch.build_sketches(unpivoted_df, [*_GROUP_KEYS, "signal"], "value")
    )

    def summarize_sketches(
        sketches: DataFrame, group_cols: list[str], prefix: str
    ) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            sketches, group_cols, q1=0.25, q2=0.5, q3=0.75
        )
        stat_exprs = {
            "weight": "weight",
            "median": "q2",
            "spread": "2 * least(q3 - q2, q2 - q1)",
        }
        return quartiles.select(
            *group_cols,
            *to_aliased_columns(
                **{prefix + name: expr for name, expr in stat_exprs.items()}
            ),
        )

    language_keys = ["lang", "signal"]
    pooled_stats = summarize_sketches(
        quantile_sketch.merge_sketches(sketches, language_keys),
        language_keys,
        "pooled_",
    )
    joined_stats = join_lookup(
        summarize_sketches(sketches, [*_GROUP_KEYS, "signal"], ""),
        pooled_stats,
        language_keys,
        "source",
    )
    has_min_documents = f"weight >= {settings.min_documents}"
    effective_stats = joined_stats.withColumns(
        to_column_map(
            **{
                name: f"if({has_min_documents}, {name}, pooled_{name})"
                for name in ("median", "spread")
            }
        )
    )
    bound_exprs = {}
    for name, signal in SIGNALS.items():
        margin = f"{settings.spreads} * greatest(spread, {signal.least_spread})"
        lower_bound = f"median - {margin}" if signal.two_sided else "0d"
        bound_exprs[f"{name}_low"] = (
            f"max({lower_bound}) FILTER (WHERE signal = '{name}')"
        )
        bound_exprs[f"{name}_high"] = (
            f"max(median + {margin}) FILTER (WHERE signal = '{name}')"
        )
    return effective_stats.groupBy(*_GROUP_KEYS).agg(*to_aliased_columns(**bound_exprs))
