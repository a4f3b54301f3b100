"""Parallel reader for CSV files of any size whose quoted fields contain line breaks.

Spark's multiline CSV reader uses one task per file, since a task starting mid-file cannot know
whether it is inside quotes. However, each line either preserves the quote state, toggles it, or
resets it to a fixed value. The same holds for a block of lines, so one summary row per block is
enough to derive every block's initial state. Results do not depend on block boundaries.

Only the line numbers of lines containing a quote are sorted. Only the lines of multiline records
are shuffled, provided their line numbers are few enough to broadcast.

A quote opens a quoted field only at the start of a field. If it is not closed before a comma or
line end within ``MAX_RECORD_LINES`` lines, it is treated as a literal character and each of those
lines becomes a separate record.
"""

from pyspark.sql import DataFrame

from catalytics.functions.parsing import QUOTED_CONTENT_PATTERN
from catalytics.functions.sql import to_column_map, literal, to_aliased_columns
from catalytics.operators.joins import broadcast_if_small
from catalytics.sources.scratch import materialise

BLOCK_KEYS = ["file_path", "block"]
MAX_RECORD_LINES = 10_000

# Broadcast row limits for block summaries (about 1 KB each) and line number pairs.
BROADCAST_BLOCKS = 20_000
BROADCAST_LINES = 1_000_000

_HAS_QUOTE = """contains(value, '"')"""
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT_PATTERN}\z'
)
_IS_BLANK = "value IN ('', char(13))"


def summarise_blocks(lines: DataFrame) -> DataFrame:
    """Return one summary row per block, with the state carried over from preceding blocks.

    ``lines`` has ``file_path``, the ``block`` within the file, a ``counter`` that is consecutive
    within the block, and the line's ``value``. The result has ``shift`` (the offset from counter to
    global line number), ``begins_open`` (the block starts inside quotes), ``opens_any`` (one of its
    lines leaves a quote open) and the file's ``first_line``.
    """
    aggregations = to_aliased_columns(
        size="count(*)",
        highest="max(counter)",
        opens_any="bool_or(opens)",
        settled="max(if(opens = stays_open, struct(counter, opens), NULL))",
        flips="collect_list(if(opens AND NOT stays_open, counter, NULL))",
        first_line=f"min_by(value, if({_IS_BLANK}, NULL, counter))",
    )
    file_window = "PARTITION BY file_path ORDER BY block"
    blocks = (
        _classify_lines(lines)
        .groupBy(*BLOCK_KEYS)
        .agg(*aggregations)
        .withColumns(
            to_column_map(
                flips="size(filter(flips, at -> at > coalesce(settled.counter, -1)))",
                shift="sum(size) OVER (ORDER BY file_path, block) - highest",
            )
        )
    )
    return _with_quote_state(
        blocks, "flips", "settled.opens", "false", file_window
    ).selectExpr(
        *BLOCK_KEYS,
        "shift",
        "begins_open",
        "opens_any",
        f"{_strip_trailing_cr(f'first(first_line, true) OVER ({file_window})')} AS first_line",
    )


def assemble_records(
    lines: DataFrame, blocks: DataFrame, n_blocks: int, any_open: bool
) -> DataFrame:
    """Assemble lines into CSV records using the block summaries, dropping blank records.

    Each ``record`` carries the file, block and ``counter`` of its first line, and that block's
    ``layout``. If no block opens a multiline quote, every line is a separate record.
    """
    blocks = broadcast_if_small(blocks, n_blocks, BROADCAST_BLOCKS)
    numbered_lines = lines.join(blocks, BLOCK_KEYS).withColumns(
        to_column_map(counter="counter + shift")
    )
    records = numbered_lines.select(*BLOCK_KEYS, "counter", "layout", "value")
    if any_open:
        line_lookup = materialise(_find_multiline_record_lines(numbered_lines))
        line_lookup = broadcast_if_small(
            line_lookup, line_lookup.count(), BROADCAST_LINES
        )
        first_line_aggs = {
            name: f"min_by({name}, counter)"
            for name in (*BLOCK_KEYS, "counter", "layout")
        }
        text = "array_join(sort_array(collect_list(struct(counter, value))).value, char(10))"
        assembled = (
            records.join(line_lookup, "counter")
            .groupBy("start")
            .agg(*to_aliased_columns(**first_line_aggs, value=text))
        )
        records = records.join(line_lookup, "counter", "anti").unionByName(
            assembled.drop("start")
        )
    return records.filter(f"NOT {_IS_BLANK}").select(
        *BLOCK_KEYS,
        "counter",
        "layout",
        *to_aliased_columns(record=_strip_trailing_cr("value")),
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record (``counter``) to the record's first line (``start``)."""
    block_window = "PARTITION BY file_path, block ORDER BY counter"
    quoted_lines = _classify_lines(lines.filter(_HAS_QUOTE)).selectExpr(
        *BLOCK_KEYS,
        "counter",
        "opens",
        "stays_open",
        "breaks_off",
        "begins_open AS block_open",
    )
    toggle_expr = "int(opens AND NOT stays_open)"
    reset_expr = "if(opens = stays_open, opens, NULL)"
    boundaries = (
        _with_quote_state(
            quoted_lines, toggle_expr, reset_expr, "block_open", block_window
        )
        .withColumns(to_column_map(closes="begins_open AND NOT breaks_off"))
        .filter("if(closes, NOT stays_open, opens)")
    )
    # Pair each closing line with the preceding opening line. Boundaries with no match in their own
    # block (at most two per block) are paired in one extra window partition per file.
    matching_line = f"if(closes, lag(counter) OVER ({block_window}), lead(counter) OVER ({block_window}))"
    start_line = "lag(counter) OVER (PARTITION BY file_path, venue ORDER BY counter)"
    return (
        boundaries.selectExpr(
            "file_path",
            "counter",
            "closes",
            f"nvl2({matching_line}, block, -1) AS venue",
        )
        .withColumns(to_column_map(start=start_line))
        .filter(f"closes AND counter - start < {MAX_RECORD_LINES}")
        .selectExpr("start", "explode(sequence(start, counter)) AS counter")
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Add flags describing each line's quote state transition.

    ``opens`` and ``stays_open`` indicate whether the line ends inside quotes when it starts outside
    or inside them, respectively. ``breaks_off`` is true if the quote that would close an open field
    appears mid-field, in which case the line starts a new record.
    """

    def build_match_expr(pattern: str) -> str:
        anchored = literal(rf"\A{pattern}")
        return f"({_HAS_QUOTE} AND rlike(value, {anchored}))"

    record_continues = build_match_expr(
        rf'{QUOTED_CONTENT_PATTERN}(?:\z|",{_UNCLOSED_QUOTE_PATTERN})'
    )
    return lines.withColumns(
        to_column_map(
            opens=build_match_expr(_UNCLOSED_QUOTE_PATTERN),
            breaks_off=build_match_expr(rf'{QUOTED_CONTENT_PATTERN}"(?!,|\r?\z)'),
        )
    ).withColumns(
        to_column_map(
            stays_open=f"if(breaks_off, opens, NOT {_HAS_QUOTE} OR {record_continues})"
        )
    )


def _with_quote_state(
    rows: DataFrame, flips: str, settled: str, initial_state: str, window_spec: str
) -> DataFrame:
    """Add ``begins_open``: the quote state before each row, from the last reset and later toggles."""
    base_state = f"last(int({settled}) - flipped, true) OVER ({_preceding_rows_window(window_spec)})"
    return rows.withColumns(
        to_column_map(
            flipped=f"coalesce(sum({flips}) OVER ({_preceding_rows_window(window_spec)}), 0)"
        )
    ).withColumns(
        to_column_map(
            begins_open=f"(coalesce({base_state}, int({initial_state})) + flipped) % 2 = 1"
        )
    )


def _preceding_rows_window(window_spec: str) -> str:
    return f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _strip_trailing_cr(text: str) -> str:
    return f"if(endswith({text}, char(13)), left({text}, length({text}) - 1), {text})"
