"""Stratified random splits with exact sizes, without sorting or shuffling the rows.

Each row's key is hashed to a pseudorandom ``draw``. Each stratum's split thresholds are found by
radix selection over small histograms. Split assignment then depends only on the row itself, so it
is deterministic across partitionings and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame

from catalytics.functions.sql import any_of, literal, to_aliased_columns
from catalytics.sources.scratch import materialise

_DRAW_BITS = 60

# Threshold bits resolved per pass. Each pass collects at most 2 ** DIGIT_BITS counts per threshold.
DIGIT_BITS = 10


@dataclass
class _ThresholdSearch:
    """Search state for a threshold ``short`` rows above ``draw``, among ``contested`` candidates."""

    stratum: Any
    short: int
    draw: int = 0
    contested: int = 0

    def advance(self, histogram: Mapping[int, int], shift: int) -> None:
        """Advance past all buckets of width ``2 ** shift`` that lie entirely below the threshold."""
        for bucket in sorted(
            bucket for bucket in histogram if bucket >= self.draw >> shift
        ):
            self.draw, self.contested = bucket << shift, histogram[bucket]
            if self.contested > self.short:
                return
            self.short -= self.contested
            self.draw += 1 << shift
            if not self.short:
                return

    def contested_rows(self, shift: int) -> str:
        """Return a SQL predicate selecting the bucket that contains the threshold."""
        return f"stratum = {literal(self.stratum)} AND draw >> {shift} = {self.draw >> shift}"


def _compute_histograms(draws: DataFrame, shift: int) -> dict[Any, dict[int, int]]:
    counts_df = draws.groupBy(
        "stratum", *to_aliased_columns(bucket=f"draw >> {shift}")
    ).count()
    histograms: dict[Any, dict[int, int]] = {}
    for stratum, bucket, row_count in counts_df.collect():
        histograms.setdefault(stratum, {})[bucket] = row_count
    return histograms


def _find_thresholds(
    draws: DataFrame, fractions: Sequence[Fraction]
) -> list[_ThresholdSearch]:
    shift = _DRAW_BITS - DIGIT_BITS
    histograms = _compute_histograms(draws, shift)
    searches = unresolved = [
        _ThresholdSearch(stratum, round(sum(histogram.values()) * fraction))
        for stratum, histogram in histograms.items()
        for fraction in fractions
    ]
    while True:
        for search in unresolved:
            search.advance(histograms[search.stratum], shift)
        unresolved = [search for search in unresolved if search.short]
        if not unresolved or not shift:
            return searches
        draws = draws.filter(
            any_of(search.contested_rows(shift) for search in unresolved)
        )
        if max(search.contested for search in unresolved) <= 1 << DIGIT_BITS:
            shift = 0
        else:
            # Multiple passes remain, so materialise the candidates to avoid rescanning the source.
            draws, shift = materialise(draws), max(shift - DIGIT_BITS, 0)
        histograms = _compute_histograms(draws, shift)


def stratified_split_expr(
    df: DataFrame, key: str, stratum: str, fractions: Sequence[Fraction], seed: int
) -> str:
    """Build a SQL expression that randomly assigns rows to splits 0 to ``len(fractions)``.

    ``fractions`` are cumulative: splits 0 to i together get ``fractions[i]`` of each class, to the
    nearest row. ``key`` must be unique, and ``stratum`` a non-null, low-cardinality class label.
    """
    draw = f"(xxhash64({seed}, {key}) >>> {64 - _DRAW_BITS})"
    thresholds = _find_thresholds(
        df.select(*to_aliased_columns(stratum=stratum, draw=draw)), fractions
    )
    indicators = (
        f"int({stratum} = {literal(t.stratum)} AND {draw} >= {t.draw})"
        for t in thresholds
    )
    return f"({' + '.join(indicators) or 0})"
