"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Documents are split only if they exceed the maximum sequence length (Ding et al., 2024). The pieces
are hash-partitioned into groups of bounded size, each a representative sample of the corpus, and
each group is packed in descending size order. A piece goes into the open sequence, of any length,
with the tightest fit. If none fits, a new sequence is opened at the length with the lowest expected
cost per token. Finally, each sequence is shrunk to the cheapest length that fits its contents
(Friesen and Langston, 1986).

``pack_documents`` builds a plan from sizes alone; ``fill_sequences`` then assembles the tokens.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.llm.frames import replicate_rows, stored
from catalytics.operators.joins import join_null_safe, join_salted
from catalytics.operators.ordered import running_totals

_PLACEMENT_SCHEMA = (
    "sequence_id long, capacity long, position long,"
    " doc_id long, size long, copy long, start long, n_tokens long"
)
_PIECE_COLUMNS = ("doc_id", "size", "copy", "start")
_SEQUENCE_BITS = 32


def attention_costs(
    lengths: Iterable[int], break_even: int = 49_152
) -> dict[int, float]:
    """Return the cost of each length, assuming attention doubles the cost at ``break_even``."""
    return {length: length * (1 + length / break_even) for length in lengths}


def pack_documents(
    docs: DataFrame,
    token_count: Column,
    costs: Mapping[int, float],
    pieces_per_group: int = 10_000,
) -> DataFrame:
    """Return a packing plan with one row per document piece.

    Each row places ``n_tokens`` tokens of ``doc_id``, beginning at ``start``, at ``position`` in
    sequence ``sequence_id`` of length ``capacity``. ``token_count`` gives each document's size, and
    ``costs`` maps each allowed sequence length to its cost.

    Documents with a null or zero size are skipped. All other rows are packed, including those with
    a null id. Rows with the same id are distinguished by ``size``, and ``copy`` numbers those with
    the same id and size. Ties are broken by id, so the plan is deterministic. Other columns are
    ignored.
    """
    max_length = max(costs)
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long"), token_count.cast("long").alias("size")
        )
    )
    sizes = sizes.filter("size > 0")
    n_pieces = sizes.agg(F.sum(F.ceil(F.col("size") / max_length))).first()[0] or 1
    n_groups = math.ceil(n_pieces / pieces_per_group)

    def pack_group(pieces: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in _PIECE_COLUMNS]
        pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
        bin_ids, positions, capacities = pack_best_fit(
            pieces["n_tokens"].to_pylist(), costs
        )
        base_id = pieces["group"][0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {
                "sequence_id": [base_id + bin_id for bin_id in bin_ids],
                "capacity": [capacities[bin_id] for bin_id in bin_ids],
                "position": positions,
                **{name: pieces[name] for name in (*_PIECE_COLUMNS, "n_tokens")},
            }
        )

    return (
        replicate_rows(sizes.groupBy("doc_id", "size").count(), "count", "copy")
        .withColumns(
            to_column_map(start=f"explode(sequence(0L, size - 1, {max_length}L))")
        )
        .selectExpr(
            *_PIECE_COLUMNS,
            f"least(size - start, {max_length}) AS n_tokens",
            f"pmod(xxhash64(doc_id, size, copy, start), {n_groups}) AS group",
        )
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def fill_sequences(
    docs: DataFrame,
    token_ids: Column,
    placements: DataFrame,
    max_length: int,
    pad_id: int,
) -> DataFrame:
    """Return one row per planned ``sequence_id``, with ``input_ids`` padded to ``capacity``.

    ``placements`` is the output of ``pack_documents`` for the same documents, and ``max_length`` is
    its maximum allowed length. ``token_ids`` must encode ``text`` into the tokens counted for that
    plan. ``positions`` holds the start offset of each piece in ``doc_ids``, for attention masking,
    and padding starts at ``n_tokens``. Nulls and duplicate ids are handled as in the plan, and
    identical rows are tokenized once.
    """
    texts = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "text").count()
    slice_expr = f"start -> named_struct('start', start, 'piece', slice(ids, int(start) + 1, {max_length}))"
    pieces = stored(
        texts.select(
            "doc_id",
            "count",
            F.sha2("text", 256).alias("digest"),
            token_ids.alias("ids"),
        )
        .withColumns(to_column_map(size="bigint(size(ids))"))
        .filter("size > 0")
        .selectExpr(
            "*",
            f"inline(transform(sequence(0L, size - 1, {max_length}L), {slice_expr}))",
        )
        .drop("ids")
    )
    placements_with_digests = stored(
        join_null_safe(
            placements, _get_copy_digests(pieces), ["doc_id", "size", "copy"]
        )
    )
    join_keys = ["doc_id", "digest", "start"]
    padding = f"array_repeat({pad_id}, int(capacity - n_tokens))"
    return (
        join_salted(
            placements_with_digests,
            pieces.select(*join_keys, "piece"),
            join_keys,
            "sequence_id",
        )
        .groupBy("sequence_id", "capacity")
        .agg(
            *to_aliased_columns(
                n_tokens="sum(n_tokens)",
                held="sort_array(collect_list(struct(position, doc_id, piece)))",
            )
        )
        .withColumns(
            to_column_map(
                doc_ids="held.doc_id",
                positions="held.position",
                input_ids=f"flatten(held.piece) || {padding}",
            )
        )
        .drop("held")
    )


def _get_copy_digests(pieces: DataFrame) -> DataFrame:
    """Map each ``copy`` index to a text ``digest`` among rows with the same id and size."""
    texts = pieces.filter("start = 0").select("doc_id", "size", "digest", "count")
    running_counts = running_totals(texts, ["doc_id", "size"], ["digest"], ["count"])
    return replicate_rows(running_counts, "count", "copy").selectExpr(
        "doc_id", "size", "digest", "running_count - count + copy AS copy"
    )


def summarize_sequences(placements: DataFrame) -> DataFrame:
    """Return the sequence count, token count and padding fraction for each length in use."""
    sequences = placements.groupBy("sequence_id", "capacity").agg(
        F.sum("n_tokens").alias("filled")
    )
    return sequences.groupBy("capacity").agg(
        F.count("*").alias("n_sequences"),
        F.sum("filled").alias("n_tokens"),
        (1 - F.sum("filled") / F.sum("capacity")).alias("padding"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack sizes given in descending order. Return item bins, item positions and bin capacities."""
    lengths = sorted(costs)
    prefix_sums = [0, *accumulate(sizes)]

    def estimate_cost_per_token(length: int, index: int) -> float:
        """Estimate cost per token from the consecutive items starting at ``index`` that fit."""
        n_tokens = (
            prefix_sums[bisect_right(prefix_sums, prefix_sums[index] + length) - 1]
            - prefix_sums[index]
        )
        return costs[length] / n_tokens if n_tokens else math.inf

    bin_ids = []
    positions = []
    bin_loads = []
    open_bins = []
    for index, size in enumerate(sizes):
        best_fit_index = bisect_left(open_bins, (size,))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = min(
                (estimate_cost_per_token(length, index), length) for length in lengths
            )[1]
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        positions.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min(lengths[bisect_left(lengths, load) :], key=costs.get) for load in bin_loads
    ]
    return bin_ids, positions, capacities
