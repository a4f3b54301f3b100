"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The mix is a sequence of output positions (seats), one per block. A source's quotient for its nth
seat is its target divided by 2n - 1, and seats are assigned in descending quotient order. Any
contiguous range of seats is itself proportional, so each shard gets an integer quota per source.

The seed determines which blocks fill the seats. Each source's documents are shuffled into a stream
that repeats only after a full epoch. The quota takes the first blocks of that stream, and a keyed
permutation assigns them to the source's seats, so at most one document per source is truncated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from catalytics.llm.feistel import permuted
from catalytics.llm.frames import join_lookup, deduplicate_by_id, replicate_rows, stored
from catalytics.operators.joins import join_null_safe
from catalytics.operators.ordered import number_rows, running_totals


@dataclass(frozen=True)
class MixSettings:
    """Settings for the mix size (``share``, a fraction of the corpus) and the epoch limit.

    Blocks hold ``block_words`` words, or fewer if needed to reach ``min_blocks`` blocks.
    """

    share: float = 1.0
    max_epochs: int = 2
    block_words: int = 512
    min_blocks: int = 65_536
    blocks_per_shard: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class Mix:
    """A mixing plan: the word ranges sampled from a corpus and their output positions.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. ``sources`` has ``source``, ``source_size``
    and ``target``. ``quotas`` has the number of ``blocks`` per ``source`` and ``shard``. Each row
    of ``pieces`` assigns words [start, stop) of a ``doc_id`` in one ``epoch`` to a ``seat``.
    """

    docs: DataFrame
    block_words: int
    sizes: DataFrame
    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``size``, ``source_size``, source ``target`` and words ``taken`` per document."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            *to_aliased_columns(taken="sum(stop - start)")
        )
        sizes_with_targets = join_lookup(self.sizes, self.sources, ["source"], "doc_id")
        return sizes_with_targets.join(sampled_counts, "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each document once per epoch it is sampled in, with its original id and columns.

        If a source's last block ends mid-document, that copy's text is truncated there.
        """
        copies = (
            self.pieces.groupBy("doc_id", "epoch")
            .agg(*to_aliased_columns(words="max(stop)", whole="bool_or(stop = size)"))
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("words", "whole")).alias("copies"))
        )
        words_with_whitespace = F.regexp_extract_all(
            "doc.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        truncated_text = F.array_join(
            F.slice(words_with_whitespace, 1, F.col("words").cast("int")), ""
        )
        text = F.when(F.col("whole"), F.col("doc.text")).otherwise(truncated_text)
        return (
            self.docs.select("doc_id", F.struct("*").alias("doc"))
            .join(copies, "doc_id")
            .select("doc", F.inline("copies"))
            .select(F.col("doc").withField("text", text).alias("doc"))
            .select("doc.*")
        )


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code-point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), source_index % len(weights))


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> Mix:
    """Build a mixing plan for documents with ``doc_id``, ``text`` and ``source`` columns.

    ``weight`` is an expression over a table with one row per ``source`` and its ``source_size``
    in words. Targets are proportional to the weights but capped at ``max_epochs`` times the source
    size, with the excess redistributed to other sources. Targets are met to within about one block.

    A null source is treated as its own group. Null texts and texts without words are never sampled.
    Ties are broken by source name, so the mix is deterministic for a given input and seed. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")))
    sources = stored(_allocate_source_targets(sizes, weight, settings))
    target_words = _sum_word_counts(sources, "target")
    block_words = min(max(target_words // settings.min_blocks, 1), settings.block_words)

    # Round capped sources up to include their last block, the only one that may be partial.
    capacity_expr = f"source_size * {settings.max_epochs}"
    allocations = sources.withColumns(
        to_column_map(supply=f"({capacity_expr} + {block_words - 1}) div {block_words}")
    )
    adjusted_target_expr = (
        f"if(target < {capacity_expr}, target, supply * {block_words})"
    )
    allocations = allocations.withColumns(to_column_map(votes=adjusted_target_expr))
    seats = stored(
        number_rows(
            _generate_candidate_blocks(allocations),
            [F.desc("quotient"), F.asc_nulls_last("source"), "turn"],
        )
        .filter(
            F.col("position")
            <= round(_sum_word_counts(allocations, "votes") / block_words)
        )
        .selectExpr("source", "turn", "position - 1 AS seat")
        .withColumns(to_column_map(shard=f"seat div {settings.blocks_per_shard}"))
    )
    quotas = seats.groupBy("shard", "source").agg(
        *to_aliased_columns(blocks="count(*)")
    )
    source_totals = quotas.groupBy("source").agg(
        *to_aliased_columns(blocks="sum(blocks)")
    )
    block_index = permuted(
        F.col("turn"), F.col("blocks"), F.xxhash64(F.lit(settings.seed), "source")
    )
    assignments = join_lookup(seats, source_totals, ["source"], "turn").withColumn(
        "block", block_index
    )
    # Force a sort-merge join: Spark's file-based estimates are far too low for both sides.
    blocks = _blocks(sizes, block_words, settings).hint("merge")
    pieces = join_null_safe(blocks, assignments, ["source", "block"])
    pieces = pieces.select(
        "shard", "seat", "source", "doc_id", "size", "epoch", "start", "stop"
    )
    return Mix(docs, block_words, sizes, sources, quotas, pieces)


def _allocate_source_targets(
    sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by non-iterative water-filling over one row per source.

    Sorting by capacity per unit weight puts capped sources first. Each row computes the remaining
    budget per unit weight assuming all preceding sources are capped; the maximum is the true level.
    """
    window = Window.orderBy(F.try_divide("room", "weight").asc_nulls_last(), "source")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(all_rows) * float(settings.share)
    remaining_budget = budget - F.coalesce(F.sum("room").over(preceding_rows), F.lit(0))
    remaining_weight = F.sum("weight").over(all_rows) - F.coalesce(
        F.sum("weight").over(preceding_rows), F.lit(0)
    )
    level = F.coalesce(F.max("level").over(all_rows), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(
            *to_aliased_columns(
                source_size="sum(size)", room=f"sum(size) * {settings.max_epochs}"
            )
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("level", F.try_divide(remaining_budget, remaining_weight))
        .select(
            "source",
            "source_size",
            F.least("room", level * F.col("weight")).alias("target"),
        )
    )


def _sum_word_counts(sources: DataFrame, count_col: str) -> int:
    """Sum a column to the nearest word, using decimals so the result is order-independent."""
    return round(
        sources.agg(F.sum(F.col(count_col).cast("decimal(28, 6)"))).first()[0] or 0
    )


def _generate_candidate_blocks(sources: DataFrame) -> DataFrame:
    """Return one row per block that a source can supply, with its apportionment quotient."""
    candidates = replicate_rows(sources.filter("votes > 0"), "supply", "turn")
    return candidates.selectExpr("source", "turn", "votes / (2 * turn + 1) AS quotient")


def _blocks(sizes: DataFrame, block_words: int, settings: MixSettings) -> DataFrame:
    """Return each document's word range [start, stop) for each ``block`` of its source's stream."""
    hashed_docs = sizes.filter("size > 0").withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "doc_id")
    )
    block_indices = (
        f"sequence(begins div {block_words}, (begins + size - 1) div {block_words})"
    )
    return (
        running_totals(hashed_docs, ["source"], ["draw", "doc_id"], ["size"])
        .withColumns(
            to_column_map(epoch=f"explode(sequence(0, {settings.max_epochs - 1}))")
        )
        .withColumns(to_column_map(begins="epoch * total_size + running_size - size"))
        .withColumns(to_column_map(block=f"explode({block_indices})"))
        .withColumns(
            to_column_map(
                start=f"greatest(block * {block_words} - begins, 0)",
                stop=f"least((block + 1) * {block_words} - begins, size)",
            )
        )
    )
