"""Mix data sources to target weights, using only built-in Spark functions.

Each source's tokens (words, in this module) are concatenated and split into fixed-length blocks.
The number of slots each source fills is sampled per output shard. A source's slots, numbered across
all shards, are mapped to block indexes by a pseudorandom permutation that changes every epoch, then
joined to the blocks on that index. Only positions are shuffled until the text is requested.

Rows are deduplicated on id, source and text; other rows that share an id are separate documents.
A null id or source is treated as a regular value, and null or blank text has no tokens.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicferry.llm.frames import (
    WORD_PATTERN,
    document_key,
    repeat_rows,
    get_shuffle_partitions,
    with_running_total,
    word_count,
)
from topicferry.operators.lookup import lookup_join
from topicferry.paths import checkpointed

_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    ``sources`` lists each ``source`` with its ``source_size``, ``weight`` and ``target`` in tokens.
    ``segments`` describes the contents of each ``shard`` and ``slot``: ``length`` tokens from
    document ``key``, read from token offset ``start`` and placed at ``position`` in the slot. It
    also records the ``source``, ``block`` and ``epoch``.
    """

    sources: DataFrame
    segments: DataFrame
    _sizes: DataFrame
    _rows: DataFrame
    _id_col: str
    _text_col: str

    def usage(self) -> DataFrame:
        """Return per-document id, ``size``, ``source_size``, ``target``, ``taken``, ``source``."""
        tokens_used = self.segments.groupBy("key").agg(F.sum("length").alias("taken"))
        sources = self.sources.withColumn("pool", F.struct("source"))
        documents = self._sizes.join(tokens_used, "key", "left")
        return lookup_join(documents, sources, ["pool"], spread_by="key").select(
            F.col("key.id").alias(self._id_col),
            *("size", "source_size", "target"),
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input document once for every epoch that samples it.

        If an epoch samples only some of a document's blocks, the text keeps only their words.
        """
        spans = F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans")
        is_complete = (F.sum("length") == F.max("size")).alias("whole")
        sampled_spans = self.segments.groupBy("key", "epoch").agg(spans, is_complete)
        text = F.col("row")[self._text_col]

        def extract_spans(words: Column) -> Column:
            parts = F.transform(
                "spans", lambda span: F.slice(words, span.start + 1, span.length)
            )
            return F.array_join(F.flatten(parts), "")

        words_with_whitespace = F.regexp_extract_all(
            text, F.lit(rf"{WORD_PATTERN}\s*"), 0
        )
        sampled_text = F.when(F.col("whole"), text).otherwise(
            _evaluate_once(words_with_whitespace, extract_spans)
        )
        row = F.col("row").withField(self._text_col, sampled_text)
        return (
            self._rows.join(sampled_spans, "key")
            .select(row.alias("row"))
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return one row per output block, with ``shard``, ``slot``, ``source`` and ``tokens``."""
        segment = F.struct("shard", "slot", "source", "position", "start", "length")
        doc_segments = self.segments.groupBy("key").agg(
            F.collect_list(segment).alias("wanted")
        )

        def attach_tokens(words: Column) -> Column:
            return F.transform(
                "wanted",
                lambda seg: seg.withField(
                    "tokens", F.slice(words, seg.start + 1, seg.length)
                ),
            )

        words = F.regexp_extract_all(
            F.col("row")[self._text_col], F.lit(WORD_PATTERN), 0
        )
        segment_tokens = self._rows.join(doc_segments, "key").select(
            F.inline(_evaluate_once(words, attach_tokens))
        )
        sorted_segments = F.sort_array(F.collect_list(F.struct("position", "tokens")))
        tokens = F.flatten(sorted_segments["tokens"]).alias("tokens")
        return segment_tokens.groupBy("shard", "slot", "source").agg(tokens)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_length: int = 1024,
    blocks_per_shard: int = 8192,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> Mix:
    """Deterministically sample a mix of ``total_share`` times the corpus's token count.

    ``weight`` is evaluated on one row per source, with the columns ``source`` and ``source_size``.
    Use ``named_weights``, ``cyclic_weights`` or an expression like ``pow(source_size, 0.5)``.
    Sources with a null or non-positive weight are excluded. No token is used more than
    ``max_epochs`` times; a capped source's shortfall is redistributed to the others by weight.

    Each source contributes exactly its rounded target, so a block is shorter than ``block_length``
    only at the end of an epoch or when the target is reached. Empty input produces an empty mix.
    """
    if min(max_epochs, block_length, blocks_per_shard) < 1 or total_share < 0:
        raise ValueError(
            "Epochs, block length and shard size must be positive; no share negative."
        )
    key = document_key(docs, id_col, source_col, text_col)
    # Wrapping the source in a struct makes joins null-safe, so a null source needs no special case.
    source_key = F.struct(F.col(source_col).cast("string").alias("source")).alias(
        "pool"
    )
    sizes = checkpointed(
        docs.select(key, source_key, word_count(text_col).alias("size")).distinct()
    )

    sources = checkpointed(_with_targets(sizes, weight, total_share, max_epochs))
    quotas = sources.selectExpr(
        "struct(source) as pool", "source_size", "cast(round(target) as long) as quota"
    ).filter("quota > 0")
    shard_counts = _draw_shard_counts(quotas, block_length, blocks_per_shard, seed)
    # Force a sort-merge join: Spark would size the slots from the few source rows and broadcast them.
    slots = _assign_blocks_to_slots(shard_counts, block_length, seed).hint("merge")
    segments = (
        slots.join(_split_into_blocks(sizes, block_length, seed), ["pool", "block"])
        .filter("position < room")
        .selectExpr(
            *(
                "shard",
                "slot",
                "pool.source",
                "epoch",
                "block",
                "position",
                "key",
                "size",
                "start",
            ),
            "least(length, room - position) as length",
        )
    )
    deduplicated_docs = docs.select(key, F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return Mix(sources, segments, sizes, deduplicated_docs, id_col, text_col)


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``size`` - 1, row by row.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs up the
    indexes, and a hash of the pair determines whether they are swapped.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, size) - position, size)
        should_swap = F.xxhash64(round_key, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    round_keys = F.transform(rounds, lambda round_number: F.xxhash64(key, round_number))
    return F.aggregate(round_keys, index.cast("long"), swap_or_not)


def _with_targets(
    sizes: DataFrame, weight: Column, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: equal tokens per unit weight, up to each source's cap.

    Sources reach their caps in order of cap / weight. Each source's candidate level assumes that
    only the preceding sources are capped. Candidates never exceed the true level and one equals it,
    so the maximum is used.
    """
    totals = sizes.groupBy("pool.source").agg(F.sum("size").alias("source_size"))
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    sources = totals.withColumn("weight", clamped_weight).withColumn("cap", cap)

    cap_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.coalesce(F.sum("cap").over(preceding_window), F.lit(0.0))
    remaining = F.sum("source_size").over(full_window) * total_share - allocated
    reverse_window = Window.orderBy(
        F.try_divide("cap", "weight").desc(), F.desc("source")
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining, F.sum("weight").over(reverse_window))
    )
    target = F.least("cap", F.col("weight") * F.max("level").over(full_window))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _draw_shard_counts(
    quotas: DataFrame, block_length: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample the ``count`` of blocks that each ``shard`` takes from each source.

    The draw is multinomial, conditioned on every source meeting its quota across all shards. Each
    source is expanded to one row per required block, and a permutation assigns the rows to shards.
    """
    full_epoch_blocks = (
        f"quota div source_size * {_block_count('source_size', block_length)}"
    )
    partial_epoch_blocks = _block_count("quota % source_size", block_length)
    block_counts = quotas.withColumn(
        "tickets", F.expr(f"{full_epoch_blocks} + {partial_epoch_blocks}")
    )
    block_offsets = block_counts.selectExpr(
        "*",
        "sum(tickets) over (order by pool) - tickets as first_ticket",
        "sum(tickets) over () as all_tickets",
    )
    blocks = repeat_rows(block_offsets, "tickets", "ticket")
    position = permute_index(
        F.col("first_ticket") + F.col("ticket"), F.col("all_tickets"), F.lit(seed)
    )
    shard = F.expr(f"place div {blocks_per_shard}").alias("shard")
    return blocks.withColumn("place", position).groupBy(*quotas.columns, shard).count()


def _assign_blocks_to_slots(
    shard_counts: DataFrame, block_length: int, seed: int
) -> DataFrame:
    """Assign a ``block`` to each ``shard`` and ``slot``, with the remaining token quota as ``room``.

    A source's final partial block stays last in each epoch, so every slot's token offset is known.
    """
    blocks_per_epoch = _block_count("source_size", block_length)
    draws = (
        shard_counts.selectExpr(
            "*", "sum(count) over (partition by pool order by shard) as drawn"
        )
        .repartition(get_shuffle_partitions(shard_counts), "shard")
        .selectExpr("*", "explode(sequence(drawn - count, drawn - 1)) as draw")
        .selectExpr(
            "*",
            f"draw div {blocks_per_epoch} as epoch",
            f"draw % {blocks_per_epoch} as turn",
        )
    )
    index_in_epoch = F.col("turn")
    full_blocks = F.expr(f"source_size div {block_length}")
    permuted = permute_index(
        index_in_epoch, full_blocks, F.xxhash64(F.lit(seed), "pool", "epoch")
    )
    sort_hash = F.xxhash64(F.lit(seed), "pool", "draw")
    shard_window = Window.partitionBy("shard").orderBy(sort_hash, "pool", "draw")
    return draws.select(
        *("pool", "shard", "epoch"),
        (F.row_number().over(shard_window) - 1).alias("slot"),
        F.when(index_in_epoch < full_blocks, permuted)
        .otherwise(index_in_epoch)
        .alias("block"),
        F.expr(f"quota - epoch * source_size - turn * {block_length}").alias("room"),
    )


def _split_into_blocks(sizes: DataFrame, block_length: int, seed: int) -> DataFrame:
    """Split documents at their source's block boundaries, one row per document and ``block``."""
    doc_offsets = with_running_total(
        sizes.filter("size > 0"), "pool", ["key"], F.col("size"), seed
    )
    block_range = (
        f"sequence(before div {block_length}, (before + size - 1) div {block_length})"
    )
    return (
        doc_offsets.selectExpr("*", f"explode({block_range}) as block")
        .selectExpr(
            *("pool", "block", "key", "size"),
            f"greatest(before - block * {block_length}, 0) as position",
            f"greatest(block * {block_length} - before, 0) as start",
        )
        .selectExpr("*", f"least(size - start, {block_length} - position) as length")
    )


def _block_count(token_count_expr: str, block_length: int) -> str:
    return f"(({token_count_expr} + {block_length - 1}) div {block_length})"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element in nested lambdas."""
    return F.transform(F.array(value), func)[0]
