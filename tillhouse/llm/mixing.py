"""Mix sources to target weights in a low-discrepancy order.

Each source's documents are reshuffled every epoch and split into blocks with a fixed word count.
Slot i of the mix maps the i-th van der Corput point through the sources' cumulative shares, and a
source's k-th slot gets its k-th block. Every contiguous range of the mix, as well as the mix as a
whole, is therefore within a few blocks of the target proportions.

Sources may have high cardinality, such as the hosts of a crawl: no step collects them in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arithmetic import ceil_div, floor_div
from tillhouse.llm.tables import select_unique_keyed_rows, deduplicate_by_key
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.operators.running import sum_preceding, with_running_aggregates
from tillhouse.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
POINTS_PER_CELL = 1024


@dataclass(frozen=True)
class MixPlan:
    """A mixing schedule and the statistics it was built from.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in words. ``sources`` has ``source``,
    ``source_size`` and ``target``. Each row of ``spans`` places ``words`` words of ``doc_id``,
    starting at ``first_word``, at word ``offset`` of ``slot`` for that document's ``epoch``. Indices
    are zero-based. Only a source's last block can be partial, and slot numbers have gaps only near
    the end.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, its source's size and target, and the words ``taken``."""
        usage_by_doc = self.spans.groupBy("doc_id").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        doc_stats = join_lookup(
            self.sizes, broadcast_if_small(self.sources), ["source"]
        )
        return doc_stats.join(usage_by_doc, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
            "first_slot",
        )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling ``pattern`` in source order, nulls last."""
    sources = docs.select("source").distinct()
    indexed_sources = with_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], place=sum_preceding(F.lit(1))
    )
    weight = F.lit([float(value) for value in pattern])[F.col("place") % len(pattern)]
    return indexed_sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Schedule ``share`` times the total word count of ``docs`` in proportion to ``weights``.

    No source is used more than ``max_epochs`` times; any shortfall is redistributed to the others
    by weight. Each source contributes its target, rounded to a whole word. The mix is deterministic
    for a given seed.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null and blank texts have size 0 and are never sampled; long texts span multiple blocks. Rows
    are deduplicated by id, keeping the greatest text; rows with a null id are ignored.
    """
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    docs = select_unique_keyed_rows(docs, "doc_id", "text", "source")
    sizes = materialize(docs.select("doc_id", "source", word_count), "document-sizes")
    sources = materialize(
        _compute_source_targets(sizes, weights, share, max_epochs), "source-targets"
    )
    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    spans = join_lookup(
        _build_blocks(sizes, quotas, block_words, seed),
        _assign_slots(quotas, block_words),
        ["source", "block"],
    )
    columns = ["slot", "offset", "source", "doc_id", "epoch", "first_word", "words"]
    return MixPlan(sizes, sources, spans.select(*columns))


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each document in full, once per epoch in which ``mix_sources`` samples from it.

    Rows are ordered by the position of their first word in the schedule.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    spans = mix_sources(docs, weights, **options).spans
    doc_starts = spans.filter(F.col("first_word") == 0).select(
        "doc_id", "slot", "offset"
    )
    doc_starts = broadcast_if_small(materialize(doc_starts, "document-uses"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(doc_starts, "doc_id")
    return rows.orderBy("slot", "offset").select("row.*")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling, with one row per source.

    Sources are sorted by capacity per unit of weight. For each cutoff, assume the sources before it
    contribute their full capacity and the rest split the remainder. Each cutoff yields a number of
    words per unit of weight, and the maximum is the water level.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    capacity = F.when(
        F.isnotnull("weight"), F.col("source_size") * max_epochs
    ).otherwise(0)
    sources = with_running_aggregates(
        join_lookup(source_sizes, positive_weights, ["source"]),
        [],
        [capacity / F.col("weight"), "source"],
        supply_before=sum_preceding(capacity),
        weight_before=sum_preceding(F.col("weight")),
    )
    word_budget, total_weight = sources.agg(
        F.sum("source_size") * share, F.sum("weight")
    ).first()
    remaining_words = F.lit(word_budget) - F.col("supply_before")
    remaining_weight = F.lit(total_weight) - F.col("weight_before")
    water_level = sources.agg(
        F.max(F.try_divide(remaining_words, remaining_weight))
    ).scalar()
    target = F.least(capacity, water_level * F.col("weight")).cast("double")
    return sources.select("source", "source_size", target.alias("target"))


def _assign_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to each ``source`` and ``block``.

    The first 2^n van der Corput points are exactly the multiples of 2^-n. With at least as many
    points as blocks, each source's interval therefore contains a point for each of its blocks.
    """
    quotas = quotas.select(
        "source", ceil_div(F.col("quota"), block_words).alias("blocks")
    )
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 1
    bits = total_blocks.bit_length()

    def scale_to_points(blocks: Column) -> Column:
        return floor_div(
            blocks.cast("decimal(18)") * F.lit(2**bits).cast("decimal(18)"),
            total_blocks,
        )

    first_block = F.col("first_block")
    intervals = with_running_aggregates(
        quotas, [], ["source"], first_block=sum_preceding(F.col("blocks"))
    )
    intervals = intervals.withColumns(
        {
            "low": scale_to_points(first_block),
            "high": scale_to_points(first_block + F.col("blocks")) - 1,
        }
    )
    cells = F.sequence(
        *[floor_div(F.col(bound), POINTS_PER_CELL) for bound in ("low", "high")]
    )
    intervals = materialize(
        intervals.withColumn("cell", F.explode(cells)), "source-intervals"
    )

    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = quotas.sparkSession.range(2**bits).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    points = points.withColumn("cell", floor_div(F.col("point"), POINTS_PER_CELL))
    in_interval = F.col("point").between(F.col("low"), F.col("high"))
    source_slots = join_lookup(
        points, broadcast_if_small(intervals), ["cell"], "inner", in_interval
    )
    source_slots = source_slots.select("source", "slot")
    return with_running_aggregates(
        source_slots, ["source"], ["slot"], block=sum_preceding(F.lit(1))
    )


def _build_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans for each ``source`` and ``block``, up to the source's quota."""
    epochs = F.sequence(F.lit(0), ceil_div(F.col("quota"), F.col("source_size")) - 1)
    doc_epochs = (
        join_lookup(
            sizes.filter("size > 0"), broadcast_if_small(quotas), ["source"], "inner"
        )
        .select("source", "doc_id", "size", "quota", F.explode(epochs).alias("epoch"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    )
    order_by = ["epoch", "lot", "doc_id"]
    doc_offsets = with_running_aggregates(
        doc_epochs, ["source"], order_by, start=sum_preceding(F.col("size"))
    )
    start = F.col("start")
    stop = F.least(F.col("start") + F.col("size"), "quota")
    blocks = F.sequence(floor_div(start, block_words), floor_div(stop - 1, block_words))
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return (
        doc_offsets.filter(start < stop)
        .withColumn("block", F.explode(blocks))
        .withColumn("offset", span_start - block_start)
        .withColumn("first_word", span_start - start)
        .withColumn("words", F.least(stop, block_start + block_words) - span_start)
    )
