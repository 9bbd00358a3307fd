"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

This is a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast Similarity Search in Large
Dictionaries", 2007). Two aligned lines within k edits of each other are equal except in k slots,
where each has a character or a gap. Deleting the slots yields the same variant for both. A variant
key includes the slot positions, so all lines that share a key are within k edits of each other, and
each only needs to be compared with the earliest.

A line of n characters has about (2n)^k variants, and nearly all of them match nothing. Variants are
therefore generated coarse to fine: a whole window around each slot is deleted first, and a window
is split only if another line shares its variant, down to single characters. Lines that share a
fine variant also share all the coarser ones, so this pruning loses no matches.

The same join supports word-level edits by representing each line as an array of words.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arithmetic import floor_div
from tillhouse.llm.tables import select_unique_keyed_rows, deduplicate_by_key
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.storage.scratch import Workspace, materialize

LINE_KEY_COLUMNS = ["doc_id", "line_no"]
EARLIER_LINE_KEY_COLUMNS = ["earlier_doc_id", "earlier_line_no"]
# Fewer variants remain after each level, so the fan-out can grow from one level to the next.
FIRST_FAN_OUT, FAN_OUT_GROWTH = 8, 4
# Below MIN_WORDS, a single edit changes a line's meaning. Writing systems without spaces have few
# words even in a paragraph, so long lines are also detected by character count.
MIN_WORDS, MIN_CHARACTERS = 5, 40
WHITESPACE = " \t\n\v\f\r"


class Slot(NamedTuple):
    """An alignment window containing one edit. ``gap`` is 1 if the line has a gap at that edit."""

    start: Column
    stop: Column
    gap: Column

    def part(self, index: Column | int, num_parts: Column | int) -> "Slot":
        width = self.stop - self.start
        start, stop = (
            self.start + floor_div(width * bound, num_parts)
            for bound in (index, index + 1)
        )
        return Slot(start, stop, self.gap)


class EditUnit(NamedTuple):
    """An edit granularity: how to tokenize lines, slice them, and encode tokens as characters."""

    read: Callable[[DataFrame], DataFrame]
    cut: Callable[[str, Column, Column], Column]
    spelt: Callable[[Column, Column], tuple[Column, Column]]


def repeated_lines(
    docs: DataFrame, max_edits: int = 1, by_words: bool = False
) -> DataFrame:
    """Return the lines within Levenshtein distance ``max_edits`` of an earlier line.

    Lines are split on ``\\n``, numbered from 0 and ordered by ``doc_id`` and ``line_no``. The result
    has these two columns, the ``earlier_doc_id`` and ``earlier_line_no`` of a match, and its
    ``distance`` in code points. The earlier line may itself be a duplicate.

    With ``by_words``, the word-level distance is used if it is smaller, so lines also match when a
    whole word is substituted, inserted or deleted. Lines with fewer than ``MIN_WORDS`` words then
    match only exactly, or by code point distance if they have at least ``MIN_CHARACTERS``.

    Blank lines and null texts are never duplicates, and long lines are not truncated. Rows are
    deduplicated by id, keeping the greatest text; rows with a null id are ignored.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    docs = select_unique_keyed_rows(docs, "doc_id", "text")
    slot_choices = _coarsest_slots(max_edits)
    units = {"character_keys": CHARACTER_UNIT} | (
        {"word_keys": WORD_UNIT} if by_words else {}
    )
    digest = F.unhex(F.left(F.sha2("line", 256), F.lit(32))).alias("digest")
    keyed_lines = _with_variant_keys(
        _explode_lines(docs).select("*", digest), slot_choices, by_words
    )
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.store(
            keyed_lines.select(*LINE_KEY_COLUMNS, "digest", *units), "line-keys"
        )
        lines = workspace.replace(
            lines, _with_first_occurrence(lines, "digest").drop("digest"), "line-keys"
        )
        duplicates = (
            lines.filter(_is_later_occurrence())
            .drop(*units)
            .withColumn("distance", F.lit(0))
        )
        if max_edits:
            unique_lines = lines.filter(~_is_later_occurrence())
            shared_by_unit = {}
            for keys_col, unit in units.items():
                variants = unique_lines.select(
                    *LINE_KEY_COLUMNS, F.posexplode(keys_col).alias("choice", "key")
                )
                shared_by_unit[unit] = workspace.store(
                    _filter_shared_variants(variants, workspace), "shared-variants"
                )
            line_keys = (
                reduce(DataFrame.union, shared_by_unit.values())
                .select(*LINE_KEY_COLUMNS)
                .distinct()
            )
            candidates = workspace.store(
                _lookup_lines(docs, workspace.store(line_keys, "places")), "line-texts"
            )
            slots = F.array(*map(_pack_slots, slot_choices))[F.col("choice")]
            matches = []
            for unit, variants in shared_by_unit.items():
                coarse = join_lookup(variants, candidates, LINE_KEY_COLUMNS, "inner")
                coarse = unit.read(coarse).withColumn("slots", slots)
                refined = _refine_variants(
                    coarse, candidates, max_edits, unit, workspace
                )
                matches.append(
                    _verify_matches(refined, unit.read(candidates), max_edits, unit)
                )
            earliest_match = F.min(
                F.struct(*EARLIER_LINE_KEY_COLUMNS, "distance")
            ).alias("match")
            near_duplicates = (
                reduce(DataFrame.union, matches)
                .groupBy(*LINE_KEY_COLUMNS)
                .agg(earliest_match)
            )
            duplicates = duplicates.union(
                near_duplicates.select(*LINE_KEY_COLUMNS, "match.*")
            )
        return workspace.keep(workspace.store(duplicates, "repeated-lines"))


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    keep_emptied: bool = True,
    removed: str | None = None,
    by_words: bool = False,
) -> DataFrame:
    """Return one row per document id, with its ``repeated_lines`` removed from ``text``.

    A document that loses every non-blank line is left blank, or dropped if ``keep_emptied`` is
    false. Null texts and other columns are unchanged. If ``removed`` names a column, it is set to
    the removed line numbers.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    line_numbers = F.sort_array(F.collect_list("line_no")).alias("gone")
    removed_by_doc = (
        repeated_lines(docs, max_edits, by_words).groupBy("doc_id").agg(line_numbers)
    )
    removed_by_doc = broadcast_if_small(materialize(removed_by_doc, "removed-lines"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(
        removed_by_doc, "doc_id", "left"
    )

    lines = F.col("lines")
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    deduped_text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    row = F.col("row").withField("text", F.coalesce(deduped_text, F.col("row.text")))
    if removed:
        row = row.withField(removed, F.coalesce("gone", F.array()))
    rows = rows.withColumn(
        "lines", F.when(F.isnotnull("gone"), F.split("row.text", "\n"))
    )
    # The explode blocks pushdown of the filter below, which would make Spark build the text twice.
    rows = rows.select("gone", F.explode(F.array(row)).alias("row"))
    if not keep_emptied:
        rows = rows.filter(F.isnull("gone") | _has_content("row.text"))
    return rows.select("row.*")


def _has_content(text: str) -> Column:
    return F.ltrim(text, F.lit(WHITESPACE)) != ""


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(_has_content("line")).withColumn(
        "length", F.length("line").cast("long")
    )


def _lookup_lines(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the text of each distinct line in the materialized ``line_keys``."""
    matched_docs = docs.join(
        broadcast_if_small(line_keys.select("doc_id")), "doc_id", "left_semi"
    )
    return _explode_lines(matched_docs).join(
        broadcast_if_small(line_keys.select(*LINE_KEY_COLUMNS)),
        LINE_KEY_COLUMNS,
        "left_semi",
    )


def _coarsest_slots(max_edits: int) -> list[list[Slot]]:
    """List all assignments of slots to ``max_edits + 1`` windows; each leaves a window unedited."""
    choices = []
    for gaps in product((0, 1), repeat=max_edits):
        full_slots = [
            Slot(F.lit(0), F.col("length") + sum(gaps), F.lit(gap)) for gap in gaps
        ]
        for windows in combinations_with_replacement(range(max_edits + 1), max_edits):
            choices.append(
                [slot.part(i, max_edits + 1) for slot, i in zip(full_slots, windows)]
            )
    return choices


def _with_variant_keys(
    lines: DataFrame, slot_choices: list[list[Slot]], by_words: bool
) -> DataFrame:
    """Add the coarsest variant keys, which are null for lines that may only match exactly."""

    def build_keys(unit: EditUnit) -> Column:
        return F.array(*[_variant_key(slots, unit) for slots in slot_choices])

    lines = lines.withColumn("character_keys", build_keys(CHARACTER_UNIT))
    if not by_words:
        return lines
    lines = WORD_UNIT.read(
        lines.withColumn("is_long", F.col("length") >= MIN_CHARACTERS)
    )
    has_min_words = F.col("length") >= MIN_WORDS
    return lines.withColumns(
        {
            "character_keys": F.when(
                has_min_words | F.col("is_long"), F.col("character_keys")
            ),
            "word_keys": F.when(has_min_words, build_keys(WORD_UNIT)),
        }
    )


def _variant_key(slots: Sequence[Slot], unit: EditUnit) -> Column:
    """Hash the window positions together with the parts of ``line`` outside the windows."""
    parts, prev_stop, gaps = [], F.lit(0), F.lit(0)
    for slot in slots:
        parts += [
            unit.cut("line", prev_stop - gaps, slot.start - prev_stop),
            slot.start,
            slot.stop,
        ]
        prev_stop, gaps = slot.stop, gaps + slot.gap
    suffix = unit.cut("line", prev_stop - gaps, F.col("length"))
    return F.xxhash64(*parts, suffix, F.col("length") + gaps)


def _refine_variants(
    coarse: DataFrame,
    line_texts: DataFrame,
    max_edits: int,
    unit: EditUnit,
    workspace: Workspace,
) -> DataFrame:
    """Repeatedly split the windows of shared variants until each covers one character or word."""
    fan_out = FIRST_FAN_OUT
    while True:
        refined = _split_windows(
            coarse, max_edits, unit, max(2, round(fan_out ** (1 / max_edits)))
        )
        variants = workspace.store(refined, "variants")
        shared = workspace.replace(
            variants, _filter_shared_variants(variants, workspace), "shared-variants"
        )
        if shared.filter(
            F.exists("slots", lambda slot: slot.stop - slot.start > 1)
        ).isEmpty():
            return shared
        coarse = unit.read(line_texts).join(
            broadcast_if_small(shared.drop("key")), LINE_KEY_COLUMNS
        )
        fan_out *= FAN_OUT_GROWTH


def _split_windows(
    variants: DataFrame, max_edits: int, unit: EditUnit, max_parts: int
) -> DataFrame:
    """Split each window and return a variant for every validly ordered combination of parts."""
    refined_slots = []
    for index, slot in enumerate(_unpack_slots(max_edits)):
        num_parts = F.least(slot.stop - slot.start, F.lit(max_parts))
        part_index = F.explode(
            F.when(num_parts > 0, F.sequence(F.lit(0), num_parts - 1))
        )
        variants = variants.withColumn(f"part_{index}", part_index)
        refined_slots.append(slot.part(F.col(f"part_{index}"), num_parts))
    variants = variants.withColumn("slots", _pack_slots(refined_slots))
    for left, right in pairwise(_unpack_slots(max_edits)):
        variants = variants.filter(
            (left.start <= right.start) & (left.start + 1 < right.stop)
        )
    return variants.select(
        *LINE_KEY_COLUMNS,
        "slots",
        _variant_key(_unpack_slots(max_edits), unit).alias("key"),
    )


def _filter_shared_variants(variants: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep the variants whose ``key`` is shared by more than one line."""
    is_shared = (F.min("doc_id") < F.max("doc_id")) | (
        F.min("line_no") < F.max("line_no")
    )
    shared_keys = (
        variants.groupBy("key")
        .agg(is_shared.alias("several"))
        .filter("several")
        .select("key")
    )
    return variants.join(
        broadcast_if_small(workspace.store(shared_keys, "shared-keys")),
        "key",
        "left_semi",
    )


def _with_first_occurrence(df: DataFrame, key: str) -> DataFrame:
    earliest = (
        df.groupBy(key)
        .agg(F.min(F.struct(*LINE_KEY_COLUMNS)).alias("place"))
        .select(key, "place.*")
    )
    return join_lookup(
        df, earliest.toDF(key, *EARLIER_LINE_KEY_COLUMNS), [key], "inner"
    )


def _is_later_occurrence() -> Column:
    return F.expr("doc_id != earlier_doc_id OR line_no != earlier_line_no")


def _verify_matches(
    variants: DataFrame, line_texts: DataFrame, max_edits: int, unit: EditUnit
) -> DataFrame:
    """Compare each line with the earliest line for each of its variant keys and keep the matches."""
    later_occurrences = _with_first_occurrence(variants, "key").filter(
        _is_later_occurrence()
    )
    pairs = later_occurrences.groupBy(*LINE_KEY_COLUMNS, *EARLIER_LINE_KEY_COLUMNS).agg(
        F.min("slots").alias("slots")
    )
    pairs = join_lookup(pairs, line_texts, LINE_KEY_COLUMNS, "inner")
    earlier_texts = line_texts.select(*LINE_KEY_COLUMNS, "line", "length").toDF(
        *EARLIER_LINE_KEY_COLUMNS, "other", "other_length"
    )
    pairs = join_lookup(pairs, earlier_texts, EARLIER_LINE_KEY_COLUMNS, "inner")

    # Levenshtein is quadratic, so strip the common prefix and suffix, which don't affect it.
    slots = _unpack_slots(max_edits)
    prefix_len = slots[0].start
    suffix_len = F.col("length") + sum(slot.gap for slot in slots) - slots[-1].stop

    def split_affixes(text: str, length: Column) -> tuple[Column, Column]:
        affixes = F.array(
            unit.cut(text, F.lit(0), prefix_len),
            unit.cut(text, length - suffix_len, suffix_len),
        )
        return affixes, unit.cut(text, prefix_len, length - suffix_len - prefix_len)

    affixes, middle = split_affixes("line", F.col("length"))
    other_affixes, other_middle = split_affixes("other", F.col("other_length"))
    distance = F.when(
        affixes == other_affixes,
        F.levenshtein(*unit.spelt(middle, other_middle), max_edits),
    )
    matches = pairs.withColumn("distance", distance).filter(F.col("distance") >= 0)
    return matches.select(*LINE_KEY_COLUMNS, *EARLIER_LINE_KEY_COLUMNS, "distance")


def _unpack_slots(num_slots: int) -> list[Slot]:
    return [
        Slot(*[F.col("slots")[i][name] for name in Slot._fields])
        for i in range(num_slots)
    ]


def _pack_slots(slots: Sequence[Slot]) -> Column:
    structs = [F.struct(*slot) for slot in slots]
    return F.array(*structs).cast("array<struct<start: long, stop: long, gap: int>>")


def _slice_characters(text: str, start: Column, length: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), length.cast("int"))


def _slice_words(words: str, start: Column, length: Column) -> Column:
    start, length = (
        F.greatest(value, F.lit(0)).cast("int") for value in (start, length)
    )
    return F.slice(words, start + 1, length)


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    words = F.split(F.btrim("line", F.lit(WHITESPACE)), r"\s+")
    return lines.withColumn("line", words).withColumn(
        "length", F.size("line").cast("long")
    )


def _encode_words_as_chars(one: Column, other: Column) -> tuple[Column, Column]:
    """Encode two word arrays as strings, mapping each distinct word to a unique code point."""

    def encode_word(word: Column) -> Column:
        supplementary_code_point = F.array_position(F.concat(one, other), word) + 0xFFFF
        return F.decode(
            F.unhex(F.lpad(F.hex(supplementary_code_point), 8, "0")), "UTF-32"
        )

    return F.array_join(F.transform(one, encode_word), ""), F.array_join(
        F.transform(other, encode_word), ""
    )


CHARACTER_UNIT = EditUnit(
    lambda lines: lines, _slice_characters, lambda one, other: (one, other)
)
WORD_UNIT = EditUnit(_tokenize_lines, _slice_words, _encode_words_as_chars)
