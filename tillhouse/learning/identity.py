"""Entity resolution: find customer ids that belong to the same customer.

Each record generates blocking keys and is compared only with the minimum id in each block, which
avoids all-pairs comparison even for the most common name. Connected components then links records
transitively across any number of name changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import (
    find_connected_components,
    build_shared_key_edges,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.running import (
    max_preceding,
    with_previous_row,
    with_running_aggregates,
)
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.master_data import CUSTOMERS

# ASCII transliteration tables for accented and Cyrillic letters.
ACCENTED = "àáâäçèéêëəğìíîïıñòóôöşùúûü"
UNACCENTED = "aaaaceeeeegiiiiinoooosuuuu"
CYRILLIC = "абвгдеёзийклмнопрстуфыэ"
LATIN = "abvgdeeziyklmnoprstufye"
DIGRAPHS = dict(
    zip("жхцчшщюя", ("zh", "kh", "ts", "ch", "sh", "shch", "yu", "ya"), strict=True)
)

# Titles and legal suffixes, which don't distinguish customers.
NAME_STOP_WORDS = ("mr", "mrs", "ms", "dr", "llc", "ltd")

# Words eligible for typo matching. In shorter words and numbers, one edit makes a different name.
TYPO_CANDIDATE_PATTERN = r"\A\p{L}{4,}+\z"

NAME_BLOCKING_KEYS = ["key", "country_code"]


@dataclass(frozen=True)
class MatchingConfig:
    """Rules for matching records with similar names to the same customer.

    Names are similar if they differ only by case, accents, script, punctuation, word order,
    ``noise_words`` and one typo. Equal names match if their signup dates are equal; with a typo,
    the countries must be equal too. Within a country, regardless of name frequency, signups may
    be up to ``max_days`` apart, and a record without a date matches the others unless they resolve
    to multiple customers.

    To prevent chaining on common names, two signup dates are not linked if more than ``max_rivals``
    other ids signed up within ``max_days`` of them, and together they span more than ``max_days``.
    """

    noise_words: Sequence[str] = NAME_STOP_WORDS
    max_days: int = 7
    max_rivals: int = 2


def group_exact_matches(customer_loads: DataFrame) -> DataFrame:
    """Assign each id to a group, linking records with the same lower-cased name and signup date."""
    records = _distinct_identity_records(customer_loads)
    edges = build_shared_key_edges(
        _filter_linkable(records), "customer_id", ["name", "signup_date_ts"]
    )
    groups = find_connected_components(
        records.select("customer_id").distinct(), "customer_id", edges
    )
    return groups.select("customer_id", "group_id", "group_size")


def build_master_records(
    customer_loads: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return each id in a group of duplicate customers with the group's proposed master record.

    The master is the id that was loaded first. Its missing values are filled from the next oldest
    id that has them.
    """
    records = _distinct_identity_records(customer_loads)
    edges = _verified_edges(
        _assign_blocks(_shared_name_keys(records, config.noise_words), config)
    )
    ids = records.groupBy("customer_id").agg(
        F.min("first_loaded").alias("first_loaded")
    )
    duplicates = find_connected_components(ids, "customer_id", edges).filter(
        F.col("group_size") > 1
    )
    members = materialize(
        duplicates.join(CUSTOMERS.current(customer_loads), "customer_id"), "members"
    )

    def oldest_non_empty(column: str) -> Column:
        load_order = F.struct("first_loaded", "customer_id")
        return F.min_by(column, F.when(F.col(column) != "", load_order))

    masters = members.groupBy("group_id").agg(
        *[
            oldest_non_empty(column).alias("master_" + column.removeprefix("customer_"))
            for column in ("customer_id", *CUSTOMERS.tracked)
        ]
    )
    proposed = join_lookup(members, masters, ["group_id"])
    return proposed.select(
        "customer_id", "customer_name", *masters.columns[1:], "group_size"
    )


def tokenize_name(
    lower_name: Column, stop_words: Sequence[str] = NAME_STOP_WORDS
) -> Column:
    """Transliterate a lower-cased name and split it into distinct words, excluding stop words."""
    normalized = F.regexp_replace(lower_name, r"[\p{M}'’ъь]", "")
    normalized = F.translate(normalized, ACCENTED + CYRILLIC, UNACCENTED + LATIN)
    for letter, replacement in DIGRAPHS.items():
        normalized = F.replace(normalized, F.lit(letter), F.lit(replacement))
    words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_except(words, F.lit(list(stop_words)).cast("array<string>"))


def _distinct_identity_records(customer_loads: DataFrame) -> DataFrame:
    """Return the distinct combinations of name, signup date and country seen for each id."""
    cleaned = CUSTOMERS.clean(customer_loads).filter(F.col("customer_id") != "")
    name = F.lower("customer_name").alias("name")
    grouped = cleaned.groupBy("customer_id", name, "signup_date_ts", "country_code")
    return materialize(
        grouped.agg(F.min("bronze_ingested_at").alias("first_loaded")), "records"
    )


def _filter_linkable(records: DataFrame) -> DataFrame:
    return records.filter((F.col("name") != "") & F.isnotnull("signup_date_ts"))


def _hash_word_set(words: Column) -> Column:
    """Hash a set of words with XOR, so one word can be replaced without rehashing the rest."""
    initial = F.lit(0).cast("long")
    return F.aggregate(
        words, initial, lambda acc, word: acc.bitwiseXOR(F.xxhash64(word))
    )


def _shared_name_keys(records: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return ``key``s shared by multiple ids. ``word`` is the typo candidate, or empty if exact."""
    names = (
        records.withColumn(
            "words", F.explode(F.array(tokenize_name(F.col("name"), stop_words)))
        )
        .filter(F.size("words") > 0)
        .withColumn("digest", F.explode(F.array(_hash_word_set(F.col("words")))))
    )
    record_cols = (
        "customer_id",
        "country_code",
        F.col("signup_date_ts").cast("date").alias("signup"),
    )
    exact_keys = names.select(
        *record_cols, F.lit("").alias("word"), F.col("digest").alias("key")
    )
    fuzzy_keys = (
        names.withColumn("word", F.explode("words"))
        .filter(F.col("word").rlike(TYPO_CANDIDATE_PATTERN))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("word") + 1)))
        .select(*record_cols, "word", F.explode(_typo_keys()))
    )
    name_keys = materialize(exact_keys.union(fuzzy_keys), "name-keys")
    id_hash = F.xxhash64("customer_id")
    key_flags = name_keys.groupBy("key").agg(
        (F.min(id_hash) < F.max(id_hash)).alias("shared")
    )
    return materialize(
        join_lookup(name_keys, key_flags.filter("shared"), ["key"], "left_semi"),
        "shared-keys",
    )


def _typo_keys() -> Column:
    """Build ``digest`` variants with a wildcard insertion, substitution or transposition in ``word``.

    The wildcard position is part of the key, so words sharing a key are at most one edit apart.
    """
    word, position = F.col("word"), F.col("at")
    bigram = [F.substring(word, position + offset, 1) for offset in (0, 1)]
    wildcards = [
        F.lit("?"),
        F.lit("?"),
        F.concat(F.lit("?"), F.least(*bigram), F.greatest(*bigram)),
    ]
    variants = [
        F.overlay(word, wildcard, position, width)
        for width, wildcard in enumerate(wildcards)
    ]
    hashes = [
        F.xxhash64(variant, F.lit(width == 2)) for width, variant in enumerate(variants)
    ]
    other_words_hash = F.col("digest").bitwiseXOR(F.xxhash64(word))
    return F.array(*map(other_words_hash.bitwiseXOR, hashes))


def _assign_blocks(name_keys: DataFrame, config: MatchingConfig) -> DataFrame:
    """Assign the same ``block`` to records with one ``key`` and compatible dates and countries."""
    country_if_fuzzy = F.when(F.col("word") != "", F.col("country_code"))
    same_day_blocks = name_keys.filter(F.isnotnull("signup")).withColumn(
        "block", F.xxhash64("key", country_if_fuzzy, "signup")
    )

    with_country = name_keys.filter(F.col("country_code") != "")
    dated = with_country.filter(F.isnotnull("signup"))
    runs = materialize(_cluster_signup_dates(dated, config), "signup-runs")
    run_bounds = runs.groupBy(NAME_BLOCKING_KEYS).agg(
        F.min("run").alias("run"), F.max("run").alias("last_run")
    )
    undated = join_lookup(
        with_country.filter(F.isnull("signup")), run_bounds, NAME_BLOCKING_KEYS
    )
    run_blocks = (
        join_lookup(dated, runs, [*NAME_BLOCKING_KEYS, "signup"], "inner")
        .unionByName(
            undated.filter(F.col("run").eqNullSafe(F.col("last_run"))).drop("last_run")
        )
        .withColumn("block", F.xxhash64(*NAME_BLOCKING_KEYS, "run"))
    )
    return same_day_blocks.unionByName(run_blocks.select(same_day_blocks.columns))


def _cluster_signup_dates(dated: DataFrame, config: MatchingConfig) -> DataFrame:
    """Cluster each name's linked ``signup`` dates. ``run`` is the cluster's earliest date."""
    day_keys = [*NAME_BLOCKING_KEYS, "signup"]
    days = with_previous_row(
        dated.select(day_keys).distinct(), NAME_BLOCKING_KEYS, ["signup"], []
    )
    days = materialize(
        days.select(*day_keys, F.col("previous.signup").alias("before")), "signup-days"
    )
    candidate_pairs = days.filter(F.datediff("signup", "before") <= config.max_days)
    linked = _filter_unambiguous_pairs(candidate_pairs, dated, config).select(
        *day_keys, F.lit(True).alias("follows")
    )
    start = F.when(F.isnull("follows"), F.col("signup")).alias("start")
    run_starts = materialize(
        join_lookup(days, linked, day_keys).select(*day_keys, start), "run-starts"
    )
    runs = with_running_aggregates(
        run_starts,
        NAME_BLOCKING_KEYS,
        ["signup"],
        open_run=max_preceding(F.col("start")),
    )
    return runs.select(*day_keys, F.coalesce("start", "open_run").alias("run"))


def _filter_unambiguous_pairs(
    candidate_pairs: DataFrame, dated: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Keep the (``before``, ``signup``) date pairs that nearby signups don't make ambiguous.

    Each record joins to only a few date pairs, so the cost is linear regardless of name frequency.
    """
    window_bounds = F.date_sub("before", config.max_days), F.date_add(
        "signup", config.max_days
    )
    window_days = candidate_pairs.withColumn(
        "day", F.explode(F.sequence(*map(F.unix_date, window_bounds)))
    )
    signups = dated.select(
        *NAME_BLOCKING_KEYS, "customer_id", F.unix_date("signup").alias("day")
    )
    in_pair = F.col("day").between(F.unix_date("before"), F.unix_date("signup"))
    ids = F.col("customer_id")
    other_id_count = F.count_distinct(ids) - F.count_distinct(F.when(in_pair, ids))
    return (
        join_lookup(signups, window_days, [*NAME_BLOCKING_KEYS, "day"], "inner")
        .groupBy(*NAME_BLOCKING_KEYS, "signup")
        .agg(
            other_id_count.alias("rivals"), (F.max("day") - F.min("day")).alias("span")
        )
        .filter(
            (F.col("rivals") <= config.max_rivals) | (F.col("span") <= config.max_days)
        )
    )


def _verified_edges(blocks: DataFrame) -> DataFrame:
    """Link each record to its block's minimum id if their words are within edit distance 2."""
    block_minimums = blocks.groupBy("block").agg(
        F.min(F.struct("customer_id", "word")).alias("least")
    )
    has_greater_id = F.col("customer_id") > F.col("least.customer_id")
    pairs = join_lookup(blocks, block_minimums, ["block"], "inner", has_greater_id)
    return (
        pairs.select("customer_id", "word", "least")
        .distinct()
        .filter(F.levenshtein("word", "least.word", 2) >= 0)
        .select(
            F.col("customer_id").alias("high"), F.col("least.customer_id").alias("low")
        )
    )
