"""Synthetic text generators for testing the corpus operators."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate a deterministic sequence of nonsense words that differs by seed."""
    rng = random.Random(seed)
    syllables = ["an", "be", "ci", "do", "er", "fa", "gu", "ho", "ir", "jö"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def apply_random_edits(
    items: list, rng: random.Random, num_edits: int, vocabulary
) -> list:
    """Return a copy of ``items`` with random substitutions, insertions and deletions."""
    items = list(items)
    for _ in range(num_edits):
        pos = rng.randint(0, len(items))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        items[pos : pos + num_removed] = rng.choices(vocabulary, k=num_added)
    return items


def is_native(df) -> bool:
    """Return True if no operator in the physical plan runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
