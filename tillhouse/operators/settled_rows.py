"""Unpartitioned tables whose finalized rows are immutable, so updates rewrite only active rows.

The last write holds the rows that may still change, and all earlier writes are finalized. A table
written in a single batch, or by a stream, has no finalized writes yet.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tillhouse.storage.table import Table

# Most updates add a small finalized write. At this threshold they are compacted into one.
MAX_SETTLED_WRITES = 64

_DERIVED_FROM = "derived_from"

Transform = Callable[[DataFrame], DataFrame]


def finalize_and_update(
    table: Table, settles: Column, step: Transform, notes: dict
) -> None:
    """Finalize the rows matching ``settles`` and update the rest with the ``step`` transform."""
    num_retained = len(_list_finalized_writes(table))
    if num_retained >= MAX_SETTLED_WRITES:
        num_retained = 0
    df = table.last_writes(1) if num_retained else table.read()
    finalized = df.filter(settles)
    updated = step(df.filter(~settles.eqNullSafe(True)))
    table.replace_writes(
        num_retained, [updated] if finalized.isEmpty() else [finalized, updated], notes
    )


def refresh_derived_table(target: Table, source: Table, transform: Transform) -> None:
    """Incrementally refresh ``target`` by applying a row-wise ``transform`` to ``source``.

    Finalized writes are processed once. If another job has since rewritten either table, all are
    reprocessed.
    """
    finalized = _list_finalized_writes(source)
    num_retained = len(_list_finalized_writes(target))
    processed = target.notes.get(_DERIVED_FROM, [])
    if not (num_retained and processed and processed == finalized[: len(processed)]):
        num_retained, processed = 0, []
    batches = [source.last_writes(1) if finalized else source.read()]
    if processed != finalized:
        batches.insert(0, source.writes(slice(len(processed), -1)))
    target.replace_writes(
        num_retained,
        [transform(batch) for batch in batches],
        {_DERIVED_FROM: finalized},
    )


def _list_finalized_writes(table: Table) -> list[str]:
    return [] if table.is_log() else table.folders()[:-1]
