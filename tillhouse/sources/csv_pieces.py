"""Parse chunked CSV extracts. Each chunk is a table row holding CSV text with its own header.

Spark's CSV reader applies one column order to all input and reads files, not rows. Column order
can vary between chunks, so they are parsed with two regexes and columns are matched by name.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.extracts import (
    FIELD_PATTERN,
    Extract,
    header_layout,
    name_columns,
    record_values,
    split_fields,
)
from tillhouse.sources.inputs import MissingSourceError

# A record cannot start at a byte-order mark, a line break or the end of the input.
_RECORD_PATTERN = rf"(?!\A\uFEFF|\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def get_latest_delivery(
    csv_files_df: DataFrame, file_name: str, as_of_date: date
) -> DataFrame:
    """Return the chunks of a file's latest delivery on or before ``as_of_date``."""
    chunks_df = csv_files_df.filter(
        (F.col("file_name") == file_name) & (F.col("delivered_on") <= as_of_date)
    )
    delivered_on = chunks_df.agg(F.max("delivered_on")).first()[0]
    if delivered_on is None:
        raise MissingSourceError(f"{file_name} has no delivery up to {as_of_date}")
    return chunks_df.filter(F.col("delivered_on") == delivered_on)


def read_chunks(chunks_df: DataFrame, columns: Sequence[str] | None = None) -> Extract:
    """Parse chunks into records with the given ``columns``, or the union of all header columns."""
    chunks_df = chunks_df.withColumn("header", header_names("body"))
    column_names = name_columns(chunks_df, columns)
    exploded_records = F.posexplode(
        F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 0)
    )
    records_df = (
        chunks_df.withColumn("piece", F.col("piece_id").cast("string"))
        .select("piece", "body", *header_layout(column_names))
        .select(
            "piece",
            "width",
            "positions",
            exploded_records.alias("record_number", "record"),
        )
        .filter(F.col("record_number") > 0)
    )
    has_valid_width = F.size("fields") <= F.col("width")
    # Chunk sizes are skewed, so rebalance the records before splitting them into fields.
    rebalanced_df = records_df.select("width", "positions", "record").hint("rebalance")
    reject_candidates_df = records_df.filter(
        F.regexp_count("record", F.lit(",")) >= F.col("width")
    )
    return Extract(
        _with_fields(rebalanced_df)
        .filter(has_valid_width)
        .select(record_values(column_names)),
        _with_fields(reject_candidates_df)
        .filter(~has_valid_width)
        .select("piece", "record"),
    )


def header_names(body: Column | str) -> Column:
    """Return the column names from a chunk's first record, or null if it has no records."""
    return split_fields(F.nullif(F.regexp_extract(body, _RECORD_PATTERN, 0), F.lit("")))


def _with_fields(records_df: DataFrame) -> DataFrame:
    # Explode a single-element array so that predicate pushdown doesn't evaluate the split again.
    return records_df.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("record"))))
    )
