"""Write web pages to sharded WARC archives and read them back.

The same pages produce byte-identical files regardless of input partitioning. Each file is written
under a temporary name and then renamed with a checksum suffix, so retried and speculative tasks
are idempotent. The manifest is written last, and readers open only the files it lists.

Executors access the directory through ``pyarrow.fs``, which supports shared disks, HDFS, S3 and GCS.
"""

import hashlib
import io
import json
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc_records
from tillhouse.llm.arrays import TEXT_BLOCK_BYTES, map_blocks
from tillhouse.llm.ranges import range_partition_id, compute_range_boundaries
from tillhouse.llm.tables import select_unique_keyed_rows
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import Workspace, materialize

MANIFEST_FILENAME = "manifest.jsonl"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    max_file_bytes: int = 2**30,
    shard_bytes: int = 4 * 2**30,
    min_shards: int = 64,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a directory with no manifest.

    Pages are range-partitioned by ``page_id`` into shards of about ``shard_bytes`` of HTML, or less
    if needed to reach ``min_shards``. A shard rolls over to a new file before the compressed size
    would exceed ``max_file_bytes``; a single oversized record gets its own file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id is the response record and the others are revisit records. Null ``html`` becomes an empty
    payload, and a missing ``url`` becomes ``urn:page:<id>``. Rows are deduplicated by id, keeping
    the greatest ``html``. Rows with a null id are dropped, and other columns are ignored. Empty
    input produces an empty manifest.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.has(MANIFEST_FILENAME):
        raise FileExistsError(f"{path} already holds archives")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = select_unique_keyed_rows(pages, "page_id", "html", "url").select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    pages = pages.withColumn("bytes", F.octet_length("payload"))
    with Workspace(pages.sparkSession) as workspace:
        digests = pages.withColumn("digest", F.sha2("payload", 256)).drop("payload")
        digests = workspace.store(digests, "page-digests")
        boundaries = compute_range_boundaries(
            digests, "page_id", F.col("bytes") + 1, shard_bytes, min_shards
        )
        revisits = workspace.store(
            _find_revisits(digests, min_revisit_bytes), "revisits"
        )
        pages = pages.join(broadcast_if_small(revisits), "page_id", "left")
        entries = (
            map_blocks(
                pages,
                partial(_compress_pages, date=date),
                "page_id long, member binary",
            )
            .withColumn("shard", range_partition_id(F.col("page_id"), boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("page_id")
            .mapInArrow(
                partial(
                    _write_shard, uri=folder.uri(), date=date, max_bytes=max_file_bytes
                ),
                from_arrow_schema(MANIFEST_SCHEMA),
            )
        )
        manifest = "".join(
            json.dumps(entry.asDict()) + "\n" for entry in sorted(entries.collect())
        )
    if not folder.create_text(MANIFEST_FILENAME, manifest):
        raise FileExistsError(f"another run has written archives to {path}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records from the files listed in the manifest, using ``RECORD_SCHEMA``.

    Revisit records have a null ``payload``. A corrupt or truncated file fails the job.
    """
    entries = spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{path}/{MANIFEST_FILENAME}"
    )
    read = partial(_read_files, uri=Folder(spark, path).uri())
    return entries.repartition(max(1, entries.count())).mapInArrow(
        read, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response and add that page id as ``refers_to``."""
    records = materialize(records, "warc-records")
    responses = records.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    is_revisit = F.col("record_type") == "revisit"
    resolved = join_lookup(
        records.where(is_revisit).drop(*columns), responses, ["refers_to_record"]
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    large_pages = digests.where(F.col("bytes") >= min_bytes)
    responses = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("response_id"),
        F.max_by("url", "page_id").alias("response_url"),
    )
    is_revisit = F.col("page_id") < F.col("response_id")
    return join_lookup(large_pages, responses, ["digest"], "inner", is_revisit).select(
        "page_id", "response_id", "response_url"
    )


def _compress_pages(
    blocks: Iterable[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        members = [
            warc_records.build_page_record(page, date) for page in block.to_pylist()
        ]
        yield pa.record_batch({"page_id": block["page_id"], "member": members})


def _write_shard(
    batches: Iterable[pa.RecordBatch], uri: str, date: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one shard's sorted gzip members and yield a batch with one manifest entry per file."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    records = (record for batch in batches for record in batch.to_pylist())
    record, entries = next(records, None), []
    while record:
        stem = f"pages-{record['shard']:06d}-{len(entries):05d}"
        temp_path = f"{folder}/_{stem}-{uuid4().hex}.open"
        warcinfo = warc_records.build_warcinfo_record(stem, date)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        page_ids = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as output:
            output.write(warcinfo)
            while record and (
                not page_ids or size + len(record["member"]) <= max_bytes
            ):
                size += output.write(record["member"])
                checksum.update(record["member"])
                page_ids.append(record["page_id"])
                record = next(records, None)
        filename = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{folder}/{filename}").type == FileType.NotFound:
            fs.move(temp_path, f"{folder}/{filename}")
        else:
            fs.delete_file(temp_path)
        entry = (
            filename,
            len(page_ids),
            size,
            checksum.hexdigest(),
            page_ids[0],
            page_ids[-1],
        )
        entries.append(dict(zip(MANIFEST_SCHEMA.names, entry)))
    yield pa.RecordBatch.from_pylist(entries, MANIFEST_SCHEMA)


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for record in _read_file(entry, uri):
            buffer.append(record)
            buffer_size += len(record["payload"] or b"") + len(record["url"])
            if buffer_size >= TEXT_BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _read_file(entry: dict, uri: str) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(uri)
    page_count = 0
    with fs.open_input_stream(
        f"{folder}/{entry['file']}", compression="gzip"
    ) as stream:
        for headers, block in warc_records.parse_records(
            io.BufferedReader(stream, 2**18)
        ):
            record_type = headers["WARC-Type"]
            if record_type == "warcinfo":
                continue
            page_count += 1
            payload = block.partition(warc_records.BLANK_LINE)[2]
            yield {
                "page_id": int(headers["WARC-Page-ID"]),
                "url": headers["WARC-Target-URI"],
                "record_type": record_type,
                "record_id": headers["WARC-Record-ID"],
                "refers_to_record": headers.get("WARC-Refers-To"),
                "payload": payload if record_type == "response" else None,
                "file": entry["file"],
            }
    if page_count != entry["records"]:
        raise warc_records.CorruptArchiveError(
            f"{entry['file']} has {page_count} pages"
        )
