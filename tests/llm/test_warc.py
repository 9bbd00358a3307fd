import base64
import gzip
import hashlib
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import random_text
from tillhouse.llm.warc import (
    MANIFEST_FILENAME,
    read_archives,
    resolve_revisits,
    write_archives,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_OPTIONS = {"max_file_bytes": 8000, "min_shards": 3}


def make_pages_df(spark):
    rows = [(i, f"http://example.org/{i}", random_text(i % 70, 300)) for i in range(90)]
    return make_df(spark, PAGES_SCHEMA, rows)


def read_file_contents(directory) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.glob("[!.]*")}


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = random_text(0, 900_000)
    # Synthetic page body and URL that mimic WARC record framing.
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    injected_url = "http://a/ é\r\nWARC-Type: x"
    rows = [
        (1, "u1", large_html),
        (9, None, large_html),
        (2, "", large_html),
        (3, "u", small_html),
        (4, "u", small_html),
    ]
    rows += [
        (5, "u", None),
        (6, injected_url, injected_html),
        (-7, "u", huge_html),
        rows[3],
        (None, "u", "x"),
    ]
    path = str(tmp_path / "with space")
    write_archives(
        make_df(spark, PAGES_SCHEMA, rows).withColumn("payload", F.lit(1)),
        path,
        min_shards=2,
    )
    records_df = resolve_revisits(read_archives(spark, path))
    html = F.col("payload").cast("string")
    assert_rows_equal(
        records_df.select("page_id", "url", html, "record_type", "refers_to"),
        [
            (1, "u1", large_html, "revisit", 9),
            (2, "urn:page:2", large_html, "revisit", 9),
            (9, "urn:page:9", large_html, "response", None),
            (3, "u", small_html, "response", None),
            (4, "u", small_html, "response", None),
            (5, "u", "", "response", None),
            (
                6,
                "http://a/%20%C3%A9%0D%0AWARC-Type:%20x",
                injected_html,
                "response",
                None,
            ),
            (-7, "u", huge_html, "response", None),
        ],
    )


def test_files_are_sorted_rolled_over_and_listed_in_manifest(spark, tmp_path):
    write_archives(make_pages_df(spark), str(tmp_path), **SMALL_FILE_OPTIONS)
    files = read_file_contents(tmp_path)
    entries = [json.loads(line) for line in files.pop(MANIFEST_FILENAME).splitlines()]
    assert [entry["file"] for entry in entries] == sorted(files)
    assert len({name[:12] for name in files}) == 3 < len(files)
    page_ids = []
    for entry in entries:
        data = files[entry["file"]]
        assert entry["bytes"] == len(data) <= SMALL_FILE_OPTIONS["max_file_bytes"]
        assert entry["sha256"] == hashlib.sha256(data).hexdigest()
        for record in gzip.decompress(data).split(b"WARC/1.1\r\n")[2:]:
            raw_headers, block = record[:-4].split(b"\r\n\r\n", 1)
            headers = dict(line.split(b": ", 1) for line in raw_headers.split(b"\r\n"))
            assert int(headers[b"Content-Length"]) == len(block)
            digest = base64.b32encode(hashlib.sha1(block).digest())
            assert headers[b"WARC-Block-Digest"] == b"sha1:" + digest
            page_ids.append(int(headers[b"WARC-Page-ID"]))
    assert page_ids == list(range(90))


def test_retry_of_write_interrupted_before_manifest_is_byte_identical(spark, tmp_path):
    complete_dir = tmp_path / "done"
    interrupted_dir = tmp_path / "stopped"
    write_archives(make_pages_df(spark), str(complete_dir), **SMALL_FILE_OPTIONS)
    interrupted_dir.mkdir()
    for path in sorted(complete_dir.glob("*.gz"))[::2]:
        (interrupted_dir / path.name).write_bytes(path.read_bytes())
    with pytest.raises(PySparkException):
        read_archives(spark, str(interrupted_dir))
    write_archives(
        make_pages_df(spark).repartition(5, "html"),
        str(interrupted_dir),
        **SMALL_FILE_OPTIONS,
    )
    assert read_file_contents(interrupted_dir) == read_file_contents(complete_dir)
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark), str(complete_dir))


def test_rejects_corrupted_file(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, [(1, "u", "right")]), str(tmp_path))
    (path,) = tmp_path.glob("*.gz")
    # Simulate corruption by modifying the payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"right", b"wrong"))
    )
    with pytest.raises(PySparkException, match="altered"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).isEmpty()
