import gzip
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.llm.warc import read_warc, resolve_revisits, write_warc
from tallycast.llm.warc_format import GZIP_MAGIC, WarcReader, compress_record
from tests.llm.corpora import make_df, generate_text

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def record(block, level=6):
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data, size):
    splits = (
        WarcReader(pa.BufferReader(data)).members(start, start + size)
        for start in range(0, len(data), size)
    )
    return [
        (member.end - member.offset, member.headers and member.block)
        for members in splits
        for member in members
    ]


@pytest.mark.parametrize("size", [1, 2, 37, 500, 10_000])
def test_reads_each_record_once_for_any_split_size(size):
    blocks = [
        b"",
        b"short",
        GZIP_MAGIC * 20,
        gzip.compress(b"not a record"),
        b"\r\n\r\n",
        generate_text(0, 200).encode(),
    ]
    members = [record(block, level) for level in (0, 6) for block in blocks]
    assert read_in_ranges(b"".join(members), size) == list(
        zip(map(len, members), blocks * 2)
    )


@pytest.mark.parametrize("size", [3_001, 50_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    rng = random.Random(0)
    nested_archive = b"".join(record(rng.randbytes(700)) for _ in range(300))
    blocks = [
        b"before",
        nested_archive,
        b"between",
        nested_archive[:5000],
        *(rng.randbytes(900) for _ in range(200)),
    ]
    members = [record(block, level=0) for block in blocks]
    assert read_in_ranges(b"".join(members), size) == list(
        zip(map(len, members), blocks)
    )


@pytest.mark.parametrize("size", [1, 50, 10_000])
def test_corruption_is_reported_once_and_reading_continues(size):
    valid = record(b"sound")
    corrupt = (
        valid[:-6] + bytes([valid[-6] ^ 1]) + valid[-5:]
    )  # Intentionally corrupt the checksum.
    parts = [
        (b"junk", None),
        (valid, b"sound"),
        (corrupt, None),
        (valid, b"sound"),
        (valid[:30], None),
    ]
    assert read_in_ranges(b"".join(part for part, _ in parts), size) == [
        (len(part), block) for part, block in parts
    ]


# Prefixes for intentionally malformed gzip members that do not contain exactly one WARC record.
@pytest.mark.parametrize(
    "head",
    [
        gzip.decompress(
            record(b"the first record of an archive that was compressed as a whole")
        ),
        b"WARC/1.1\r\nContent-Length: 50000000\r\n\r\n",
        b"not a record",
    ],
)
def test_invalid_member_is_rejected_with_bounded_memory(head):
    invalid = gzip.compress(head + b"x" * 50_000_000, 1)
    valid = record(b"sound")
    tracemalloc.start()
    actual = read_in_ranges(invalid + valid, 100_000)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [(len(invalid), None), (len(valid), b"sound")]
    assert peak < 2_000_000


@pytest.mark.parametrize("announced", [4, 10, 10**19 - 1, -1, "five"])
def test_rejects_record_with_incorrect_content_length(announced):
    # Content-Length is intentionally incorrect.
    member = gzip.compress(
        f"WARC/1.1\r\nWARC-Type: x\r\nContent-Length: {announced}\r\n\r\nsound\r\n\r\n".encode()
    )
    assert read_in_ranges(member, 1_000) == [(len(member), None)]


def test_parses_headers_and_blocks_across_read_boundaries():
    sizes = [*range(3_990, 4_110), 3_000_000]
    contents = [
        *(("u" * size, b"block") for size in sizes),
        *(("u", random.Random(0).randbytes(n)) for n in sizes),
    ]
    data = b"".join(
        compress_record({"WARC-Type": "x", "WARC-Target-URI": url}, block, 6)
        for url, block in contents
    )
    members = WarcReader(pa.BufferReader(data)).members(0, len(data))
    assert [
        (member.headers["warc-target-uri"], member.block) for member in members
    ] == contents


def test_pages_round_trip_across_splits(spark, tmp_path):
    duplicate_html = "é" * 500
    long_html = generate_text(1, 300_000)
    rows = [
        *(
            (page_id, f"http://example.org/{page_id}", duplicate_html)
            for page_id in (1, 9, 4, 4)
        ),
        *(
            (page_id, "http://example.org/a b\r\nWARC-Type: x", "x" * 999)
            for page_id in (20, 21)
        ),
        (30, None, None),
        (31, "http://example.org/long", long_html),
        (None, "http://example.org/anonymous", duplicate_html),
    ]
    folder = tmp_path / "crawl 100%"
    assert write_warc(
        make_df(spark, rows, PAGES_SCHEMA).withColumn("digest", F.lit(0)), str(folder)
    ) == len(rows)
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
        for path in folder.glob("*.gz")
    ) == len(rows)

    records = resolve_revisits(
        read_warc(spark, str(folder), split_bytes=20_000), "payload", "headers"
    ).collect()

    def summarize_record(row):
        payload = bytes((row.response or row).payload).decode()
        response_id = row.response and row.response.headers["page-id"]
        return row.headers.get("page-id", ""), row.record_type, response_id, payload

    assert sorted(map(summarize_record, records)) == [
        ("", "response", None, duplicate_html),
        ("1", "revisit", "9", duplicate_html),
        ("20", "response", None, "x" * 999),
        ("21", "response", None, "x" * 999),
        ("30", "response", None, ""),
        ("31", "response", None, long_html),
        ("4", "revisit", "9", duplicate_html),
        ("4", "revisit", "9", duplicate_html),
        ("9", "response", None, duplicate_html),
    ]
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20x"} <= {
        row.url for row in records
    }
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, rows, PAGES_SCHEMA), str(folder))


def test_discovers_archives_with_hidden_or_special_names(spark, tmp_path):
    (tmp_path / "_old").mkdir()
    for name in (
        "_old/a.warc.gz",
        ".b.warc.gz",
        "10:00.warc.gz",
        "unfinished.warc.gz.open",
    ):
        (tmp_path / name).write_bytes(record(name.encode()) + b"?")
    (tmp_path / "empty.warc.gz").touch()
    counts = read_warc(spark, str(tmp_path)).groupBy("record_type").count()
    assert dict(counts.collect()) == {"resource": 3, "damaged": 3}
