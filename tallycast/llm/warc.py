"""Write web pages to WARC archives and read archives of any size in parallel splits."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.batches import Batches, map_batches, chunk_text_batches, to_batches
from tallycast.llm.documents import join_salted, sanitize_text
from tallycast.llm.warc_format import WarcReader, compress_record, extract_payload
from tallycast.placement import broadcast_if_small, stage
from tallycast.sources import folders
from tallycast.sources.storage import (
    BLOCK_BYTES,
    split_into_blocks,
    repartition_ranges,
    list_files,
    resolve_filesystem,
)

DAMAGED = "damaged"
PAGE_ID_HEADER = "Page-ID"

_WRITE_RESULT_SCHEMA = pa.schema({"records": pa.int64()})
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(["record_type", "record_id", "url", "refers_to"], pa.string())
    | {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record_id(crawl: uuid.UUID, page_id: int | None, digest: str) -> str:
    """Build a record ID. Given a ``page_id`` it is deterministic, so a revisit can derive its response's ID."""
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(crawl, f'{page_id}:{digest}')).urn}>"


def _build_page_record(page: dict, crawl: uuid.UUID, date: str, level: int) -> bytes:
    is_revisit = page["response_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(crawl, page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\s]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            crawl, page["response_id"], page["digest"]
        )
    return compress_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(page["text"])
        + (b"" if is_revisit else page["text"]),
        level,
    )


def _write_archive(
    batches: Batches, folder: str, crawl: uuid.UUID, date: str, level: int
) -> Batches:
    """Write a partition's pages to a temporary file unique to this task attempt, then rename it on completion."""
    chunks = chunk_text_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    filesystem, path = resolve_filesystem(
        f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    num_records = 0
    with filesystem.open_output_stream(temp_path, compression=None) as archive:
        for chunk in chain([first_chunk], chunks):
            archive.write(
                b"".join(
                    _build_page_record(page, crawl, date, level)
                    for page in chunk.to_pylist()
                )
            )
            num_records += len(chunk)
    filesystem.move(temp_path, path)
    yield pa.record_batch([[num_records]], schema=_WRITE_RESULT_SCHEMA)


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``digest`` and ``response_id`` for pages that share a payload with a higher ``page_id``."""
    large_pages = stage(
        payloads.filter(F.length("text") >= min_bytes).select("page_id", "digest")
    )
    latest = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("copies")
    )
    joined = join_salted(
        large_pages, latest.filter("copies > 1").drop("copies"), ["digest"], "page_id"
    )
    return joined.filter("page_id < response_id").distinct()


def write_warc(
    pages: DataFrame, folder: str, revisit_bytes: int = 1000, level: int = 6
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``folder`` and return the record count.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the highest ``page_id`` is written as the
    response and the rest as revisits. A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``,
    and whitespace in URLs is percent-encoded. Pages with a null ID are always responses, and duplicate rows are each
    written. Raises ``FileExistsError`` if the folder exists. A ``_SUCCESS`` marker is written on completion.
    """
    spark = pages.sparkSession
    folder = folders.create_folder(spark, folder)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").cast("binary").alias("text"),
    ).withColumn("digest", F.sha1("text"))
    revisits = broadcast_if_small(stage(_find_revisits(payloads, revisit_bytes)))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_archive, folder=folder, crawl=uuid.uuid4(), date=date, level=level
    )
    results = map_batches(
        payloads.join(revisits, ["page_id", "digest"], "left"),
        write_partition,
        _WRITE_RESULT_SCHEMA,
    )
    num_records = results.agg(F.sum("records")).first()[0] or 0
    folders.touch(spark, f"{folder}/_SUCCESS")
    return num_records


def _read_records(batches: Batches) -> Iterator[tuple]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            for member in WarcReader(file).members(split["start"], split["end"]):
                location, headers = (
                    split["path"],
                    member.offset,
                    member.end - member.offset,
                ), member.headers
                if headers is None:
                    yield *location, DAMAGED, None, None, None, None, None
                else:
                    fields = map(
                        headers.get,
                        (
                            "warc-type",
                            "warc-record-id",
                            "warc-target-uri",
                            "warc-refers-to",
                        ),
                    )
                    yield *location, *fields, headers, extract_payload(member)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read all ``*.warc.gz`` files under ``folder`` recursively. Each record must be compressed separately.

    Files are divided into splits of ``split_bytes``. Each task scans its split for the gzip magic bytes, validates
    candidates by decoding them, and emits the records that start in the split, so the result does not depend on split
    boundaries. Returns ``path``, ``offset``, ``length``, ``record_type``, ``record_id``, ``url``, ``refers_to``,
    ``headers`` (keyed by lowercase name) and ``payload``. A corrupt byte range produces a row of type ``damaged``,
    and reading continues.
    """
    splits = repartition_ranges(
        split_into_blocks(
            list_files(spark, folder, "*.warc.gz", recursive=True), split_bytes
        )
    )
    return map_batches(
        splits,
        lambda batches: to_batches(_read_records(batches), _RECORD_SCHEMA),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct holding ``columns`` of the record that each revisit refers to.

    ``records`` should be materialized. The struct is null for other record types and when the response is missing.
    """
    responses = records.filter("record_type = 'response'").dropDuplicates(["record_id"])
    responses = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("response")
    )
    revisits = join_salted(
        records.filter("record_type = 'revisit'"), responses, ["refers_to"], "record_id"
    )
    return records.filter("record_type != 'revisit'").unionByName(
        revisits, allowMissingColumns=True
    )
