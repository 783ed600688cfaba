"""Read and write indexed web archives (WARC 1.1).

Each record is a separate gzip member, and the index stores its offset, length, URL and digest. A reader selects
index rows, sorts them by offset, and fetches neighbouring records with one range read.

    folder/records/*.warc.gz    the archives
    folder/index/               a Parquet table with a row per page

Each task attempt writes archives under unique names, and only the attempt that Spark commits is indexed.
A lost executor can therefore leave an orphan file, but never a missing or duplicate record. Executors access the
archives through PyArrow, which must support the file system.
"""

import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from barmill.llm.batches import split_batches_by_size
from barmill.llm.rows import join_groups, row_key
from barmill.operators.lookups import broadcast_if_small
from barmill.session import pickle_module_by_value
from barmill.sources.files import qualified_uri
from barmill.sources.scratch import Workspace

pickle_module_by_value(__name__)

_TEXT, _NUMBER = pa.string(), pa.int64()
_PAGE_FIELDS = {
    "page_id": _NUMBER,
    "url": _TEXT,
    "record_type": _TEXT,
    "refers_to": _NUMBER,
    "payload_digest": _TEXT,
}
_INDEX_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "archive": _TEXT, "offset": _NUMBER, "length": _NUMBER}
)
_RECORD_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "payload_bytes": _NUMBER, "payload": pa.binary()}
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 32 << 20


class DamagedRecordError(ValueError):
    """Raised when a record is corrupt or does not match its headers or index entry."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a folder with no existing index, and return the new index.

    Payloads are deduplicated: the page with the largest id is stored as a ``response``, and its duplicates become
    ``revisit`` records that refer to it. All rows with that id are responses, and null ids sort lowest. Null
    ``html`` becomes an empty payload, and payloads are never truncated. The index stores the URL unchanged; the
    header stores it percent-encoded, or ``about:blank`` if it is missing. Other columns are ignored, and empty
    input produces an empty index.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: Output directory on storage shared by all executors.
        min_revisit_bytes: Payloads below this size are always stored.
        archive_bytes: File size at which a task rolls over to a new archive.
        captured_at: Timestamp for the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    records_uri = qualified_uri(spark, f"{folder}/records")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    rows = pages.select(col("page_id").cast("long"), "url", payload)
    rows = rows.select(
        "*", row_key("page_id", ["payload"]), sha1("payload").alias("payload_digest")
    )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pages = _batches_to_rows(
            split_batches_by_size(batches, "payload", _BATCH_BYTES)
        )
        for first_page in pending_pages:
            yield from _rows_to_batches(
                _write_archive(
                    chain([first_page], pending_pages), records_uri, date, archive_bytes
                ),
                _INDEX_SCHEMA,
            )

    with Workspace() as workspace:
        dedup_keys = ["payload_digest", "content"]
        candidates = rows.where(F.length("payload") >= min_revisit_bytes).select(
            "key", "payload_digest", "key.content"
        )
        candidates = workspace.table(candidates, "digests")
        groups = candidates.groupBy(*dedup_keys).agg(
            F.max("key.id").alias("refers_to"), count("*").alias("members")
        )
        duplicates = join_groups(
            candidates,
            workspace.table(groups.where("members > 1"), "originals"),
            dedup_keys,
            spread_by="key",
        )
        revisits = (
            duplicates.where("NOT key.id <=> refers_to")
            .select("key", "refers_to")
            .distinct()
        )
        records = rows.join(
            broadcast_if_small(workspace.table(revisits, "revisits")), "key", "left"
        ).drop("key")
        records.mapInArrow(
            write_records, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of an archive folder. Filter it to select the records to read."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_rows: DataFrame, folder: str, largest_gap: int = 64 << 10
) -> DataFrame:
    """Read the records for the given index rows and validate their digests.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and
    ``payload``, all from the archives. A revisit has the digest and size of the full payload, and a null payload.
    Records at most ``largest_gap`` bytes apart are coalesced into one range read.
    """
    records_uri = qualified_uri(index_rows.sparkSession, f"{folder}/records")

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, entries in groupby(
            _batches_to_rows(batches), itemgetter("archive")
        ):
            yield from _rows_to_batches(
                _read_archive(f"{records_uri}/{archive}", entries, largest_gap),
                _RECORD_SCHEMA,
            )

    # Set the partition count explicitly so AQE does not coalesce by size: index rows are far smaller than records.
    num_partitions = int(
        index_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entries = index_rows.select("archive", "offset", "length", "payload_digest")
    partitioned = entries.repartition(
        num_partitions, "archive", expr(f"offset DIV {_TASK_BYTES}")
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def coalesce_ranges(
    entries: Iterable[dict], largest_gap: int, largest_read: int = 8 << 20
) -> Iterator[list[dict]]:
    """Group nearby index entries into range reads of bounded size. Entries must be sorted by ``offset``."""
    group: list[dict] = []
    for entry in entries:
        if group:
            gap = entry["offset"] - group[-1]["offset"] - group[-1]["length"]
            if (
                gap > largest_gap
                or entry["offset"] + entry["length"] - group[0]["offset"] > largest_read
            ):
                yield group
                group = []
        group.append(entry)
    if group:
        yield group


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 1024 + len(row.get("payload") or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_archive(
    pages: Iterator[dict], records_uri: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write pages to one archive until it reaches ``archive_bytes``, yielding their index entries."""
    fs, path = FileSystem.from_uri(records_uri)
    fs.create_dir(path)
    filename = f"{uuid.uuid4().hex}.warc.gz"
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
    }
    warcinfo_record = _serialize_record(
        headers,
        "application/warc-fields",
        b"software: barmill\r\nformat: WARC File Format 1.1\r\n",
    )
    with fs.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=1 << 20
    ) as archive:
        offset = archive.write(warcinfo_record)
        for page in pages:
            page["record_type"] = "response" if page["refers_to"] is None else "revisit"
            length = archive.write(_serialize_page(page, page.pop("payload"), date))
            yield {**page, "archive": filename, "offset": offset, "length": length}
            offset += length
            if offset >= archive_bytes:
                return


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _serialize_page(page: dict, payload: bytes, date: str) -> bytes:
    digest = page["payload_digest"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _NO_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if page["record_type"] == "revisit":
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
        headers["WARC-Truncated"] = "length"
        headers["Refers-To-Page-ID"] = page["refers_to"]
        payload = b""
    return _serialize_record(
        headers, "application/http; msgtype=response", http_headers.encode() + payload
    )


def _serialize_record(
    headers: Mapping[str, object], content_type: str, block: bytes
) -> bytes:
    fields = {**headers, "Content-Type": content_type, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        level=3,
        wbits=_GZIP_WBITS,
    )


def _read_archive(
    uri: str, entries: Iterable[dict], largest_gap: int
) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as archive:
        for group in coalesce_ranges(entries, largest_gap):
            start = group[0]["offset"]
            data = archive.read_at(
                group[-1]["offset"] + group[-1]["length"] - start, start
            )
            for entry in group:
                relative_offset = entry["offset"] - start
                try:
                    yield _parse_record(
                        data[relative_offset : relative_offset + entry["length"]],
                        entry["payload_digest"],
                    )
                except (zlib.error, KeyError, ValueError) as error:
                    raise DamagedRecordError(
                        f"{uri} at byte {entry['offset']}: {error}"
                    ) from error


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_record(gzip_member: bytes, expected_digest: str) -> dict:
    headers, block = _split_headers_and_body(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_headers, payload = _split_headers_and_body(
        block[: int(headers["Content-Length"])]
    )
    digest = b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    is_response = headers["WARC-Type"] == "response"
    if digest != expected_digest or (
        is_response and hashlib.sha1(payload).hexdigest() != digest
    ):
        raise ValueError("the payload has another digest")
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": None if is_response else int(headers["Refers-To-Page-ID"]),
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }
