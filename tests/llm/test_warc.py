"""Tests for writing WARC archives and reading records through the index. All pages are synthetic."""

import gzip
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barmill.llm import queries
from barmill.llm.statements import ARCHIVED_PAGES_SQL
from barmill.llm.warc import coalesce_ranges, read_records, write_archives
from tests.comparison import assert_same_rows
from tests.llm.corpora import to_multiset, write_data_dir, random_text
from tests.llm.statements import run_statement

PAGES = [
    (1, "https://example.org/a", "é" * 500),
    (2, "https://example.org/b c\r\nWARC-Type: x", "é" * 500),
    (2, "https://example.org/b", "é" * 500),
    (None, None, "é" * 500),
    (3, "", "x" * 999),
    (4, "https://example.org/é", "x" * 999),
    (5, "https://example.org/", None),
    (None, "https://example.org/", ""),
    (6, "https://example.org/inner", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (7, "https://example.org/long", random_text(100_000, 0)),
    *(
        (page_id, f"https://example.org/{page_id}", random_text(300, page_id % 3))
        for page_id in range(10, 40)
    ),
]


def make_page_table(rows):
    types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return pa.table(
        {
            **columns,
            **dict.fromkeys(["key", "payload", "refers_to"], pa.repeat(0, len(rows))),
        }
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archives")
    return archive_dir, write_archives(
        spark.createDataFrame(make_page_table(PAGES)),
        str(archive_dir),
        archive_bytes=2000,
    )


@pytest.mark.parametrize("empty", [False, True])
def test_query_matches_reference_sql(spark, folder, medium_dir, as_if_huge, empty):
    source_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    ]
    write_data_dir(folder, pages=make_page_table([] if empty else source_rows + PAGES))
    result = queries.archived_pages(spark, folder).toArrow()
    assert_same_rows(result, run_statement(ARCHIVED_PAGES_SQL, folder, "pages"))


def test_archives_are_valid_warc_and_revisits_reference_responses(archives):
    records = []
    for path in (archives[0] / "records").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                records.append(
                    dict(
                        line.decode().strip().split(": ", 1)
                        for line in iter(stream.readline, b"\r\n")
                    )
                )
                assert stream.read(int(records[-1]["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
    assert sum(record["WARC-Type"] != "warcinfo" for record in records) == len(PAGES)
    digests = {
        record["WARC-Record-ID"]: record["WARC-Payload-Digest"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(revisits) == 29
    assert all(
        digests[record["WARC-Refers-To"]] == record["WARC-Payload-Digest"]
        for record in revisits
    )


def test_selected_records_round_trip(archives):
    archive_dir, index_df = archives
    result_df = read_records(
        index_df.filter("page_id BETWEEN 3 AND 7"), str(archive_dir)
    ).select("page_id", "payload")
    assert to_multiset(result_df) == to_multiset(
        (page_id, (html or "").encode())
        for page_id, _, html in PAGES
        if page_id in range(3, 8)
    )
    assert to_multiset(index_df.select("page_id", "url")) == to_multiset(
        page[:2] for page in PAGES
    )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    reads = coalesce_ranges(entries, largest_gap=5, largest_read=40)
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_corrupt_record_raises_error(spark, folder):
    index_df = write_archives(spark.createDataFrame(make_page_table(PAGES[:1])), folder)
    path = Path(folder, "records", index_df.first().archive)
    # Corrupt the only record by overwriting its trailing bytes.
    path.write_bytes(path.read_bytes()[:-30] + bytes(30))
    with pytest.raises(Exception, match=f"DamagedRecordError.*{re.escape(path.name)}"):
        read_records(index_df, folder).collect()
