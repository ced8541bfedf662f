"""Test WARC archives through Spark and as raw bytes. The pages and corruption are synthetic."""

import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest

from placeloom.llm import queries, statements, warc, warc_format
from tests.builders import make_df, collect_sorted
from tests.comparing import assert_matches_sql

SCHEMA = "page_id bigint, url string, html string, payload string, record_id int"
LARGE_TEXT = "é" * 500
WARC_LIKE_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 40
PAGES = [
    *((n, f"http://example.com/{n}", LARGE_TEXT) for n in (3, 1, 2, None)),
    *((n, "http://example.com/", LARGE_TEXT[1:] + "x") for n in (4, 5)),
    *[(6, "http://example.com/a\r\nWARC-Type: revisit", WARC_LIKE_TEXT)] * 2,
    (7, None, WARC_LIKE_TEXT),
    (8, "", None),
    (9, "http://example.com/é", ""),
]


def responses(spark, pages):
    return warc.build_response_records(
        make_df(spark, SCHEMA, pages), datetime(2024, 5, 1, tzinfo=UTC)
    )


def archives(output_dir):
    return sorted(output_dir.glob("*/part-*"))


@pytest.mark.parametrize("pages", [PAGES, []])
def test_query_matches_reference_sql_on_edge_case_pages(
    spark, tmp_path, as_if_large, pages
):
    make_df(spark, SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.warc_revisits(spark, str(tmp_path))
    assert_matches_sql(result_df, statements.WARC_REVISITS, str(tmp_path))


def test_query_matches_reference_sql_on_sample_pages(spark, sample_dir):
    result_df = queries.warc_revisits(spark, sample_dir)
    assert_matches_sql(result_df, statements.WARC_REVISITS, sample_dir)


def test_records_round_trip_with_deduplicated_payloads(spark, tmp_path):
    records_df = warc.deduplicate(
        responses(spark, [*PAGES[:6], (10, "http://a/", "z" * 2**24)])
    )
    warc.write_archives(
        records_df.coalesce(1), str(tmp_path / "out"), archive_bytes=1_000
    )
    assert collect_sorted(
        warc.read_archives(spark, str(tmp_path / "out"))
    ) == collect_sorted(records_df)

    assert len(archives(tmp_path / "out")) > 1
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archives(tmp_path / "out")
    )
    assert content.count(LARGE_TEXT.encode()) == 1
    assert content.count(b"WARC-Refers-To-Target-URI: http://example.com/3\r\n") == 3
    assert content.count(b"revisit/identical-payload-digest\r\n") == 3
    assert (
        len(set(re.findall(rb"WARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>", content))) == 7
    )


def test_existing_revisits_point_to_new_original_and_orphans_stay_unresolved(spark):
    existing_df = warc.deduplicate(responses(spark, PAGES[:3]))
    merged_df = warc.deduplicate(
        existing_df.union(responses(spark, [(9, "http://new/", LARGE_TEXT)]))
    )
    expected = [(1, "http://new/"), (2, "http://new/"), (3, "http://new/"), (9, None)]
    assert collect_sorted(merged_df, "page_id", "refers_to_url") == expected

    orphans_df = warc.resolve_revisits(existing_df.filter("page_id < 3"))
    assert (
        collect_sorted(orphans_df, "payload_bytes", "refers_to") == [(None, None)] * 2
    )


THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a/\r\n\tfolded\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


@pytest.mark.parametrize(
    "archive",
    [THIRD_PARTY_WARC, gzip.compress(THIRD_PARTY_WARC)],
    ids=["plain", "gzip"],
)
def test_parses_third_party_archives(archive):
    (record,) = warc_format.parse_records(archive)
    assert (record["url"], record["page_id"]) == ("http://a/ folded", None)
    assert record["payload"] == b"body"
    assert record["payload_digest"] == hashlib.sha1(b"body").hexdigest()


def test_rejects_corrupt_archives():
    (record,) = warc_format.parse_records(THIRD_PARTY_WARC)
    tampered = warc_format.format_record(record).replace(b"body", b"bony")
    for corrupt in (
        THIRD_PARTY_WARC[:-8],
        b"junk\n" + THIRD_PARTY_WARC,
        gzip.compress(THIRD_PARTY_WARC)[:-20],
        tampered,
    ):
        pytest.raises(ValueError, list, warc_format.parse_records(corrupt))
