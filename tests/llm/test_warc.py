"""Test WARC archive round trips and corruption detection."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pytest

from quotemill.llm import queries, warc
from quotemill.llm.warc_format import build_compressed_record, read_records
from tests.llm.support import collect_sorted, read_table_rows, table


def create_pages_df(spark, rows):
    return table(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


def get_length_and_digest(html):
    content = (html or "").encode()
    return len(content), base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages: one body mimics WARC record framing, and one URL attempts header injection.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\0"
    large_html = random.Random(1).randbytes(1 << 21).hex()
    rows = [
        (None, "/", "same"),
        (1, None, None),
        (2, "/", ""),
        (3, "/é\r\nPage-ID: 9", fake_record),
        (4, "/", large_html),
    ]
    rows += [(5, "/", "same"), (5, "/", "same"), (6, "/b", "same"), (7, "/", "Same")]
    files_df = warc.write_archives(create_pages_df(spark, rows), str(tmp_path))
    records_df = warc.read_archives(spark, str(tmp_path))
    original_ids = {None: 5, 2: 1, 6: 5}
    assert collect_sorted(warc.build_page_index(records_df)) == [
        (
            page_id,
            *get_length_and_digest(html),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            None,
        )
        for page_id, _, html in rows
    ]
    records = records_df.collect()
    payloads = {
        r.fields["warc-record-id"]: r.payload.decode()
        for r in records
        if r.record_type == "response"
    }
    resolved = [
        payloads[r.fields.get("warc-refers-to", r.fields["warc-record-id"])]
        for r in records
    ]
    assert sorted(resolved) == sorted(html or "" for *_, html in rows)
    assert {row.file: row.bytes for row in files_df.collect()} == {
        f.name: f.stat().st_size for f in tmp_path.iterdir()
    }
    assert sum(row.records for row in files_df.collect()) == len(rows)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.iterdir()
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "/", "ab"), (2, "/", "ab"), (3, "/", "éa"), (4, "/", "éa")]
    warc.write_archives(
        create_pages_df(spark, rows), str(tmp_path), least_revisit_bytes=3
    )
    index_df = warc.build_page_index(warc.read_archives(spark, str(tmp_path)))
    assert [row.refers_to for row in collect_sorted(index_df)] == [None, None, None, 3]


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), str(tmp_path / "new"))
    assert (
        warc.build_page_index(
            warc.read_archives(spark, str(tmp_path / "new"))
        ).collect()
        == []
    )


VALID_RECORD = build_compressed_record({"WARC-Type": "resource"}, b"content")


def corrupt_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


# Deliberately corrupted records, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "block does not match": corrupt_record(b"content", b"contest"),
    "where Content-Length says": corrupt_record(b"Length: 7", b"Length: 6"),
    "no WARC header": corrupt_record(b"Content-Length", b"Size"),
    "incorrect data check": VALID_RECORD[:-8] + b"\0\0\0\0" + VALID_RECORD[-4:],
    "incorrect header check": b"junk \x1f\x8b\x08 between records",
    "payload does not match": build_compressed_record(
        {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"content"
    ),
}


@pytest.mark.parametrize("reason", CORRUPT_RECORDS)
def test_reader_reports_corrupt_record_and_continues(reason):
    first, corrupted, last = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[reason] + VALID_RECORD)
    )
    assert reason in corrupted.error and corrupted.offset == len(VALID_RECORD)
    assert (first.payload, last.payload, last.error) == (b"content", b"content", None)
    assert last.offset == len(VALID_RECORD) + len(CORRUPT_RECORDS[reason])


def test_reader_reports_record_truncated_at_any_offset():
    for size in range(1, len(VALID_RECORD)):
        assert [
            record.error is None
            for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:size]))
        ] == [True, False]


def test_archived_pages(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages")
    first_id_by_html = {}
    actual = collect_sorted(queries.archived_pages(spark, sample_dir))
    for row, page_id, html in zip(actual, pages["page_id"], pages["html"], strict=True):
        original_id = first_id_by_html.setdefault(html or "", page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        assert row == (page_id, *get_length_and_digest(html), *type_and_ref, None)
