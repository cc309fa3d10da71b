from __future__ import annotations

import base64
import gzip
import random
import zlib
from hashlib import sha1
from io import BytesIO

import pytest

from starloom.llm import warc
from starloom.llm.queries import archived_pages
from starloom.llm.warc_format import HEADERS, serialize_record, parse_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_records, records

# Synthetic pages, two of which attempt WARC header injection.
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    (50, None, generate_text(1, 100_000)),
    (51, "http://example.org/é x\r\nWARC-Type: revisit", generate_text(1, 100_000)),
    (52, "", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n"),
    (-7, "http://example.org/", "one"),
    (None, "http://example.org/", "one"),
]


def digest(data):
    return base64.b32encode(sha1(data).digest()).decode()


def brute_force_warc_records(pages):
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    max_page_ids = {
        payload: page_id
        for page_id, payload in sorted(pair for pair in payloads if pair[0] is not None)
    }
    return [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "record_type": (
                "response" if page_id == max_page_ids[payload] else "revisit"
            ),
            "refers_to": (
                None if page_id == max_page_ids[payload] else max_page_ids[payload]
            ),
        }
        for page_id, payload in payloads
    ]


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


@pytest.mark.parametrize("rows", [PAGES, []])
def test_report_matches_brute_force_on_edge_cases(spark, tmp_path, rows):
    pages_df = with_conflicting_columns(
        create_pages_df(spark, rows), "payload", "date", "record_type"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        archived_pages(spark, str(tmp_path)),
        brute_force_warc_records(records(pages_df)),
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir),
        brute_force_warc_records(read_records(sample_dir, "pages")),
    )


def test_deduplicated_archives_are_well_formed_and_payloads_round_trip(spark, tmp_path):
    raw_dir = tmp_path / "as crawled 100%"
    deduped_dir = tmp_path / "deduplicated"
    crawled_df = warc.build_response_records(
        create_pages_df(spark, [*PAGES, PAGES[-3]]), "2024-05-01T00:00:00Z"
    )
    assert warc.write_archives(crawled_df, str(raw_dir)) == len(PAGES) + 1
    warc.write_archives(
        warc.deduplicate(warc.read_archives(spark, str(raw_dir)), min_bytes=2),
        str(deduped_dir),
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(crawled_df, str(deduped_dir))

    written = []
    for archive in deduped_dir.glob("*.warc.gz"):
        data = archive.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            header_bytes, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
            version, *lines = header_bytes.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            block = body[:-4]
            data = decompressor.unused_data
            assert (version, body[-4:], int(headers["Content-Length"])) == (
                "WARC/1.1",
                b"\r\n\r\n",
                len(block),
            )
            assert headers["WARC-Block-Digest"] == f"sha1:{digest(block)}"
            written.append((headers, block.partition(b"\r\n\r\n")[2]))
    responses = {
        fields["WARC-Record-ID"]: payload
        for fields, payload in written
        if fields["WARC-Type"] == "response"
    }
    large_payloads = [payload for payload in responses.values() if len(payload) >= 2]
    assert (len(large_payloads), len(responses) - len(large_payloads)) == (
        len(set(large_payloads)),
        6,
    )
    for headers, payload in written:
        if headers["WARC-Type"] == "revisit":
            assert (payload, headers["WARC-Refers-To-Date"]) == (
                b"",
                "2024-05-01T00:00:00Z",
            )
            assert (
                headers["WARC-Payload-Digest"]
                == f"sha1:{digest(responses[headers['WARC-Refers-To']])}"
            )

    restored_df = warc.resolve_revisits(warc.read_archives(spark, str(deduped_dir)))
    assert_same_rows(
        restored_df.select("page_id", "payload"),
        crawled_df.select("page_id", "payload"),
    )


@pytest.mark.parametrize(
    "rows",
    [[*PAGES, PAGES[-3], *((100 + n, f"copy/{n}", "hot") for n in range(600))], []],
)
def test_per_file_rewrite_matches_dataframe_deduplication(
    spark, tmp_path, many_tasks, rows
):
    raw_dir = tmp_path / "as crawled 100%"
    deduped_dir = tmp_path / "deduplicated"
    raw_df = warc.build_response_records(create_pages_df(spark, rows))
    warc.write_archives(raw_df, str(raw_dir))
    assert warc.deduplicate_archives(
        spark, str(raw_dir), str(deduped_dir), min_bytes=2
    ) == len(rows)
    assert len(list(deduped_dir.glob("*.warc.gz"))) == len(
        list(raw_dir.glob("*.warc.gz"))
    )
    before_df, after_df = (
        warc.read_archives(spark, str(directory))
        for directory in (raw_dir, deduped_dir)
    )
    assert_same_rows(after_df, warc.deduplicate(before_df, min_bytes=2))
    assert_same_rows(
        warc.resolve_revisits(after_df).select("page_id", "payload"),
        raw_df.select("page_id", "payload"),
    )
    with pytest.raises(FileExistsError):
        warc.deduplicate_archives(spark, str(raw_dir), str(raw_dir))


def test_revisits_point_to_latest_response_and_orphans_are_preserved(spark):
    old_df = warc.deduplicate(
        warc.build_response_records(
            create_pages_df(spark, [(1, "a", "same"), (2, "b", "same")])
        )
    )
    merged_df = warc.deduplicate(
        old_df.union(
            warc.build_response_records(create_pages_df(spark, [(3, "c", "same")]))
        )
    )
    assert sorted(
        (row["page_id"], row["original_url"]) for row in records(merged_df)
    ) == [(1, "c"), (2, "c"), (3, None)]
    (orphan,) = records(warc.resolve_revisits(old_df.filter("page_id = 1")))
    assert (orphan["payload"], orphan["refers_to"]) == (None, None)


def test_parser_skips_unsupported_record_types_and_rejects_corrupt_archives():
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    dns = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: dns:\r\n x\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for archive in (warcinfo + dns, gzip.compress(warcinfo + dns)):
        assert [
            (row["url"], row["payload"]) for row in parse_records(BytesIO(archive))
        ] == [("dns: x", b"abc")]
    for corrupt_archive in (dns[:-6], b"junk\r\n" + dns):
        with pytest.raises(ValueError):
            list(parse_records(BytesIO(corrupt_archive)))


def test_parser_reads_archive_lazily():
    payload = random.Random(0).randbytes(2**18)
    record = {
        **dict.fromkeys(HEADERS),
        "record_type": "response",
        "http_head": None,
        "payload": payload,
    }
    archive = BytesIO(serialize_record(record) * 64)
    record_iter = parse_records(archive)
    assert next(record_iter)["payload"] == payload
    assert archive.tell() <= 2**21
    assert sum(row["payload"] == payload for row in record_iter) == 63
