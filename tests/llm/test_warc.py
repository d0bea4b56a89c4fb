"""Test that WARC archives are read in full at any split size. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from closebook.llm.queries import run_warc_archive
from closebook.llm.warc_pages import read_pages, write_pages
from closebook.llm.warc_reader import read_warc
from tests.llm import corpora
from tests.llm.corpora import create_stored_df
from tests.support import assert_same_rows, collect_rows, shared_tables_dir

SCHEMA = "page_id bigint, url string, html string"


def member(payload: bytes, level: int = 6) -> bytes:
    fields = "WARC-Type: resource\r\nNote: a\r\n b\r\nnote: c"
    header = f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(payload)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", level)


@pytest.mark.parametrize("range_bytes", [97, 4096, 2**25])
def test_reads_each_record_once_and_ignores_embedded_gzip_headers(
    spark, tmp_path, range_bytes
):
    rng = random.Random(1)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(30))
    false_positives = [
        b"\x1f\x8b\x08" * 99,
        gzip.compress(b"no record") * 9,
        member(b"inner") * 3,
        nested_archive,
    ]
    payloads = [
        b"",
        *false_positives,
        *(rng.randbytes(size) for size in range(0, 400, 7)),
        member(b""),
    ]
    members = [member(payload, level=0) for payload in payloads]
    (tmp_path / "a crawl.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()

    records = read_warc(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    offsets = accumulate(map(len, members), initial=0)
    assert [(row.offset, row.payload) for row in records] == list(
        zip(offsets, payloads)
    )
    assert records[0].headers == {
        "warc-type": "resource",
        "note": "a b, c",
        "content-length": "0",
    }


@pytest.mark.parametrize("damaged", [0, 7, 19])
def test_raises_on_corrupt_record(spark, tmp_path, damaged):
    members = [member(random.Random(seed).randbytes(200)) for seed in range(20)]
    members[damaged] = members[damaged][:-9]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(PythonException, match="is damaged at byte"):
        read_warc(spark, str(tmp_path), 500).collect()


def test_edge_case_pages_round_trip(spark, target):
    pages = [
        (n, "https://example.org/", html)
        for n, html in corpora.assign_doc_ids(corpora.EDGE_CASE_TEXTS * 2)
    ]
    pages += [(1000 + n, None, "WARC/1.1\r\n\r\ncommon") for n in range(40)]
    pages += [
        (2000, "x", "é" * 10**6),
        (2000, "x", "é" * 10**6),
        (None, "a b\r\nWARC-Type: x", "one"),
    ]
    write_pages(
        corpora.with_clashing_columns(
            create_stored_df(spark, pages, SCHEMA), "text", "page"
        ),
        target,
    )

    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            n
            for n, _, other_html in pages
            if (other_html or "") == (html or "") and n is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        url = (url or "about:blank").replace(" ", "%20").replace("\r\n", "%0D%0A")
        record_type, *rest = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        expected.append((page_id, url, record_type, len(payload), digest, *rest))
    assert Counter(read_pages(spark, target, range_bytes=700).collect()) == Counter(
        expected
    )

    headers = [row.headers for row in read_warc(spark, target).collect()]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert {
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    } <= response_ids
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(target).iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: ") == len(pages)


def test_small_payloads_are_not_deduplicated_and_overwrite_is_rejected(spark, target):
    pages_df = create_stored_df(
        spark, [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")], SCHEMA
    )
    write_pages(pages_df, target, min_revisit_bytes=3)
    assert read_pages(spark, target).select(
        "page_id", "refers_to"
    ).dropna().collect() == [(4, 3)]
    with pytest.raises(FileExistsError):
        write_pages(pages_df, target)


def test_empty_input(spark, target):
    write_pages(create_stored_df(spark, [], SCHEMA), target)
    assert read_pages(spark, target).collect() == []


def test_generated_pages_match_reference_query(spark):
    records_df = run_warc_archive(spark, shared_tables_dir("sf0.01"))
    assert_same_rows(
        collect_rows(records_df), corpora.run_reference_query("archived_pages")
    )
