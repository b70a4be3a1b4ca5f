"""Tests for input validation, landing, fetching and the document store."""

import hashlib
import io
import json
import os
import urllib.error
import urllib.request
from datetime import datetime

import pytest

from rulescope.operators.bronze import parse_documents
from rulescope.sources.api import Listing, fetch_listing, extract_listing_documents
from rulescope.sources.document_store import FolderStore, write_listing
from rulescope.sources.downloads import sync_files
from rulescope.sources.fetching import FetchError, HttpFetcher, Response, fetch_body
from rulescope.sources.inputs import Inputs
from rulescope.sources.landing import land, land_folder, split_documents
from rulescope.storage import tables
from rulescope.storage.scratch import create_local_dataframe
from rulescope.storage.tables import TableError
from tests.support import (
    CallLog,
    make_document,
    make_df,
    make_landing_row,
    collect_sorted_rows,
    write_inputs,
)


def populate_folder(folder, contents: dict[str, bytes]) -> str:
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return str(folder)


def make_documents_df(spark, *document_numbers):
    return make_df(
        spark,
        tables.DOCUMENTS,
        [{"document_number": number} for number in document_numbers],
    )


@pytest.mark.parametrize(
    ("ddl", "complaint"),
    [
        (None, "topic_terms is missing"),
        ("term string", "topic must be string but is missing"),
        ("term int, topic string", "term must be string but is int"),
    ],
)
def test_missing_table_or_invalid_schema_raises_descriptive_error(
    spark, tmp_path, ddl, complaint
):
    if ddl:
        create_local_dataframe(spark, ddl, []).write.parquet(
            str(tmp_path / "topic_terms.parquet")
        )
    with pytest.raises(TableError, match=complaint):
        Inputs(spark, str(tmp_path)).read(tables.TOPIC_TERMS)


def test_extra_input_columns_are_ignored(spark, tmp_path):
    df = create_local_dataframe(
        spark, "extra int, topic string, term string", [(1, "labor", "007")]
    )
    df.write.parquet(str(tmp_path / "topic_terms.parquet"))
    assert collect_sorted_rows(
        Inputs(spark, str(tmp_path)).read(tables.TOPIC_TERMS)
    ) == [("007", "labor")]


def test_land_folder_appends_raw_responses_and_quarantines_malformed_json(
    spark, warehouse, tmp_path
):
    existing_row = make_landing_row(make_document("a"))
    land(warehouse, make_df(spark, tables.LANDING, [existing_row]), "first")
    # The malformed responses are synthetic test data.
    responses = {
        "page 1+%.json": '{\n  "results": ["é"]\r\n}\n'.encode(),
        "busy.json": b"<html>",
        "empty.json": b"",
        "many.bundle": b"[]\x1e[]\x1e\x1e{cut\x1e",
        "_SUCCESS": b"",
    }
    now = datetime(2025, 1, 2, 3)
    load = land_folder(
        warehouse, populate_folder(tmp_path / "responses", responses), now
    )

    new_rows = [(responses["page 1+%.json"].decode(), now, "page 1+%.json")]
    new_rows += [("[]", now, "many.bundle")] * 2
    assert collect_sorted_rows(warehouse.read(tables.LANDING)) == sorted(
        [existing_row, *new_rows], key=repr
    )
    assert collect_sorted_rows(load.quarantined, "raw_json", "_source_file") == [
        ("", "empty.json"),
        ("", "many.bundle"),
        ("<html>", "busy.json"),
        ("{cut", "many.bundle"),
    ]


def test_land_appends_to_input_files_and_is_idempotent_per_load(spark, warehouse):
    inputs = Inputs(
        spark, write_inputs(warehouse.root, {tables.LANDING: [make_landing_row()]})
    )
    batch_df = make_df(
        spark, tables.LANDING, [make_landing_row(make_document("a"))] * 2
    )
    for load_name in ("one", "one", "two"):
        land(warehouse, batch_df, load_name)
    assert (
        warehouse.read(tables.LANDING).count()
        == inputs.read(tables.LANDING).count()
        == 5
    )


def test_unwrapped_documents_are_parsed_regardless_of_leading_whitespace(spark):
    rows = [
        (prefix + json.dumps(make_document("a")), None, None)
        for prefix in ("", " ", "\r\n\t")
    ]
    pages_df = split_documents(make_df(spark, tables.LANDING, rows))
    assert (
        collect_sorted_rows(parse_documents(pages_df), "document_number")
        == [("a",)] * 3
    )


def test_resumed_crawl_fetches_only_missing_pages(warehouse, tmp_path):
    calls = CallLog(tmp_path / "calls")
    outage_marker = tmp_path / "outage"

    def fake_fetcher(url):
        page_number = int(url.rpartition("=")[2])
        calls.add(page_number)
        if page_number == 4 and outage_marker.exists():
            yield Response(200, b'{"results": [{"cut')
            return
        yield Response(503, b"busy")
        results = [make_document(f"d{n}") for n in range(9)][
            2 * page_number - 2 : 2 * page_number
        ]
        yield Response(200, json.dumps({"count": 9, "results": results}).encode())

    listing = Listing("https://api.example/documents.json", page_size=2)
    outage_marker.touch()
    with pytest.raises(FetchError, match="1 of 5 pages failed"):
        fetch_listing(warehouse, listing, fake_fetcher, "monday", pages_per_load=3)
    outage_marker.unlink()
    landed_df = fetch_listing(warehouse, listing, fake_fetcher, "monday")

    # Each run also fetches the first page to get the page count.
    assert calls.values() == [1, 1, 1, 2, 3, 4, 4, 5]
    assert collect_sorted_rows(
        extract_listing_documents(landed_df), "document_number", "page", "position"
    ) == [(f"d{n}", n // 2 + 1, n % 2 + 1) for n in range(9)]
    assert fetch_listing(warehouse, listing, fake_fetcher, "tuesday").count() == 5
    assert warehouse.read(tables.LANDING).count() == 10


@pytest.mark.parametrize(
    ("answers", "statuses"),
    [
        ([429, None, 503, 200], [429, None, 503, 200]),
        ([404, 200], [404]),
        ([500] * 9, [500] * 4),
    ],
)
def test_http_fetcher_retries_only_transient_errors(monkeypatch, answers, statuses):
    status_iter = iter(answers)

    def fake_urlopen(url, timeout):
        status = next(status_iter)
        if status is None:
            raise TimeoutError
        if status != 200:
            raise urllib.error.HTTPError(url, status, "refused", None, None)
        return urllib.response.addinfourl(io.BytesIO(b"body"), {}, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = HttpFetcher(first_pause_seconds=0)("https://files.example/a.pdf")
    assert [response.status for response in responses] == statuses


def test_http_fetcher_rejects_file_urls():
    with pytest.raises(FetchError, match="Not an HTTP address"):
        fetch_body(HttpFetcher(), "file:///made/up/for/the/test")


def test_listing_includes_only_non_empty_files_with_exact_extension(
    spark, warehouse, tmp_path
):
    names = ["a.pdf", "a (1)+%.pdf", "b.PDF", "c.pdf.tmp", "d.pdf.pdf"]
    folder = populate_folder(
        tmp_path / "store", {**dict.fromkeys(names, b"\xff1"), "e.pdf": b""}
    )
    digest = hashlib.sha256(b"\xff1").hexdigest()
    listing_df = write_listing(
        warehouse, FolderStore(spark, folder), make_documents_df(spark, "a", "a")
    )
    assert collect_sorted_rows(listing_df) == [
        ("a (1)+%", "a (1)+%.pdf", 2, digest, False),
        ("a", "a.pdf", 2, digest, True),
        ("d.pdf", "d.pdf.pdf", 2, digest, False),
    ]


def test_store_supports_file_names_that_spark_ignores_or_rejects(
    spark, warehouse, tmp_path
):
    special_names = [".2024-3", "2024:2", "_2024-2"]
    store = FolderStore(
        spark,
        populate_folder(
            tmp_path / "store", {f"{name}.pdf": b"text" for name in special_names}
        ),
    )
    documents_df = make_documents_df(spark, *special_names)
    listing_df = write_listing(warehouse, store, documents_df)
    assert collect_sorted_rows(listing_df, "document_number") == [
        (name,) for name in special_names
    ]
    assert collect_sorted_rows(store.read(documents_df)) == [
        (name, b"text") for name in special_names
    ]
    assert (
        collect_sorted_rows(sync_files(warehouse, store, documents_df, None), "status")
        == [("present",)] * 3
    )


def test_sync_rehashes_only_files_with_changed_size_or_mtime(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "store"
    store = FolderStore(
        spark, populate_folder(folder, {"kept.pdf": b"old", "touched.pdf": b"old"})
    )
    rows = [
        {"document_number": name, "pdf_url": "u"}
        for name in ("fetched", "kept", "touched")
    ]

    def sync_and_get_digests():
        documents_df = make_df(spark, tables.DOCUMENTS, rows)
        status_df = sync_files(
            warehouse, store, documents_df, lambda url: [Response(200, b"old")]
        )
        return [
            digest
            for _, digest in collect_sorted_rows(
                status_df, "document_number", "content_sha256"
            )
        ]

    old_digest, new_digest = (
        hashlib.sha256(content).hexdigest() for content in (b"old", b"new")
    )
    assert sync_and_get_digests() == [old_digest] * 3
    # Changing the content while preserving size and mtime reveals whether a file is re-read.
    for path in folder.iterdir():
        mtime_ns = path.stat().st_mtime_ns + 10**9 * (path.stem == "touched")
        path.write_bytes(b"new")
        os.utime(path, ns=(mtime_ns, mtime_ns))
    assert sync_and_get_digests() == [old_digest, old_digest, new_digest]


def test_store_prevents_path_traversal_via_document_number(spark, tmp_path):
    (tmp_path / "outside.pdf").write_bytes(b"private")
    store = FolderStore(
        spark, populate_folder(tmp_path / "the store", {"a.pdf": b"A", "b.pdf": b"B"})
    )
    # The malicious document numbers are synthetic test data.
    requested_df = make_documents_df(
        spark, "a", "a", "../outside", str(tmp_path / "outside"), "*", None
    )
    assert collect_sorted_rows(store.read(requested_df)) == [("a", b"A")]


def test_sync_downloads_missing_files_once_and_continues_after_failures(
    spark, warehouse, tmp_path
):
    calls = CallLog(tmp_path / "calls")

    def fake_fetcher(url):
        calls.add(url)
        if url == "crash":
            raise ConnectionError("A failure made up for the test")
        yield from (Response(None), Response(404, b"gone"), Response(200, b""))
        if url != "gone":
            yield from (Response(200, b"first"), Response(200, b"second"))

    urls = {"have": "x", "empty": "e", "new": "n", "no": "", "../up": "u"}
    urls |= {"f1": "gone", "f2": "crash"}
    rows = [{"document_number": number, "pdf_url": url} for number, url in urls.items()]
    documents_df = make_df(spark, tables.DOCUMENTS, rows)
    store = FolderStore(
        spark,
        populate_folder(tmp_path / "store", {"have.pdf": b"old", "empty.pdf": b""}),
    )

    def sync_and_get_statuses():
        status_df = sync_files(warehouse, store, documents_df, fake_fetcher)
        return dict(collect_sorted_rows(status_df, "document_number", "status"))

    unchanged_statuses = {"have": "present", "no": "no_url", "../up": "bad_name"}
    unchanged_statuses |= {"f1": "failed", "f2": "failed"}
    assert sync_and_get_statuses() == {
        **unchanged_statuses,
        "empty": "downloaded",
        "new": "downloaded",
    }
    assert sync_and_get_statuses() == {
        **unchanged_statuses,
        "empty": "present",
        "new": "present",
    }
    assert calls.values() == ["crash", "crash", "e", "gone", "gone", "n"]
    stored_files = {
        path.name: path.read_bytes() for path in (tmp_path / "store").iterdir()
    }
    assert stored_files == {
        "have.pdf": b"old",
        "empty.pdf": b"first",
        "new.pdf": b"first",
    }
