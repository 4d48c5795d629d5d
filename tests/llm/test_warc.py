"""Test WARC archive round trips, byte-for-byte reproducibility and atomic commits."""

import base64
import gzip
import hashlib

import pytest

from tests.llm.corpus import sorted_rows, random_words, text, with_conflicting_columns
from wheelsdown.llm.warc import (
    read_archive,
    read_manifest,
    restore_pages,
    write_archive,
)
from wheelsdown.session import create_local_dataframe
from wheelsdown.sources import files

ROWS = [
    (i, f"https://site.test/{i}", text(random_words(i % 45, 150))) for i in range(50)
]
# Synthetic page 62 attempts header injection via its URL and record injection via its HTML.
ROWS += [
    (60, None, None),
    (61, "u", ""),
    (62, "a\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n𠮷"),
]
ROWS += [
    (None, "u", ROWS[7][2]),
    *[(70, "u", "twice")] * 2,
    (71, "u", text(random_words(1, 20_000))),
]


def pages(spark, rows=ROWS):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(pages(spark), str(archive_dir), file_bytes=5000, ranges=3)
    return archive_dir


def test_round_trip_restores_all_pages_and_deduplicates_payloads(spark, archive):
    archive_df = read_archive(spark, str(archive))
    records = archive_df.collect()
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    payload_metadata = [
        (row.page_id, row.payload_bytes, row.payload_digest) for row in records
    ]
    assert sorted_rows(payload_metadata) == sorted_rows(
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for page_id, data in payloads
    )
    revisits = [
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    ]
    expected = [
        *((page_id, page_id + 45) for page_id in range(5)),
        (60, 61),
        (None, 7),
        (70, 70),
    ]
    assert sorted_rows(revisits) == sorted_rows(expected)
    assert len({row.record_id for row in records}) == len(ROWS)
    restored = restore_pages(archive_df).select("page_id", "html").collect()
    assert sorted_rows(restored) == sorted_rows(
        (page_id, html or "") for page_id, _, html in ROWS
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    entries = sorted(read_manifest(spark, str(archive)).collect())
    warc_files = read_warc_files(archive)
    assert [entry.file for entry in entries] == list(warc_files) and len(entries) > 6
    ids = [
        page_id
        for entry in entries
        for page_id in (entry.first_page_id, entry.last_page_id)
    ]
    assert ids == [None, *sorted(ids[1:])]
    for entry in entries:
        assert hashlib.sha256(warc_files[entry.file]).hexdigest() == entry.sha256
        assert entry.n_bytes <= 5000 or entry.n_records == 1
        assert gzip.decompress(warc_files[entry.file]).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )


def test_failed_write_commits_nothing_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch
):
    reordered_df = pages(spark, ROWS[::-1]).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "rename", None)
        write_archive(reordered_df, str(tmp_path), file_bytes=5000, ranges=3)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    write_archive(reordered_df, str(tmp_path), file_bytes=5000, ranges=3)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_archive(reordered_df, str(tmp_path))

    name, content = next(iter(read_warc_files(tmp_path).items()))
    # Deliberately corrupt a file to verify that the reader detects it.
    corrupted = gzip.decompress(content).replace(b"200 OK", b"200 NO")
    (tmp_path / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [[], [(1, "u", "tiny"), (2, "u", "tiny")]])
def test_payloads_below_revisit_threshold_are_stored_as_responses(
    spark, tmp_path, rows
):
    write_archive(pages(spark, rows), str(tmp_path), revisit_from_bytes=5)
    records = read_archive(spark, str(tmp_path)).collect()
    assert [row.record_type for row in records] == ["response"] * len(rows)
