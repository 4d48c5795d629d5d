"""Deterministic, sharded writer and reader for WARC archives.

Pages are range-partitioned and sorted, with boundaries that depend only on their keys. Each range
is written by one task, which rolls over to a new file when the compressed size limit would be
exceeded. All headers and digests are derived from the rows, so output is byte-identical across runs
and task retries. Files are committed by rename, and the archive is committed by its manifest.
"""

import hashlib
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from wheelsdown.llm import warc_records as records
from wheelsdown.llm.columns import fingerprint
from wheelsdown.llm.ranges import Ranges
from wheelsdown.llm.skew import salted_join
from wheelsdown.llm.tasks import (
    Batches,
    to_column_batches,
    committed_file,
    map_batches,
    open_file,
    iter_rows,
    materialize,
    resolve_arrow_uri,
)
from wheelsdown.session import releasing_scratch, get_shuffle_partitions
from wheelsdown.sources import files

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
    }
)

_KEY_COLUMNS = ("page_id", "url", "content")


def write_archive(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 10**9,
    revisit_from_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    ranges: int | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, sorted by ID, URL and hash.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the page with the largest ID (then URL) is written as
    the response, and all others, including duplicates of that row, as revisit records. Null IDs
    sort first, and a null or empty URL is written as ``about:blank``. A file exceeds ``file_bytes``
    only if a single record does not fit. ``date`` is the capture time for all records. ``ranges``
    is the number of write tasks and defaults to the shuffle partition count. Empty input produces
    an empty manifest.

    Raises ``FileExistsError`` if ``folder`` already contains an archive. Partial output from a
    failed run is completed.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        fingerprint(payload).alias("content"),
        payload.alias("payload"),
    )
    key_ranges = Ranges.over(captures, struct(*_KEY_COLUMNS), ranges)
    staging_path = f"{folder}/_manifest.{uuid.uuid4().hex}.open"
    with releasing_scratch(spark):
        # Sort each duplicate marker next to its page; a join would shuffle the payloads again.
        duplicate_markers = _find_duplicate_payloads(captures, revisit_from_bytes)
        combined = captures.unionByName(duplicate_markers, allowMissingColumns=True)
        combined = combined.withColumn("range", key_ranges.of(struct(*_KEY_COLUMNS)))
        sorted_rows = key_ranges.sort(
            combined, *_KEY_COLUMNS, col("payload").isNotNull()
        )
        writer_args = resolve_arrow_uri(spark, folder), file_bytes, date
        manifest = map_batches(
            sorted_rows, _write_range, from_arrow_schema(MANIFEST_SCHEMA), *writer_args
        )
        manifest.repartition(1).sortWithinPartitions("file").write.json(staging_path)
    files.rename(spark, staging_path, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive manifest, with one row per committed file (see ``MANIFEST_SCHEMA``)."""
    reader = spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA))
    return reader.json(files.escape_glob(f"{folder}/manifest"), mode="FAILFAST")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the files in the manifest (see ``RECORD_SCHEMA``).

    Size and digest describe the full payload, even for revisits, whose ``payload`` is null.
    Digests, file sizes and record counts are verified, and a mismatch fails the job.
    """
    manifest = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    return map_batches(
        manifest,
        _read_files,
        from_arrow_schema(RECORD_SCHEMA),
        resolve_arrow_uri(spark, folder),
    )


def restore_pages(archived: DataFrame) -> DataFrame:
    """Rebuild (``page_id``, ``url``, ``html``) rows from archived records, resolving revisits."""
    responses = archived.where("record_type = 'response'")
    contents = responses.select(
        "record_id", col("payload").cast("string").alias("html")
    )
    join_key = coalesce("refers_to_record", "record_id").alias("record_id")
    return (
        archived.select("page_id", "url", join_key)
        .join(contents, "record_id")
        .drop("record_id")
    )


def _find_duplicate_payloads(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the keys of pages that share a payload, with the ``original`` page that stores it."""
    keys = materialize(
        captures.where(length("payload") >= min_bytes).drop("payload"), "page-keys"
    )
    groups = keys.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    duplicates = materialize(groups.where("copies > 1"), "originals")
    return salted_join(
        keys, duplicates, "content", count="copies", spread_by="page_id"
    ).drop("copies")


def _write_range(
    batches: Batches, folder: str, file_bytes: int, date: str
) -> Iterator[dict]:
    encoded = _encode_pages(iter_rows(batches), date)
    page, record = next(encoded, (None, None))
    for file_index in itertools.count():
        if page is None:
            return
        file_name = f"part-{page['range']:06d}-{file_index:05d}.warc.gz"
        warcinfo = _encode_warcinfo_record(file_name, date)
        entry = {"file": file_name, "n_records": 0, "first_page_id": page["page_id"]}
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        with committed_file(folder, file_name) as stream:
            stream.write(warcinfo)
            while page and (size + len(record) <= file_bytes or not entry["n_records"]):
                size += stream.write(record)
                checksum.update(record)
                entry.update(
                    n_records=entry["n_records"] + 1, last_page_id=page["page_id"]
                )
                page, record = next(encoded, (None, None))
        yield from to_column_batches(
            [entry | {"n_bytes": size, "sha256": checksum.hexdigest()}], MANIFEST_SCHEMA
        )


def _encode_pages(rows: Iterator[dict], date: str) -> Iterator[tuple[dict, bytes]]:
    for _, group in itertools.groupby(
        rows, lambda row: [row[name] for name in _KEY_COLUMNS]
    ):
        original, occurrences = None, itertools.count()
        for row in group:
            if row["payload"] is None:
                original = row["original"]
            else:
                yield row, _encode_page_record(row, next(occurrences), original, date)


def _encode_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return records.encode(
        fields, b"software: wheelsdown\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_page_record(
    page: dict, occurrence: int, original: dict | None, date: str
) -> bytes:
    def build_record_id(row: dict, index: int) -> str:
        return records.record_id(
            row["page_id"], row["url"], page["content"], index, date
        )

    http_headers = records.build_http_headers(page["payload"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": records.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": records.digest(page["payload"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None or build_record_id(original, 0) == fields["WARC-Record-ID"]:
        return records.encode(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": build_record_id(original, 0),
        "WARC-Refers-To-Target-URI": records.encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return records.encode(fields | revisit_fields, http_headers)


def _read_files(batches: Batches, folder: str) -> Iterator[dict]:
    for entry in iter_rows(batches):
        name, record_count = entry["file"], 0
        with open_file(f"{folder}/{name}") as stream:
            pages = (
                record
                for record in records.decode(stream)
                if record[0]["WARC-Type"] != "warcinfo"
            )
            for columns in to_column_batches(
                (_record_to_row(*page, name) for page in pages), RECORD_SCHEMA
            ):
                record_count += len(columns["file"])
                yield columns
            if (record_count, stream.size()) != (entry["n_records"], entry["n_bytes"]):
                raise records.CorruptArchiveError(
                    f"{name} differs from its entry in the manifest"
                )


def _record_to_row(fields: dict[str, str], block: bytes, file_name: str) -> dict:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    http_headers, body = records.parse_http_response(block)
    is_response = fields["WARC-Type"] == "response"
    if is_response and records.digest(body) != fields["WARC-Payload-Digest"]:
        raise records.CorruptArchiveError(
            f"The payload of {fields['WARC-Record-ID']} is damaged"
        )
    return {
        "page_id": get_int_field("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "payload": body if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "file": file_name,
    }
