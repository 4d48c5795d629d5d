"""Compressed storage for token ids, with random access to each document.

Each document is one zstandard frame. Short frames compress poorly on their own, so all frames share
a dictionary trained on serialized token id arrays. A store is a folder containing:

- ``part-N.zst``: the frames for one ``doc_id`` range, in order; token ids are little-endian uint16,
  or uint32 if the vocabulary requires it;
- ``dictionary.zdict``: the shared compression dictionary;
- ``index``: a Parquet table with the part, offset and length of each document's frame;
- ``manifest.json``: the dictionary and tokenizer hashes and per-part totals. It is written last and
  acts as the commit marker, so a store is not valid without it.
"""

import hashlib
import itertools
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64
from tokenizers import Tokenizer

from wheelsdown.llm import columns
from wheelsdown.llm.byte_pairs import worker_encoder
from wheelsdown.llm.ranges import Ranges
from wheelsdown.llm.tasks import (
    SLICE_BYTES,
    Batches,
    committed_file,
    map_batches,
    open_file,
    iter_rows,
    save,
    resolve_arrow_uri,
    slice_by_text_bytes,
)
from wheelsdown.llm.words import build_list_array, lengths_to_offsets
from wheelsdown.sources import files

INDEX_SCHEMA = (
    "doc_id long, part int, offset long, n_bytes long, first_token long, n_tokens long"
)
BYTES_PER_SAMPLE = 4096


class CorruptStoreError(ValueError):
    """Raised when the files of a token store are inconsistent with each other."""


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 2**16,
    dictionary_samples: int = 2000,
    parts: int | None = None,
) -> dict:
    """Tokenize each full text, append ``end_id``, write the store and return its manifest.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by text hash. Every
    row is written, including duplicates; a null or empty text is encoded as just ``end_id``.
    ``parts`` is the number of part files and defaults to the number of shuffle partitions. The
    dictionary is trained on at most ``dictionary_samples`` samples of up to ``BYTES_PER_SAMPLE``
    bytes, which affects only the compression ratio.

    Raises ``FileExistsError`` if the folder already holds a store. A run that failed during
    encoding can be retried in the same folder.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/dictionary.zdict"):
        raise FileExistsError(
            f"{folder} already holds a token store, or the start of one"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    encoding = spark.sparkContext.broadcast(tokenizer_json), id_type, end_id

    texts = docs.select(columns.doc_id(), columns.text())
    dictionary = _train_dictionary(
        texts, encoding, dictionary_bytes, dictionary_samples
    )

    keyed_texts = texts.withColumn("tie", xxhash64("text"))
    sort_key = struct("doc_id", "tie")
    ranges = Ranges.over(keyed_texts, sort_key, parts)
    sorted_texts = ranges.sort(
        keyed_texts.withColumn("range", ranges.of(sort_key)), "doc_id", "tie"
    )
    writer_args = resolve_arrow_uri(spark, folder), dictionary, encoding
    temp_index_path = f"{folder}/index.{uuid.uuid4().hex}.open"
    index = save(
        map_batches(sorted_texts, _write_part, INDEX_SCHEMA, *writer_args),
        temp_index_path,
    )

    part_totals = index.groupBy("part").agg(
        count("*").alias("n_documents"),
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_bytes")),
    )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "parts": [part.asDict() for part in sorted(part_totals.collect())],
    }
    files.write_bytes(spark, f"{folder}/dictionary.zdict", dictionary)
    files.rename(spark, temp_index_path, f"{folder}/index")
    temp_manifest_path = f"{folder}/_manifest.{uuid.uuid4().hex}.open"
    files.write_json(spark, temp_manifest_path, manifest, indent=2)
    files.rename(spark, temp_manifest_path, f"{folder}/manifest.json")
    return manifest


def read_tokens(
    spark: SparkSession, folder: str, where: Column | str = "true", packed: bool = False
) -> DataFrame:
    """Read a store as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset within the store. ``where`` filters the index, so only
    the frames of matching documents are read. ``ids`` is an array or, if ``packed``, a binary value
    of little-endian unsigned 32-bit integers.
    """
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    dictionary = files.read_bytes(spark, f"{folder}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise CorruptStoreError(
            f"The dictionary in {folder} is not the one of its manifest"
        )
    index = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(files.escape_glob(f"{folder}/index"))
        .filter(where)
    )
    num_partitions = max(1, len(manifest["parts"]))
    sorted_index = index.repartitionById(num_partitions, "part").sortWithinPartitions(
        "part", "offset"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    reader_args = resolve_arrow_uri(spark, folder), dictionary, manifest, packed
    return map_batches(sorted_index, _read_frames, schema, *reader_args)


def _part_file_name(part: int) -> str:
    return f"part-{part:06d}.zst"


def _encode_to_bytes(
    texts: pa.Array, tokenizer_json: Broadcast, id_type: str, end_id: int
) -> list[bytes]:
    end_bytes = np.array(end_id, id_type).tobytes()
    return [
        ids + end_bytes
        for ids in worker_encoder(tokenizer_json.value, id_type).encode(texts)
    ]


def _train_dictionary(
    texts: DataFrame, encoding: tuple, size: int, max_samples: int
) -> bytes:
    sampled_texts = columns.hash_sample(texts, struct("doc_id", "text"), max_samples)
    encoded = map_batches(
        sampled_texts, _encode_samples, "ids binary", encoding
    ).distinct()
    samples = [
        ids for (ids,) in encoded.orderBy(xxhash64("ids")).limit(max_samples).collect()
    ]
    if len(samples) < 16 or sum(map(len, samples)) <= size:
        # Not enough training data; fall back to a zstandard raw content dictionary.
        return b"".join(samples)[:size].ljust(8)
    return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()


def _encode_samples(batches: Batches, encoding: tuple) -> Iterator[dict]:
    for batch in slice_by_text_bytes(batches):
        yield {
            "ids": [
                ids[:BYTES_PER_SAMPLE]
                for ids in _encode_to_bytes(batch["text"], *encoding)
            ]
        }


def _write_part(
    batches: Batches, folder: str, dictionary: bytes, encoding: tuple
) -> Iterator[dict]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, write_checksum=True, write_dict_id=False
    )
    slices = slice_by_text_bytes(batches, 4 * SLICE_BYTES)
    for part, part_batches in itertools.groupby(
        slices, lambda batch: batch["range"][0].as_py()
    ):
        n_bytes = n_tokens = 0
        with committed_file(folder, _part_file_name(part)) as stream:
            for batch in part_batches:
                encoded = _encode_to_bytes(batch["text"], *encoding)
                frames = [compressor.compress(ids) for ids in encoded]
                frame_sizes = np.array([len(frame) for frame in frames])
                token_counts = (
                    np.array([len(ids) for ids in encoded])
                    // np.dtype(encoding[1]).itemsize
                )
                stream.write(b"".join(frames))
                yield {
                    "doc_id": batch["doc_id"],
                    "part": batch["range"],
                    "offset": n_bytes + lengths_to_offsets(frame_sizes)[:-1],
                    "n_bytes": frame_sizes,
                    "first_token": n_tokens + lengths_to_offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                }
                n_bytes, n_tokens = (
                    n_bytes + frame_sizes.sum(),
                    n_tokens + token_counts.sum(),
                )


def _read_frames(
    batches: Batches, folder: str, dictionary: bytes, manifest: dict, packed: bool
) -> Iterator[dict]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for part, entries in itertools.groupby(
        iter_rows(batches), lambda entry: entry["part"]
    ):
        part_token_offset = sum(
            totals["n_tokens"] for totals in manifest["parts"] if totals["part"] < part
        )
        with open_file(f"{folder}/{_part_file_name(part)}") as stream:
            for chunk in itertools.batched(entries, 256):
                frames = (
                    stream.read_at(entry["n_bytes"], entry["offset"]) for entry in chunk
                )
                token_arrays = [
                    np.frombuffer(
                        decompressor.decompress(frame), manifest["id_type"]
                    ).astype("<u4")
                    for frame in frames
                ]
                token_counts = [len(ids) for ids in token_arrays]
                if token_counts != [entry["n_tokens"] for entry in chunk]:
                    raise CorruptStoreError(
                        f"{_part_file_name(part)} does not match the index"
                    )
                if packed:
                    ids = pa.array([array.tobytes() for array in token_arrays])
                else:
                    ids = build_list_array(
                        np.concatenate(token_arrays).view("<i4"),
                        lengths_to_offsets(token_counts),
                    )
                yield {
                    "doc_id": pa.array(
                        [entry["doc_id"] for entry in chunk], pa.int64()
                    ),
                    "start": [
                        part_token_offset + entry["first_token"] for entry in chunk
                    ],
                    "n_tokens": token_counts,
                    "ids": ids,
                }
