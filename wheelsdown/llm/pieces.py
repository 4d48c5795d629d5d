"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

Randomly dropping merges exposes a model to many segmentations of the same word. A hash of the seed,
document, position and piece replaces the random number generator, so the result is independent of
partitioning and a retried task produces the same ids. Use a different seed for each epoch. No
shuffle is required.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from wheelsdown.llm import columns
from wheelsdown.llm.piece_model import worker_model
from wheelsdown.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_by_row_count,
    slice_by_text_bytes,
)
from wheelsdown.session import spread


def encode_pieces(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode back to the text. Without dropout, the ids match the
    SentencePiece library, except that a literal U+2581 is encoded as bytes so that it does not
    decode to a space. Null and empty texts produce no ids, and invalid UTF-8 is replaced first.
    Rows with the same ``doc_id`` and text get the same ids, even if ``doc_id`` is null. The model
    must be a BPE model with byte fallback and no normalization.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"The dropout is a probability, not {dropout}")
    doc_seed = xxhash64(lit(seed), columns.doc_id(), columns.text()).alias("key")
    texts = docs.select(
        columns.doc_id(), doc_seed, make_valid_utf8(columns.text()).alias("text")
    )
    schema = "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    return map_batches(
        spread(texts), _encode, schema, _broadcast_model(docs, model_file), dropout
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null lists, null ids and control ids produce no text; an out-of-vocabulary id raises an error.
    """
    token_ids = encoded.select(columns.doc_id(), "ids")
    model = _broadcast_model(encoded, model_file)
    decoded = map_batches(token_ids, _decode, "doc_id long, text binary", model)
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    proto = Path(model_file).read_bytes()
    worker_model(
        proto
    )  # Fail on the driver, rather than in every task, if the model is unsupported.
    return df.sparkSession.sparkContext.broadcast(proto)


def _encode(batches: Batches, proto: Broadcast, dropout: float) -> Iterator[dict]:
    model = worker_model(proto.value)
    for batch in slice_by_text_bytes(batches, SLICE_BYTES // 4):
        ids = model.encode(batch["text"], batch["key"].to_numpy(), dropout)
        yield {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "lossless": pc.equal(model.decode(ids), batch["text"].cast(pa.binary())),
        }


def _decode(batches: Batches, proto: Broadcast) -> Iterator[dict]:
    model = worker_model(proto.value)
    for batch in slice_by_row_count(batches, 256):
        yield {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
