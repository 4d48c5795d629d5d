"""Score documents with a recurrent language model trained on the corpus itself.

Three passes over the texts count all words, train the network and score every document.

Training is data-parallel. Documents are split into rounds. In each round, every task starts from
the same weights and trains on its own partition, then Spark averages the results, weighted by token
count. A small single-task warm-up round gives the hidden units a shared representation, without
which the averaged weights would be noise. Every training document is seen once per epoch.

The network predicts frequent words directly and all others through bins (see ``Lexicon``). The
number of rare words grows with the corpus, so their counts are joined rather than broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from wheelsdown.llm import columns, gru
from wheelsdown.llm.lexicon import NUM_BINS, Lexicon, count_words, lower_words
from wheelsdown.llm.tasks import (
    Batches,
    map_batches,
    materialize,
    materialize_with_cleanup,
    slice_by_text_bytes,
)
from wheelsdown.llm.words import build_list_array, lengths_to_offsets
from wheelsdown.session import spread

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, "
    "log_counts double, score double, rare_words array<string>"
)


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters.

    The network has ``units`` hidden units and a vocabulary of ``classes * gru.CLASS_SIZE`` tokens.
    The warm-up round uses about ``first_round_documents`` documents. The rest are split across
    ``rounds`` more rounds, and ``learning_rate`` is halved after each round. At most
    ``frequent_words`` word counts are broadcast.
    """

    units: int = 16
    classes: int = 48
    first_round_documents: int = 2000
    rounds: int = 2
    epochs: int = 1
    learning_rate: float = 0.02
    frequent_words: int = 2**21
    seed: int = 0

    def __post_init__(self):
        if not NUM_BINS < self.classes * gru.CLASS_SIZE <= 2**16 or self.rounds < 1:
            raise ValueError(
                f"The number of classes or of rounds is out of range: {self}"
            )


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    lexicon: Broadcast
    network: gru.Network

    def score(self, docs: DataFrame, held_out: Column | None = None) -> DataFrame:
        """Return each full text's log10 probability (``score``) and unigram baseline (``base_score``).

        Tokens are the ASCII-lowercased words plus an end token; a null or empty text has only the
        end token. ``n_known`` of the ``n_tokens`` occur among the ``train_tokens``. The unigram
        model uses add-one smoothing and reserves one slot for unknown words. Rows are scored
        independently, so null and duplicate ids do not affect the result. ``held_out`` is passed
        through to the output.
        """
        return materialize_with_cleanup(
            docs.sparkSession, lambda: self._score(docs, held_out), "scores"
        )

    def _score(self, docs: DataFrame, held_out: Column | None) -> DataFrame:
        network_bc = docs.sparkSession.sparkContext.broadcast(self.network)
        scored = map_batches(
            _prepare_texts(docs, held_out),
            _score,
            _SCORE_SCHEMA,
            self.lexicon,
            network_bc,
        )
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "partial-scores"
        )
        rare_words = scored.select("row", explode("rare_words").alias("word"))
        rare_words = rare_words.join(
            self.counts.filter("count > 0").hint("merge"), "word"
        ).groupBy("row")
        rare_words = rare_words.agg(
            count("*").alias("known"), expr("sum(log10(count + 1)) AS log_rare")
        )

        lexicon = self.lexicon.value
        log_rare = coalesce("log_rare", lit(0.0))
        log_normalizer = log10(lexicon.train_tokens + lexicon.distinct_tokens + 1)
        return scored.join(rare_words, "row", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_known") + coalesce("known", lit(0))).alias("n_known"),
            lit(lexicon.train_tokens).cast("long").alias("train_tokens"),
            (col("log_counts") + log_rare - col("n_tokens") * log_normalizer).alias(
                "base_score"
            ),
            (col("score") + log_rare).alias("score"),
        )


def fit_language_model(
    docs: DataFrame, held_out: Column | None = None, config: Training = Training()
) -> LanguageModel:
    """Train on every row where ``held_out`` is not true, including duplicates.

    With no training rows, the model has no counts and its network predicts a uniform distribution.
    """
    texts = _prepare_texts(docs, held_out)
    counts = count_words(texts.drop("doc_id"))
    lexicon = Lexicon.of(counts, config.classes * gru.CLASS_SIZE, config.frequent_words)
    network = gru.Network.initial(lexicon.token_counts, config.units, config.seed)
    n_documents = int(lexicon.token_counts[gru.END])
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    for _ in range(config.epochs):
        for round_index, round_texts in enumerate(
            _iter_training_rounds(texts.filter("NOT held_out"), n_documents, config)
        ):
            lanes = 256 if round_index else 64
            network = _train_round(
                network,
                round_texts,
                lexicon_bc,
                config.learning_rate / 2**round_index,
                lanes,
            )
    return LanguageModel(counts, lexicon_bc, network)


def _prepare_texts(docs: DataFrame, held_out: Column | None) -> DataFrame:
    is_held_out = coalesce(lit(held_out).cast("boolean"), lit(False)).alias("held_out")
    return spread(docs.select(columns.doc_id(), is_held_out, columns.text()))


def _iter_training_rounds(
    texts: DataFrame, n_documents: int, config: Training
) -> Iterator[DataFrame]:
    n_buckets = max(1, -(-n_documents // config.first_round_documents))
    row_hash = xxhash64("doc_id", "text")
    bucket = pmod(row_hash, lit(n_buckets))
    yield texts.filter(bucket == 0).repartition(1).sortWithinPartitions(row_hash)
    for round_index in range(min(config.rounds, n_buckets - 1)):
        yield texts.filter((bucket > 0) & ((bucket - 1) % config.rounds == round_index))


def _train_round(network: gru.Network, texts: DataFrame, *settings) -> gru.Network:
    network_bc = texts.sparkSession.sparkContext.broadcast(network)
    schema = "position int, value float, n_tokens double"
    partition_weights = map_batches(
        texts.select("text"), _train, schema, network_bc, *settings
    )
    mean_weights = partition_weights.groupBy("position").agg(
        expr("float(sum(value * n_tokens) / sum(n_tokens))")
    )
    values = mean_weights.toArrow().sort_by("position")[1].to_numpy()
    network_bc.destroy()
    return network.with_values(values) if len(values) else network


def _train(
    batches: Batches,
    network: Broadcast,
    lexicon: Broadcast,
    learning_rate: float,
    lanes: int,
) -> Iterator[dict]:
    trainer = gru.Trainer(network.value, learning_rate, lanes)
    n_tokens = 0
    for batch in filter(len, batches):
        token_chunks = []
        for chunk in slice_by_text_bytes([batch]):
            words = lower_words(chunk["text"])
            token_chunks.append(
                np.insert(lexicon.value.look_up(words)[0], words.offsets[1:], gru.END)
            )
        trainer.learn(np.concatenate(token_chunks))
        n_tokens += sum(map(len, token_chunks))
    if n_tokens:
        n_params = len(trainer.values)
        yield {
            "position": np.arange(n_params, dtype=np.int32),
            "value": trainer.values,
            "n_tokens": np.full(n_params, float(n_tokens)),
        }


def _score(batches: Batches, lexicon: Broadcast, network: Broadcast) -> Iterator[dict]:
    """Yield partial scores that exclude rare-word counts.

    Each batch is scored as a whole so that the network has enough lanes to run in parallel.
    """
    for batch in filter(len, batches):
        chunk_stats, token_chunks = zip(
            *(
                _lookup_tokens(chunk, lexicon.value)
                for chunk in slice_by_text_bytes([batch])
            )
        )
        offsets = lengths_to_offsets(
            np.concatenate([stats["n_tokens"] for stats in chunk_stats])
        )
        scores = gru.log_likelihoods(
            network.value, np.concatenate(token_chunks), offsets
        ) / log(10)
        for stats in chunk_stats:
            chunk_scores, scores = np.split(scores, [len(stats["score"])])
            yield stats | {"score": stats["score"] + chunk_scores}


def _lookup_tokens(batch, lexicon: Lexicon) -> tuple[dict, np.ndarray]:
    """Return per-row statistics from the lexicon, along with the batch's token stream."""
    words = lower_words(batch["text"])
    tokens, counts = lexicon.look_up(words)
    rows = np.repeat(np.arange(len(batch)), words.counts)
    rare_indices = np.flatnonzero(counts < 0)
    log_counts = np.log10(counts.clip(min=0) + 1)
    end_count = lexicon.token_counts[gru.END]
    in_bin_log_probs = (log_counts - np.log10(lexicon.bin_weights)[tokens]) * (
        tokens <= NUM_BINS
    )
    stats = {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": words.counts + 1,
        "n_known": np.bincount(rows[counts > 0], minlength=len(batch))
        + int(end_count > 0),
        "log_counts": np.bincount(rows, log_counts, len(batch)) + log10(end_count + 1),
        "score": np.bincount(rows, in_bin_log_probs, len(batch)),
        "rare_words": build_list_array(
            words.spelled(rare_indices), np.searchsorted(rare_indices, words.offsets)
        ),
    }
    return stats, np.insert(tokens, words.offsets[1:], gru.END)
