"""Detect benchmark items in training documents, including edited or reworded copies.

Items and documents are split into overlapping tiles, called parts and passages respectively. The
rare word n-grams of each part are its seeds. Passages are joined to parts on seed, and only those
candidate pairs are aligned with Smith-Waterman, which allows for word substitutions, insertions
and deletions.

A seed is rare if the corpus's unigram frequencies make it unlikely to occur by chance. Its observed
count cannot be used, because an item that has leaked into millions of documents must still be found.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    percent_rank,
    posexplode,
    struct,
    xxhash64,
)

from wheelsdown.llm import bloom, columns
from wheelsdown.llm.alignment import MATCH_SCORE, local_alignment_scores
from wheelsdown.llm.tasks import (
    Batches,
    map_batches,
    slice_by_row_count,
    materialize,
    materialize_with_cleanup,
    slice_by_text_bytes,
)
from wheelsdown.llm.words import (
    Words,
    hash_ngrams,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from wheelsdown.session import spread

# Tiles overlap by half, so a copy of a part fits in one passage even if it is a third longer.
PART_WORDS = 96
PASSAGE_WORDS = 256

_TILE_SCHEMA = "start long, words array<long>, seeds array<long>"


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for selecting seeds and accepting an alignment as a match.

    An alignment must score at least ``similarity`` times the score of an exact copy of the part.
    The required score is capped at that of ``enough_words`` matching words, and is never below that
    of ``fewest_words`` (or of the whole item, if shorter).

    A seed is an n-gram of ``seed_words`` words. It is used if it would produce at most
    ``chance_pairs`` candidates per corpus word by chance, or is in the rarer half of its part.
    """

    seed_words: int = 3
    chance_pairs: float = 1e-8
    similarity: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the best benchmark match for every row.

    ``benchmark`` has columns ``item_id`` and ``text``. The match is reported as ``item_id``,
    ``score`` and ``similarity``, all null for a clean row; ties go to the smaller id. Matching
    ignores case and punctuation and searches the full text. Null texts, items shorter than a seed
    and an empty benchmark produce no matches. Rows are evaluated independently, so null and
    duplicate ids do not affect the result.
    """
    matches = _staged_matches(docs, benchmark, settings)
    joined = docs.select(columns.doc_id(), columns.row_key()).join(
        matches, "row_key", "left"
    )
    contaminated = col("score").isNotNull().alias("contaminated")
    return joined.select("doc_id", contaminated, "item_id", "score", "similarity")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, keeping duplicates and all columns."""
    rows = docs.select(columns.row_key(), columns.pack_row())
    matches = _staged_matches(docs, benchmark, settings)
    return rows.join(matches, "row_key", "left_anti").select("row.*")


def _staged_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_best_matches(docs, benchmark, settings),
        "contamination",
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), columns.text())
    parts = map_batches(
        items, _tiles, f"item_id long, {_TILE_SCHEMA}", PART_WORDS, settings.seed_words
    )
    parts = parts.groupBy("words", "seeds").agg(F.min("item_id").alias("item_id"))
    parts = materialize(parts.withColumn("part", xxhash64("words")), "parts")
    seeds = _find_rare_seeds(parts, spread(docs.select(columns.text())), settings)

    texts = spread(docs.select(columns.row_key(), columns.text()))
    tile_args = (
        PASSAGE_WORDS,
        settings.seed_words,
        bloom.broadcast_filter(seeds.select("seed")),
    )
    passages = map_batches(texts, _tiles, f"row_key binary, {_TILE_SCHEMA}", *tile_args)
    passages = materialize(passages.dropDuplicates(["row_key", "start"]), "passages")
    hits = passages.select("row_key", "start", explode("seeds").alias("seed")).join(
        seeds, "seed"
    )
    candidates = hits.groupBy("row_key", "start").agg(
        collect_set("part").alias("parts")
    )
    pairs = (
        passages.join(candidates, ["row_key", "start"])
        .select(
            "row_key", col("words").alias("passage"), explode("parts").alias("part")
        )
        .join(parts.drop("seeds"), "part", "left")
    )
    scored = map_batches(
        pairs, _align, "row_key binary, item_id long, n_words int, score int"
    )

    n_words = col("n_words")
    score_in_words = col("score") / MATCH_SCORE
    capped_threshold = least(n_words * settings.similarity, lit(settings.enough_words))
    threshold = greatest(capped_threshold, least(n_words, lit(settings.fewest_words)))
    similarity = (score_in_words / n_words).alias("similarity")
    match = struct(-col("score"), "item_id", "score", similarity)
    best_matches = (
        scored.filter(score_in_words >= threshold)
        .groupBy("row_key")
        .agg(F.min(match).alias("best"))
    )
    return best_matches.select(
        "row_key", "best.item_id", "best.score", "best.similarity"
    )


def _find_rare_seeds(
    parts: DataFrame, texts: DataFrame, settings: MatchSettings
) -> DataFrame:
    vocabulary = bloom.broadcast_filter(parts.select(explode("words")))
    counts = map_batches(texts, _count_words, "word long, count long", vocabulary)
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_corpus_words = counts.agg(F.sum("count")).first()[0] or 0

    ngrams = parts.select("part", "words", posexplode("seeds").alias("at", "seed"))
    ngram_word = explode(F.slice("words", col("at") + 1, settings.seed_words)).alias(
        "word"
    )
    log_word_prob = F.log((coalesce("count", lit(0)) + 1) / (n_corpus_words + 1))
    ngrams = ngrams.select("part", "at", "seed", ngram_word).join(
        counts, "word", "left"
    )
    ngrams = ngrams.groupBy("part", "at", "seed").agg(
        F.sum(log_word_prob).alias("log_chance")
    )
    ngrams = materialize(ngrams, "grams")

    # Weight by benchmark frequency: a template phrase pairs a passage with every item that uses it.
    seed_stats = ngrams.join(
        materialize(ngrams.groupBy("seed").count(), "seed-uses"), "seed"
    )
    log_pairs = col("log_chance") + F.log("count")
    in_rarer_half = (
        percent_rank().over(Window.partitionBy("part").orderBy(log_pairs)) <= 0.5
    )
    seed_stats = seed_stats.withColumn(
        "rare", in_rarer_half | (log_pairs <= log(settings.chance_pairs))
    )
    return materialize(seed_stats.filter("rare").select("seed", "part"), "seeds")


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Flag separator bytes in lowercase UTF-8: non-alphanumeric ASCII and Unicode punctuation."""
    mask = (data < 0x80) & (data - ord("a") >= 26) & (data - ord("0") >= 10)
    # U+0080 to U+00BF are Latin-1 symbols; U+2000 to U+207F and U+3000 to U+303F are punctuation.
    symbol_starts = np.flatnonzero(data == 0xC2)
    lead_indices = np.flatnonzero((data | 1) == 0xE3)
    punct_starts = lead_indices[
        np.isin(
            data[lead_indices].astype(int) << 8 | data[lead_indices + 1],
            [0xE280, 0xE281, 0xE380],
        )
    ]
    mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = True
    return mask


def _normalized_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), _is_separator)


def _count_words(batches: Batches, vocabulary: Broadcast) -> Iterator[dict]:
    """Count words that pass the benchmark's Bloom filter, totaling all others under a null word."""
    for batch in slice_by_text_bytes(batches):
        hashes, counts = np.unique(
            _normalized_words(batch["text"]).hashes(), return_counts=True
        )
        hits = bloom.probe_filter(vocabulary.value, hashes)
        yield {
            "word": pa.array([*hashes[hits].view(np.int64).tolist(), None], pa.int64()),
            "count": np.append(counts[hits], counts.sum() - counts[hits].sum()),
        }


def _tiles(
    batches: Batches, length: int, seed_words: int, seeds: Broadcast | None = None
) -> Iterator[dict]:
    """Yield tiles that may contain one of ``seeds`` (default: any n-gram), with their row's key."""
    for batch in slice_by_text_bytes(batches):
        words = _normalized_words(batch["text"])
        stride = length // 2
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, seed_words)
        hits = (
            np.arange(len(ngrams))
            if seeds is None
            else bloom.probe_filter(seeds.value, ngrams)
        )
        tiles_per_text = np.maximum(1, (words.counts - 1) // stride)
        rows = np.repeat(np.arange(len(batch)), tiles_per_text)
        starts = words.offsets[rows] + stride * concat_ranges(
            np.zeros_like(tiles_per_text), tiles_per_text
        )
        sizes = np.minimum(length, words.offsets[rows + 1] - starts)
        first_hits = np.searchsorted(hits, starts)
        n_hits = (
            np.searchsorted(hits, starts + sizes - seed_words, "right") - first_hits
        )
        tiles = rows, starts, sizes, first_hits, n_hits
        rows, starts, sizes, first_hits, n_hits = np.array(tiles)[:, n_hits > 0]
        tile_seeds = ngrams[hits[concat_ranges(first_hits, n_hits)]]
        yield {
            batch.column_names[0]: batch[0].take(rows),
            "start": starts - words.offsets[rows],
            "words": build_list_array(
                hashes[concat_ranges(starts, sizes)].view(np.int64),
                lengths_to_offsets(sizes),
            ),
            "seeds": build_list_array(
                tile_seeds.view(np.int64), lengths_to_offsets(n_hits)
            ),
        }


def _align(batches: Batches) -> Iterator[dict]:
    for batch in slice_by_row_count(batches, 256):
        yield {
            "row_key": batch["row_key"],
            "item_id": batch["item_id"],
            "n_words": batch["words"].value_lengths(),
            "score": local_alignment_scores(batch["words"], batch["passage"]),
        }
