"""Near-duplicate detection with a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Compute a MinHash signature from the shingle set of each distinct text.
2. In each of several independent trees, split texts by the signature tokens their node samples.
   Large nodes are split again in later rounds. Only keys are shuffled in this step.
3. Compare the texts in each leaf exhaustively on their full shingle sets. A leaf too large for one
   task is split into blocks, which return a spanning forest rather than all pairs. If that would
   produce too many block pairs, ``crowds`` first regroups the texts into smaller leaves.
4. Compute the connected components of the resulting edges.

There are no false positives, and no cap on node size, leaf size or matches per text. A single text,
node, leaf or component may cover much of the corpus, so keys are counted first and joins are salted.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from wheelsdown.llm import chosen_path, columns, crowds
from wheelsdown.llm.components import connected_components
from wheelsdown.llm.skew import salted_join
from wheelsdown.llm.tasks import (
    Batches,
    map_batches,
    slice_by_row_count,
    materialize,
    materialize_with_cleanup,
    slice_by_text_bytes,
    rebatch_by_key,
)
from wheelsdown.llm.words import get_string_buffers
from wheelsdown.session import spread

NUM_PIVOTS = 8
SHINGLES_PER_SLOT = 1024

_join_groups = partial(salted_join, count="size", spread_by="member")


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose shingle sets reach the Jaccard ``threshold``.

    Each shingle has ``shingle_words`` words. ``recall`` is the probability of finding a pair exactly
    at the threshold in a second-round leaf. Most leaves come from the first round, where recall is
    higher; ``chosen_path.collision_probability`` gives it for the deeper leaves caused by widely
    shared passages. Nodes with at most ``leaf_size`` texts are not split further. A comparison block
    holds about ``block_seats`` slots, and a text takes one slot per ``SHINGLES_PER_SLOT`` shingles.
    A leaf with more than ``crowd_blocks`` blocks of texts not connected by its pivots is regrouped,
    which saves comparisons without losing matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 256
    block_seats: int = 512
    crowd_blocks: int = 8

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"Threshold, recall or shingle size out of range: {self}")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Words are compared after ASCII lowercasing, and a text shorter than a shingle is one shingle.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals
    the row's id. Null texts and texts without words match nothing. Each row is a separate document
    regardless of its id; ``component_id`` is null only if all ids in the component are null.
    """

    def build() -> DataFrame:
        is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return _find_components(docs, similarity).select(
            "doc_id", "n_shingles", "component_id", is_kept
        )

    return materialize_with_cleanup(docs.sparkSession, build, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. See ``find_near_duplicates`` for matching rules.
    """

    def build() -> DataFrame:
        return _find_components(docs, similarity).filter("NOT stays").select("row_key")

    duplicate_keys = materialize_with_cleanup(
        docs.sparkSession, build, "dropped-duplicates"
    )
    keyed_docs = docs.select(columns.row_key(), columns.pack_row()).dropDuplicates(
        ["row_key"]
    )
    return keyed_docs.join(duplicate_keys, "row_key", "left_anti").select("row.*")


def _find_components(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign each row to a component, comparing only one row (the ``member``) per distinct text."""
    texts = docs.select(
        columns.doc_id(), columns.text_key(), columns.row_key(), columns.text()
    )
    schema = (
        "doc_id long, text_key binary, row_key binary, n_shingles long, tokens binary"
    )
    signatures = map_batches(spread(texts), _sketch, schema, similarity.shingle_words)
    signatures = materialize(signatures, "sketches")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    distinct_texts = signatures.filter("n_shingles > 0").groupBy(
        "text_key", "n_shingles", "tokens"
    )
    distinct_texts = distinct_texts.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    distinct_texts = materialize(
        distinct_texts.withColumn("member", col("first.row_key")), "sets"
    )

    member_texts = texts.select(col("row_key").alias("member"), "text")
    roots = connected_components(
        _find_links(_build_leaves(distinct_texts, similarity), member_texts, similarity)
    )
    nonempty = signatures.filter("n_shingles > 0")
    empty = signatures.filter("n_shingles = 0")
    labeled = salted_join(
        nonempty,
        _select_representatives(distinct_texts, roots),
        "text_key",
        count="copies",
        spread_by="row_key",
    )
    return (
        labeled.drop("copies")
        .unionByName(empty.withColumn("head", sort_key))
        .selectExpr(
            "*", "head.doc_id AS component_id", "head.row_key = row_key AS stays"
        )
    )


def _select_representatives(distinct_texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the row count (``copies``) and component representative (``head``) per ``text_key``."""
    members = materialize(
        distinct_texts.join(roots, "member").select("text_key", "root", "first"),
        "linked",
    )
    representatives = members.groupBy("root").agg(
        F.min("first").alias("head"), F.count("*").alias("size")
    )
    labeled = salted_join(
        members,
        materialize(representatives, "heads"),
        "root",
        count="size",
        spread_by="text_key",
    )
    texts = distinct_texts.join(labeled.select("text_key", "head"), "text_key", "left")
    return materialize(
        texts.selectExpr("text_key", "copies", "nvl(head, first) AS head"), "text-heads"
    )


def _build_leaves(
    distinct_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the members of all non-singleton leaves, with each member's slot count (``seats``).

    The ``leaf`` id is the smallest member hash, so a leaf found by several trees is compared once.
    """
    slots = ceil(col("n_shingles") / SHINGLES_PER_SLOT).alias("seats")
    signatures = distinct_texts.select("member", slots, "tokens")
    frontier = signatures.withColumns({"node": lit(0).cast("long"), "size": lit(2**62)})
    schema = "node long, member binary, seats long, parent_size long"
    # If a node retains this fraction of its parent, splitting adds paths without separating texts.
    max_parent_fraction = similarity.threshold**chosen_path.LEVELS_PER_ROUND
    size = F.count("*")
    should_split = (size > similarity.leaf_size) & (
        size < F.max("parent_size") * max_parent_fraction
    )
    subtrees = chosen_path.min_trees_for_recall(similarity.threshold, similarity.recall)
    leaves = []
    for round_number in range(1, chosen_path.ROUNDS + 1):
        paths = map_batches(frontier, _branch, schema, subtrees, similarity.threshold)
        nodes = paths.groupBy("node").agg(
            size.alias("size"),
            (should_split & lit(round_number < chosen_path.ROUNDS)).alias("open"),
            F.min(xxhash64("member")).alias("leaf"),
        )
        nodes = materialize(nodes.filter("size > 1"), "nodes")
        node_members = _join_groups(
            paths.drop("parent_size"), nodes, "node", never_broadcast=True
        )
        node_members = materialize(node_members, "placed")
        leaves.append(node_members.filter("NOT open"))
        if nodes.filter("open").isEmpty():
            break
        frontier = (
            node_members.filter("open")
            .select("node", "size", "member")
            .join(signatures, "member")
        )
        subtrees = 2 if round_number in chosen_path.DOUBLING_ROUNDS else 1
    members = reduce(DataFrame.union, leaves).select("leaf", "member", "seats")
    return materialize(members.distinct(), "leaves")


def _find_links(
    leaves: DataFrame,
    member_texts: DataFrame,
    similarity: SimilaritySettings,
    regrouped: bool = False,
) -> DataFrame:
    """Return (``member``, ``root``) edges that span the connected components within each leaf.

    A few pivots are replicated to every block of a leaf. This connects a large cluster of near
    duplicates in linear time, so only members outside that cluster need cross-block comparisons.
    """
    leaf_stats = leaves.groupBy("leaf").agg(
        F.count("*").alias("size"), _block_count(similarity)
    )
    members = _join_groups(leaves, materialize(leaf_stats, "leaf-shapes"), "leaf")
    is_sampled = pmod(xxhash64("member", "leaf"), col("size")) < NUM_PIVOTS
    members = members.withColumn(
        "leads", is_sampled | (xxhash64("member") == col("leaf"))
    )
    usage_counts = members.groupBy("member").agg(
        expr("sum(if(leads, blocks, 1)) AS uses")
    )
    # The leaves grow with the corpus, so use a sort-merge join rather than a broadcast.
    candidate_texts = member_texts.join(usage_counts.hint("merge"), "member")
    candidate_texts = materialize(
        candidate_texts.dropDuplicates(["member"]), "compared-texts"
    )

    def compare_cells(cells: DataFrame) -> DataFrame:
        candidates = cells.select("cell", "leads", "leaf", "member", "seats", "blocks")
        candidates = salted_join(
            candidates, candidate_texts, "member", count="uses", spread_by="cell"
        )
        candidates = candidates.drop("uses").repartition("cell")
        sorted_candidates = candidates.sortWithinPartitions(
            "cell", desc("leads"), "member"
        )
        schema = "leaf long, member binary, seats long, blocks long, root binary"
        return map_batches(sorted_candidates, _compare, schema, similarity)

    block_ids = when(col("leads"), _index_range("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    members = members.withColumn("block", explode(block_ids))
    block_roots = materialize(
        compare_cells(members.withColumn("cell", xxhash64("leaf", "block"))),
        "in-blocks",
    )
    edges = block_roots.select("member", "root")
    multi_block_roots = block_roots.filter("blocks > 1")
    if multi_block_roots.isEmpty():
        return edges

    unresolved = _unresolved_leaf_members(multi_block_roots, similarity)
    is_oversized = col("blocks") > similarity.crowd_blocks
    if not regrouped and not unresolved.filter(is_oversized).isEmpty():
        oversized = unresolved.filter(is_oversized).select("member", "seats").distinct()
        oversized = materialize(
            candidate_texts.drop("uses").join(oversized.hint("merge"), "member"),
            "crowd",
        )
        subleaves = crowds.regroup_by_prefix_filter(
            oversized, similarity.shingle_words, similarity.exact_threshold
        )
        edges = edges.union(
            _find_links(subleaves, oversized.drop("seats"), similarity, regrouped=True)
        )
        unresolved = unresolved.filter(~is_oversized)
    return edges.union(
        compare_cells(_cross_block_pairs(unresolved)).select("member", "root")
    )


def _unresolved_leaf_members(
    block_roots: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return all members of leaves that still have members outside their largest component.

    ``leads`` flags that component and ``settled`` is its block count; ``blocks`` is the block count
    of the remaining members.
    """
    members = block_roots.groupBy("leaf", "member", "seats").agg(
        F.min("root").alias("root")
    )
    component_sizes = members.groupBy("leaf", "root").count()
    largest = component_sizes.groupBy("leaf").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        F.sum("count").alias("size"),
    )
    members = _join_groups(members, materialize(largest, "largest"), "leaf").drop(
        "size"
    )
    members = materialize(
        members.withColumn("leads", col("root") == col("largest")), "strays"
    )
    leaf_stats = members.groupBy("leaf").agg(
        F.count("*").alias("size"),
        _block_count(similarity, ~col("leads")),
        _block_count(similarity, col("leads")).alias("settled"),
    )
    return _join_groups(
        members, materialize(leaf_stats, "stray-shapes"), "leaf"
    ).filter("blocks > 0")


def _cross_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block outside a leaf's largest component with every other block of that leaf."""
    # Blocks of the largest component are numbered last and need no comparison with each other.
    block_id = when(col("leads"), col("blocks") + _assign_block("settled"))
    block_id = block_id.otherwise(_assign_block("blocks"))
    partner_ids = _index_range(
        col("blocks") + when(col("leads"), 0).otherwise(col("settled"))
    )
    cell_id = xxhash64(
        "leaf", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return members.withColumn("partner", explode(partner_ids)).withColumn(
        "cell", cell_id
    )


def _block_count(
    similarity: SimilaritySettings, condition: Column | None = None
) -> Column:
    slots = col("seats") if condition is None else when(condition, col("seats"))
    return ceil(F.sum(slots) / similarity.block_seats).alias("blocks")


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("member"), col(block_count_col))


def _index_range(count: Column | str) -> Column:
    return sequence(lit(0), try_subtract(count, lit(1)))


def _sketch(batches: Batches, shingle_words: int) -> Iterator[dict]:
    for batch in slice_by_text_bytes(batches):
        shingle_sets = chosen_path.shingle_sets(batch["text"], shingle_words)
        yield {name: batch[name] for name in ("doc_id", "text_key", "row_key")} | {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "tokens": [
                signature.tobytes()
                for signature in chosen_path.minhash_signatures(shingle_sets)
            ],
        }


def _branch(batches: Batches, subtrees: int, threshold: float) -> Iterator[dict]:
    for batch in slice_by_row_count(batches, 1024):
        signatures = (
            get_string_buffers(batch["tokens"])[0]
            .view(np.uint16)
            .reshape(len(batch), -1)
        )
        nodes = batch["node"].to_numpy().view(np.uint64)
        row_indices, nodes = chosen_path.descend(nodes, signatures, subtrees, threshold)
        yield {
            "node": nodes.view(np.int64),
            "member": batch["member"].take(row_indices),
            "seats": batch["seats"].take(row_indices),
            "parent_size": batch["size"].take(row_indices),
        }


def _compare(batches: Batches, similarity: SimilaritySettings) -> Iterator[dict]:
    for batch in rebatch_by_key(batches, "cell", at_least=64):
        shingle_sets = chosen_path.shingle_sets(batch["text"], similarity.shingle_words)
        cell_offsets = [
            0,
            *(np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1),
            len(batch),
        ]
        roots = [
            start
            + chosen_path.find_component_roots(
                shingle_sets[start:end], similarity.exact_threshold
            )
            for start, end in itertools.pairwise(cell_offsets)
        ]
        passthrough_cols = {
            name: batch[name] for name in ("leaf", "member", "seats", "blocks")
        }
        yield passthrough_cols | {
            "root": batch["member"].take(pa.array(np.concatenate(roots)))
        }
