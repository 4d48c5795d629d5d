"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, xxhash64

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    sorted_rows,
    random_words,
    text,
    with_conflicting_columns,
    split_words,
)
from wheelsdown.llm import chosen_path, crowds
from wheelsdown.llm.components import connected_components
from wheelsdown.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from wheelsdown.session import create_local_dataframe


def shingles(value, width):
    words = split_words(value, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, width, threshold_pct):
    sets = [shingles(value, width) for _, value in rows]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_shingles, label in zip(rows, sets, labels):
        ids = [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


@pytest.mark.parametrize("crowd_blocks", [2, 1000])
@pytest.mark.usefixtures("many_salts")
def test_components_match_brute_force_with_split_leaves(spark, crowd_blocks):
    base = random_words(1, 120)
    shared = random_words(2, 60)
    long_doc = random_words(3, 12_000)
    texts = [text(mutate_words(base, seed, 1 + seed % 5)) for seed in range(70)]
    texts += [
        text(shared, mutate_words(random_words(seed // 2, 40), seed, 1))
        for seed in range(10, 70)
    ]
    texts += [
        text(random_words(4, 200)[start : start + 100]) for start in range(0, 100, 6)
    ]
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
    texts += [
        text(random_words(90, 22)),
        text(random_words(90, 19)),
        text(random_words(91, 21)),
        text(random_words(91, 18)),
    ]
    texts += [
        text(long_doc),
        text(mutate_words(long_doc, 0, 50)),
        "two WORDS",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(range(len(texts), 0, -1), texts))
    rows += [
        rows[0],
        (5, text(base)),
        (None, text(base)),
        (None, "alone"),
        (None, None),
    ]
    settings = SimilaritySettings(
        3, 0.85, 0.9999, leaf_size=12, block_seats=6, crowd_blocks=crowd_blocks
    )
    actual_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), settings
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        brute_force_near_duplicates(rows, 3, 85)
    )


def collect_regrouped_leaves(spark, texts):
    rows = [(i.to_bytes(2), 1, value) for i, value in enumerate(texts)]
    members_df = create_local_dataframe(
        spark, rows, "member binary, seats long, text string"
    )
    leaves = crowds.regroup_by_prefix_filter(members_df, 3, Fraction(85, 100)).groupBy(
        "leaf"
    )
    leaf_rows = leaves.agg(collect_list("member")).collect()
    return [set(map(int.from_bytes, members)) for _, members in leaf_rows]


def test_prefix_filter_preserves_all_similar_pairs(spark):
    base = random_words(1, 70)
    texts = [
        text(mutate_words(base, i, i % 3)[i % 7 :], random_words(i // 3, i % 11))
        for i in range(200)
    ]
    # A Jaccard similarity of 17/20 is exactly at the threshold.
    texts += [text(random_words(900, 22)), text(random_words(900, 19))]
    leaves = collect_regrouped_leaves(spark, texts)
    sets = [shingles(value, 3) for value in texts]
    similar_pairs = [
        {a, b}
        for a, b in itertools.combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 500 and {200, 201} in similar_pairs
    assert all(any(pair <= leaf for leaf in leaves) for pair in similar_pairs)


def test_templated_pages_are_grouped_only_with_their_near_duplicates(spark):
    # Any two pages share 100 of 120 shingles, which is just below the threshold.
    pages = [
        random_words(1, 102) + [f"{i}-{word}" for word in random_words(i, 10)]
        for i in range(1000)
    ]
    texts = [*map(text, pages), *(text(page[:-1]) for page in pages[:50])]
    assert sorted(map(sorted, collect_regrouped_leaves(spark, texts))) == [
        [i, 1000 + i] for i in range(50)
    ]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    base = random_words(1, 200)
    other = text(random_words(2, 200))
    rows = [
        (3, text(base)),
        (3, text(base)),
        (None, text(base)),
        (7, text(mutate_words(base, 1, 2))),
    ]
    rows += [(4, other), (4, other.replace("ka", "KA")), (8, None), (9, None)]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [3, 4, 8, 9]
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in deduped_rows)


@pytest.mark.parametrize("trees", [1, 4])
def test_collision_rate_at_threshold_matches_expected_probability(trees):
    pairs = [random_words(seed, 100) for seed in range(1500)]
    texts = pa.array(
        [text(span) for words in pairs for span in (words[:90], words[10:])]
    )
    signatures = chosen_path.minhash_signatures(chosen_path.shingle_sets(texts, 1))
    roots = np.arange(len(texts), dtype=np.uint64) // 2
    rows, nodes = chosen_path.descend(roots, signatures, trees, 0.8)
    collisions = np.unique(rows[np.isin(nodes, nodes[rows % 2 == 0]) & (rows % 2 == 1)])
    expected = chosen_path.collision_probability(0.8, trees, rounds=1)
    assert len(collisions) / len(pairs) == pytest.approx(expected, abs=0.04)


def test_disjoint_shingle_sets_form_separate_components():
    sets = chosen_path.shingle_sets(pa.array(["a", "b", "a"]), 5)
    assert chosen_path.find_component_roots(sets[:2], Fraction(1, 2)).tolist() == [0, 1]
    assert chosen_path.find_component_roots(sets, Fraction(1)).tolist() == [0, 1, 0]


def test_long_chain_forms_one_component(spark):
    edges = (
        spark.range(40)
        .filter("id != 20")
        .select(xxhash64("id"), xxhash64(col("id") + 1))
    )
    sizes = (
        connected_components(edges)
        .groupBy("root")
        .agg(count("*"), F.min("member"))
        .collect()
    )
    assert sorted(size for _, size, _ in sizes) == [20, 21]
    assert all(root == min_member for root, _, min_member in sizes)


@pytest.mark.usefixtures("many_salts")
def test_star_graph_forms_one_component_with_min_or_max_hub_id(spark):
    edges = [(0, spoke) for spoke in range(1, 40)] + [
        (99, spoke) for spoke in range(50, 90)
    ]
    edges += [(39, 45), (45, 44), (89, 49), (7, 7), (200, 200)]
    roots = connected_components(
        create_local_dataframe(spark, edges * 2, "one long, other long")
    ).collect()
    expected = [(member, 0) for member in (*range(40), 44, 45)]
    assert sorted(roots) == expected + [(member, 49) for member in (*range(49, 90), 99)]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        SimilaritySettings(threshold=0)
