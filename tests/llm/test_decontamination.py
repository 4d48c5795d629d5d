"""Test seeded alignment against reference Smith-Waterman and injected benchmark items."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    sorted_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from wheelsdown.llm.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    MISMATCH_SCORE,
    local_alignment_scores,
)
from wheelsdown.llm.decontamination import drop_contaminated, find_contamination
from wheelsdown.session import create_local_dataframe

WORDS = st.lists(st.integers(2, 5), min_size=1, max_size=15)


def smith_waterman(first, second):
    scores = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            diagonal = scores[i][j] + (MATCH_SCORE if a == b else MISMATCH_SCORE)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP_SCORE, scores[i + 1][j] + GAP_SCORE
            )
    return max(map(max, scores))


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_alignment_scores_match_smith_waterman(pairs):
    actual = local_alignment_scores(*(pa.array(side) for side in zip(*pairs)))
    assert actual.tolist() == [smith_waterman(*pair) for pair in pairs]


def test_flags_fuzzy_matches_but_not_clean_documents(spark):
    template = "choose the best answer".split()
    items = [template + random_words(seed, 36) for seed in range(20)] + [
        random_words(20, 400),
        random_words(21, 5),
    ]
    copies = {
        0: items[0],
        1: mutate_words(items[1], 1, 10),
        2: [word for pos, word in enumerate(items[2]) if pos % 6],
        3: [
            new
            for pos, old in enumerate(items[3])
            for new in [old, "well"][: 1 + (pos % 5 == 0)]
        ],
        4: items[4][20:] + items[4][:20],
        5: items[5][10:24],
        20: items[20][80:130],
        21: items[21],
    }
    # Inject each copy at a different offset from the passage boundaries.
    contaminated = {
        i: random_words(i + 50, 235 + i) + copies[i] + random_words(i + 80, 300)
        for i in copies
    }
    rows = [(i, text(words)) for i, words in contaminated.items()]
    rows += [
        (6, "“" + ", ".join(items[6]).replace("ka", "KA").replace("é", "É") + "”—so.")
    ]
    rows += [
        (7, text(random_words(30, 20_000), items[7])),
        (None, text(items[8])),
        rows[0],
    ]
    rows += [(i, text(random_words(i, 30), items[9])) for i in range(100, 200)]
    clean_texts = [
        text(random_words(i, 150), template, items[10][8:14]) for i in range(300, 330)
    ]
    clean_texts += [text(items[21][:4]), *EDGE_CASE_TEXTS]
    rows += list(enumerate(clean_texts, 300))
    benchmark_rows = [
        *enumerate(map(text, items)),
        (90, text(items[0])),
        (91, None),
        (None, "one"),
    ]

    docs = with_conflicting_columns(documents(spark, rows))
    actual = find_contamination(docs, benchmark(spark, benchmark_rows)).collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows)
    expected = (
        {i: i for i in [*copies, 6, 7]} | {None: 8} | dict.fromkeys(range(100, 200), 9)
    )
    assert {row.doc_id: row.item_id for row in actual if row.contaminated} == expected
    for i, words in contaminated.items():
        assert by_id[i].score == smith_waterman(items[i], words)
    assert by_id[0].similarity == by_id[6].similarity == 1 > by_id[1].similarity


def test_empty_benchmark_keeps_all_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b c"), (1, "a b c"), (None, None)])
    )
    clean_df = drop_contaminated(docs, benchmark(spark, []))
    assert sorted_rows(clean_df.collect()) == sorted_rows(docs.collect())
