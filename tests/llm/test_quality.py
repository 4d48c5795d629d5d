"""Test quality metrics against a Python reference, and policies on the stored failure bitmasks."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    text,
    with_conflicting_columns,
    split_words,
)
from wheelsdown.llm import quality
from wheelsdown.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    PROSE_POLICY,
    rules_to_bitmask,
)

CLEAN_WORDS = random_words(1, 80)
LINES = [text(random_words(seed, 10)) for seed in range(10, 20)]
# Synthetic texts, many deliberately low quality, paired with the rules each should fail.
CASES = [
    (text(CLEAN_WORDS), []),
    (text(CLEAN_WORDS[:50]), []),
    (text(CLEAN_WORDS[:49]), ["few_words"]),
    (None, ["few_words"]),
    (text(CLEAN_WORDS[:60], CLEAN_WORDS[:20]), []),
    (text(CLEAN_WORDS[:59], CLEAN_WORDS[:20]), ["repeated_phrases"]),
    ("### ".join(CLEAN_WORDS), ["symbols"]),
    (text(CLEAN_WORDS).upper(), ["capitals"]),
    (text(CLEAN_WORDS, map(str, range(1000, 1030))), ["letterless_words"]),
    (text(word * 3 for word in CLEAN_WORDS), ["word_length"]),
    (
        "\n".join(LINES + ["menu", "menu", "top", "top", "end", "end", "menu", "end"]),
        [],
    ),
    ("\nmenu\n".join(LINES), ["repeated_lines"]),
    ("\n".join(f"- {line}" for line in LINES), ["bullet_lines"]),
    ("\n".join(f"• {line}…" for line in LINES), ["bullet_lines", "ellipsis_lines"]),
    (text(CLEAN_WORDS, ["Idiot,", "(moron)"]), ["listed_words"]),
    (text(CLEAN_WORDS, ["trash", "oxymoron"]), []),
]


def measured(doc_text):
    words = split_words(doc_text)
    lines = [line for line in (doc_text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", doc_text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs_df = documents(
        spark, [(doc_id, doc_text) for doc_id, (doc_text, _) in enumerate(CASES)]
    )
    return quality.write_quality_metrics(
        docs_df, str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_metrics_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"ab𠮷#<   \n\n\r\x0b\u00a0", "a b ", "a b\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "a " * 50_000)]
    rows += [(1, text(random_words(2, 40_000)))] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    metrics_df = quality.write_quality_metrics(
        docs_df, str(tmp_path / "ledger")
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sorted_rows(metrics_df.collect()) == sorted_rows(
        (doc_id, *measured(t)) for doc_id, t in rows
    )


def test_each_rule_sets_its_failure_bit(ledger):
    actual = [row.failures for row in sorted(ledger.collect())]
    assert actual == [rules_to_bitmask(rules) for _, rules in CASES]


def test_newer_policies_reject_more_documents(ledger):
    def get_rejected_ids(policy):
        verdicts = quality.apply_policy(ledger, policy).collect()
        return sorted(row.doc_id for row in verdicts if not row.kept)

    assert get_rejected_ids(BASE_POLICY) == [2, 3, 5]
    assert get_rejected_ids(PROSE_POLICY) == [2, 3, 5, 6, 7, 8, 13]
    changes = quality.compare_policies(ledger, PROSE_POLICY, CURRENT_POLICY).collect()
    counts = {(row.kept_before, row.kept_after): row.n_documents for row in changes}
    assert counts == {(False, False): 7, (True, False): 1, (True, True): 8}


def test_ablations_count_documents_rejected_by_a_single_rule(ledger):
    ablations = {
        row.rule: row[1:] for row in quality.compute_rule_ablations(ledger).collect()
    }
    assert ablations["few_words"] == (2, 2, 49, 1, 1)
    bullet_mask = rules_to_bitmask(["bullet_lines"])
    combined_mask = rules_to_bitmask(["bullet_lines", "ellipsis_lines"])
    assert ablations["bullet_lines"] == (2, 1, 110, bullet_mask, combined_mask)
    assert ablations["ellipsis_lines"] == (1, 1, 110, combined_mask, combined_mask)
    assert ablations["word_length"][:3] == (1, 0, 0)


def test_filter_is_single_pass_without_python_udfs_or_shuffle(spark, tmp_path, capsys):
    rows = [(None, CASES[0][0])] * 2 + [(1, None)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "docs")
    )
    filtered_df = quality.filter_documents(spark.read.parquet(str(tmp_path / "docs")))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all(coalesce(text") == 3
    assert not re.search("Python|Arrow|Exchange", plan)
    assert filtered_df.collect() == [(*rows[0], *CONFLICTING_COLUMNS)] * 2


def test_unknown_rule_name_raises():
    with pytest.raises(ValueError, match="nonsense"):
        rules_to_bitmask(["symbols", "nonsense"])
