"""Test the URL rule range join against brute-force matching. All hosts are fictitious."""

import random

import pytest

from tests.llm.corpus import sorted_rows, with_conflicting_columns
from wheelsdown.llm.url_rules import RULE_SCHEMA, VERDICTS, apply_url_rules
from wheelsdown.session import create_local_dataframe


def collect_verdicts(spark, urls, rules, **options):
    rows = [(url, 1) for url in urls]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "url string, rule int")
    )
    result_df = apply_url_rules(
        pages_df, create_local_dataframe(spark, rules, RULE_SCHEMA), **options
    )
    assert result_df.columns == [*pages_df.columns, "host", "path", "verdict"]
    return sorted_rows(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    )


@pytest.mark.parametrize("paths_per_sweep", [3, 1000])
def test_most_specific_matching_rule_takes_precedence(spark, paths_per_sweep):
    rng = random.Random(1)

    def generate_address(max_labels):
        labels = rng.choices("a a b ab a- é 𠮷".split(), k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            rng.choices(["/", "/a", "/ab"], k=rng.randint(0, 2))
        )

    rules = [(rng.choice(VERDICTS), *generate_address(3)) for _ in range(60)]
    addresses = [generate_address(4) for _ in range(500)] + [
        ("b.a.a", f"/a/{i}") for i in range(300)
    ]
    expected = []
    for host, path in addresses:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        best_match = max(
            matches, key=lambda r: (len(r[1]), len(r[2]), r[0]), default=None
        )
        verdict = (
            (best_match[1] + best_match[2], best_match[0])
            if best_match
            else (None, "block")
        )
        expected.append((f"x://{host}{path}", host, path, *verdict))
    urls = [row[0] for row in expected]
    actual = collect_verdicts(
        spark, urls, rules, default="block", paths_per_sweep=paths_per_sweep
    )
    assert actual == sorted_rows(expected)


@pytest.mark.parametrize("bare_hosts", [True, False])
def test_handles_edge_case_urls(spark, bare_hosts):
    blocked = ("bad.test", "block")
    allowed = (None, "allow")
    expected = [
        (None, "", "", *allowed),
        ("bad.test/a", "", "", *allowed),
        ("HTTP://É.BAD.test/A b\n?q=/x#y", "É.bad.test", "/A b\n", *blocked),
        ("://bad.test#/a://b", "bad.test", "", *blocked),
        (
            "x://notbad.test/" + "p" * 50_000,
            "notbad.test",
            "/" + "p" * 50_000,
            *allowed,
        ),
        (
            "x://me@bad.test.:80/",
            "me@bad.test.:80",
            "/",
            *(blocked if bare_hosts else allowed),
        ),
    ]
    urls = [row[0] for row in expected]
    rules = [("block", "Bad.Test", None)]
    assert collect_verdicts(spark, urls, rules, bare_hosts=bare_hosts) == sorted_rows(
        expected
    )


def test_accepts_empty_inputs_and_rejects_invalid_rules(spark):
    assert collect_verdicts(spark, [], [("block", "test", "/")]) == []
    assert collect_verdicts(spark, ["x://a/"], []) == [
        ("x://a/", "a", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="2 rules"):
        collect_verdicts(spark, [], [("maybe", "test", "/"), ("block", None, "/")])
