"""Document quality filtering based on a bitmask of failed rules.

Scanning the texts is the expensive step, so it is done once: a metrics table stores each document's
text metrics and one bit per failed rule. Policies are masks over those bits, so applying a new
policy, comparing two policies or ablating a rule never rescans the texts.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wheelsdown.llm import columns
from wheelsdown.llm.tasks import save
from wheelsdown.llm.text_measures import compute_text_metrics

# Each rule's failure condition, as SQL over the text metrics. A rule's bit is its position here, so
# stored metrics tables stay valid as long as new rules are appended. The thresholds for length,
# symbols, lines and letters follow Rae et al. (2021).
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "letterless_words": "5 * n_letterless_words > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
    "ellipsis_lines": "10 * n_ellipsis_lines > 3 * n_lines",
    "listed_words": "n_listed_words >= 2",
}

# Common English insults, used by default for the ``listed_words`` rule.
DEFAULT_BLOCKLIST = frozenset(
    """asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid trash worthless""".split()
)


def rules_to_bitmask(rules: Collection[str]) -> int:
    unknown = set(rules) - set(RULES)
    if unknown:
        raise ValueError(f"Unknown rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``hard`` rule or more than ``tolerated`` ``soft`` rules."""

    version: int
    hard: Sequence[str]
    soft: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        soft_failures = bit_count(failures.bitwiseAND(rules_to_bitmask(self.soft)))
        return (failures.bitwiseAND(rules_to_bitmask(self.hard)) == 0) & (
            soft_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, hard=("few_words", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    hard=(*BASE_POLICY.hard, "symbols", "capitals", "letterless_words"),
    soft=("word_length", "repeated_lines", "bullet_lines", "ellipsis_lines"),
    tolerated=1,
)
CURRENT_POLICY = replace(
    PROSE_POLICY, version=3, hard=(*PROSE_POLICY.hard, "listed_words")
)


def write_quality_metrics(
    docs: DataFrame, output_dir: str, blocklist: Collection[str] = DEFAULT_BLOCKLIST
) -> DataFrame:
    """Write and return ``doc_id``, the text metrics and the ``failures`` bitmask for every row.

    Metrics cover the full text. A null or empty text has all counts 0 and fails only ``few_words``.
    Rows are evaluated independently, so null and duplicate ids do not affect the result.
    """
    return save(_measure_quality(docs, columns.doc_id(), blocklist), output_dir)


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the metrics table."""
    is_kept = policy.keeps(col("failures"))
    return metrics.withColumns({"kept": is_kept, "policy_version": lit(policy.version)})


def filter_documents(
    docs: DataFrame,
    policy: Policy = CURRENT_POLICY,
    blocklist: Collection[str] = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Return the rows that pass the policy, including duplicates, with all columns unchanged."""
    metrics = _measure_quality(docs, columns.pack_row(), blocklist)
    return metrics.filter(policy.keeps(col("failures"))).select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from a policy. Empty input yields no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``regained_words`` count
    the rejected documents, and their words, that would pass without it. ``always_with`` and
    ``ever_with`` are the bitwise AND and OR of the failing documents' bitmasks; both are null if no
    document fails the rule.
    """
    rule_bits = [
        struct(lit(r).alias("rule"), lit(rules_to_bitmask([r])).alias("bit"))
        for r in RULES
    ]
    failures, bit = col("failures"), col("bit")
    failed = failures.bitwiseAND(bit) != 0
    regained = failed & ~policy.keeps(failures) & policy.keeps(failures.bitwiseXOR(bit))
    return (
        _aggregate_by_failures(metrics)
        .select("*", inline(array(*rule_bits)))
        .groupBy("rule")
        .agg(
            F.sum(when(failed, col("n_documents")).otherwise(0)).alias("n_failed"),
            F.sum(when(regained, col("n_documents")).otherwise(0)).alias("n_regained"),
            F.sum(when(regained, col("n_words")).otherwise(0)).alias("regained_words"),
            bit_and(when(failed, failures)).alias("always_with"),
            bit_or(when(failed, failures)).alias("ever_with"),
        )
    )


def compare_policies(metrics: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Return ``n_documents`` and ``n_words`` grouped by ``kept_before`` and ``kept_after``."""
    failures = col("failures")
    policies = {"kept_before": before, "kept_after": after}
    kept_flags = [
        policy.keeps(failures).alias(name) for name, policy in policies.items()
    ]
    totals = (F.sum(name).alias(name) for name in ("n_documents", "n_words"))
    return _aggregate_by_failures(metrics).groupBy(*kept_flags).agg(*totals)


def _measure_quality(
    docs: DataFrame, passthrough_col: Column, blocklist: Collection[str]
) -> DataFrame:
    # The inline generator stops Spark from duplicating the metrics expression in each rule or filter.
    metrics = docs.select(
        passthrough_col, inline(array(compute_text_metrics(columns.text(), blocklist)))
    )
    bits = (
        expr(condition).cast("long") * rules_to_bitmask([name])
        for name, condition in RULES.items()
    )
    return metrics.withColumn(
        "failures", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    )


def _aggregate_by_failures(metrics: DataFrame) -> DataFrame:
    """Count documents and words for each distinct failure bitmask."""
    return metrics.groupBy("failures").agg(
        count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
