"""Match URLs against allow and block rules using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains: ``com.example.`` covers the
interval up to ``com.example/``. URLs and rules are sorted together by that key, and a sweep keeps
the nested rules that are active at each URL on a stack. Neither side is broadcast, so a blocklist
can be as large as the crawl, and the URLs of a hot host are spread across many range partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substring_index,
    xxhash64,
)

from wheelsdown.llm.columns import ascii_lower, unpack_row, pack_row
from wheelsdown.llm.ranges import Ranges
from wheelsdown.llm.tasks import Batches, map_batches

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MIN_SALT = -(2**63)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bare_hosts: bool = True,
    paths_per_sweep: int = 500_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end and is ASCII-lowercased.
    The path continues to ``?``, ``#`` or the end. Both are empty if the URL is null or has no
    ``://``. With ``bare_hosts``, matching ignores the host's user info, port and trailing dot.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest host takes precedence, then the longest path, then ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty;
    a missing host or unknown verdict raises ``ValueError``. Duplicate rows are preserved, and
    existing columns with the four output names are replaced.

    A task holds only the rules for the current URL's host and its parent domains. If a host has
    more than ``paths_per_sweep`` rules, the rules are hash-partitioned across several sweeps, each
    of which carries forward the best match so far.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"The default verdict must be one of {VERDICTS}, not {default!r}"
        )
    num_sweeps = -(-_max_rules_per_host(rules) // paths_per_sweep)
    intervals = _rule_intervals(rules)
    urls = _with_url_keys(pages, bare_hosts)
    urls = urls.withColumn(
        "fit", lit(None).cast(intervals.schema["fit"].dataType.simpleString())
    )
    ranges = Ranges.over(urls, struct("key", "salt"))
    urls = urls.withColumn("range", ranges.of(struct("key", "salt"))).drop("salt")

    def get_range_id(key_col: str) -> Column:
        return ranges.of(
            struct(col(key_col).alias("key"), lit(_MIN_SALT).alias("salt"))
        )

    overlapping_ranges = explode(
        sequence(get_range_id("key"), get_range_id("end"))
    ).alias("range")
    for sweep in range(num_sweeps):
        sweep_rules = intervals.filter(pmod(xxhash64("fit"), lit(num_sweeps)) == sweep)
        combined = urls.unionByName(
            sweep_rules.select("key", "fit", overlapping_ranges),
            allowMissingColumns=True,
        )
        sorted_rows = ranges.sort(combined, "key", col("path").isNotNull())
        urls = map_batches(sorted_rows, _sweep, sorted_rows.schema.toNullable())
    verdict = coalesce("fit.verdict", lit(default))
    return unpack_row(urls, rule=concat("fit.host", "fit.path"), verdict=verdict)


def _max_rules_per_host(rules: DataFrame) -> int:
    is_valid = coalesce(
        col("verdict").isin(*VERDICTS) & (col("host") != ""), lit(False)
    )
    per_host = rules.groupBy(ascii_lower(col("host")))
    per_host = per_host.agg(
        count("*").alias("rules"), count_if(~is_valid).alias("invalid")
    )
    max_rules, n_invalid = per_host.agg(F.max("rules"), F.sum("invalid")).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a host or a verdict out of {VERDICTS}"
        )
    return max_rules or 0


def _reverse_host_labels(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ".")


def _rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each rule with the interval ``[key, end)`` it covers; "/" sorts right after "."."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return rules.select(
        concat(_reverse_host_labels(host), lit(".")).alias("key"),
        concat(_reverse_host_labels(host), lit("/")).alias("end"),
        struct(host.alias("host"), path.alias("path"), "verdict").alias("fit"),
    )


def _with_url_keys(pages: DataFrame, bare_hosts: bool) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host = ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    lookup_host = col("host")
    if bare_hosts:
        lookup_host = regexp_replace(
            substring_index(lookup_host, "@", -1), r"\.?(:\d*)?\z", ""
        )
    return pages.withColumns({"host": host, "path": path}).select(
        pack_row(),
        concat(_reverse_host_labels(lookup_host), lit(".")).alias("key"),
        xxhash64(pack_row().cast("string")).alias("salt"),
        "path",
    )


@dataclass
class _ActiveHostRules:
    """Rules for one host, active while the sweep is within that host's key interval."""

    key: str
    by_path: dict[str, dict] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, rule: dict) -> None:
        path = rule["path"]
        self.by_path[path] = max(rule, self.by_path.get(path, rule), key=_precedence)
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> list[dict]:
        return [
            rule
            for length in self.path_lengths
            if (rule := self.by_path.get(path[:length]))
        ]


def _precedence(rule: dict) -> tuple:
    return len(rule["host"]), len(rule["path"]), rule["verdict"] == "block"


def _sweep(batches: Batches) -> Iterator[dict]:
    """Scan rules (null ``path``) and URLs in key order, yielding URLs with their best match."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        best_matches = []
        for key, path, row_rule in zip(
            *(batch[name].to_pylist() for name in ("key", "path", "fit"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if path is None:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key))
                stack[-1].add(row_rule)
            else:
                matches = [
                    rule for host_rules in stack for rule in host_rules.fitting(path)
                ]
                best_matches.append(
                    max(
                        filter(None, [row_rule, *matches]),
                        key=_precedence,
                        default=None,
                    )
                )
        urls = batch.filter(batch["path"].is_valid())
        yield dict(
            zip(urls.column_names, urls.columns),
            fit=pa.array(best_matches, batch["fit"].type),
        )
