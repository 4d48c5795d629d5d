"""Builders for small test corpora. All texts, pages and benchmark items are synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

from wheelsdown.session import create_local_dataframe

SYLLABLES = "ka lo mi nu pe ra si to vu we ße ñi é qua bri".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "a\xa0b c 𠮷 \x00",
    "x" * 3000,
]
# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "range",
    "row_key",
    "text_key",
    "spans",
    "n_words",
    "failures",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def text(*runs):
    return " ".join(word for run in runs for word in run)


def mutate_words(words, seed, n_edits):
    rng, result = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        result[pos] = f"edit{rng.random()}"[:12].replace(".", "")
    return result


def split_words(value, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (value or "").translate(_LOWER if lower else {})
    )


def documents(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(5)


def with_conflicting_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
