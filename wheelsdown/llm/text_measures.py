"""Text metrics for the quality rules, computed with built-in Spark functions and no shuffle."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wheelsdown.llm.columns import WORD_PATTERN, let, words

PHRASE_WORDS = 3

_POSITION_BITS = 2**31 - 1
_PUNCTUATION = ".,;:!?\"'()"


def compute_text_metrics(text: Column, listed_words: Collection[str]) -> Column:
    """Return a struct of counts for a non-null text.

    - ``n_words`` and ``word_chars``: words and their total length in code points;
    - ``n_symbols``: characters in the set ``#*$%&|<>``;
    - ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - ``n_capitals``: uppercase letters; ``n_letterless_words``: words with no letters;
    - ``n_bullet_lines`` and ``n_ellipsis_lines``: lines with a leading bullet or trailing ellipsis;
    - ``n_listed_words``: words in ``listed_words`` after lowercasing and trimming punctuation.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def is_listed(word: Column) -> Column:
        return lower(btrim(word, lit(_PUNCTUATION))).isin(sorted(listed_words))

    def build_metrics(all_words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_phrases(all_words),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_letterless_words": _count_where(all_words, _is_letterless),
            "n_bullet_lines": _count_where(
                lines, lambda line: line.rlike(r"\A *[-*•]")
            ),
            "n_ellipsis_lines": _count_where(
                lines,
                lambda line: rtrim(line).endswith("...") | rtrim(line).endswith("…"),
            ),
            "n_listed_words": _count_where(all_words, is_listed),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda words_col: let(
            lines, lambda lines_col: build_metrics(words_col, lines_col)
        ),
    )


def _count_where(values: Column, predicate) -> Column:
    return size(F.filter(values, predicate))


def _is_letterless(word: Column) -> Column:
    # The range check short-circuits for most words and is much cheaper than the regex.
    return ~word.between("a", "z") & ~word.rlike(r"\p{L}")


def _filter_duplicate_keys(sorted_values: Column, key) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def keep_duplicates(values: Column) -> Column:
        return F.filter(
            values,
            lambda value, i: (key(value) == key(get(values, i - 1)))
            | (key(value) == key(get(values, i + 1))),
        )

    return let(sorted_values, keep_duplicates)


def _words_in_repeated_phrases(all_words: Column) -> Column:
    """Return the exact number of words covered by repeated n-grams, in O(n log n) time.

    Sorting the hashes identifies candidate duplicates, and only those are sorted as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(all_words, start + offset) for offset in range(PHRASE_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return (
            xxhash64(*get_ngram(start))
            .bitwiseAND(~_POSITION_BITS)
            .bitwiseOR(start.cast("long"))
        )

    def to_ngram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_BITS).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(PHRASE_WORDS))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, n: acc + n
        )

    hashes = transform(
        sequence(lit(0), size(all_words) - PHRASE_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicate_keys(
        sort_array(hashes), lambda packed: shiftright(packed, 31)
    )
    ngrams = sort_array(transform(candidates, to_ngram_struct))
    duplicates = _filter_duplicate_keys(ngrams, lambda candidate: candidate["phrase"])
    count = let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(all_words) > PHRASE_WORDS, count).otherwise(0)
