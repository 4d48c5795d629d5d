"""Test that salting spreads skewed keys across partitions without adaptive query execution."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import documents, sorted_rows, random_words, text
from wheelsdown.llm.skew import salted_join
from wheelsdown.llm.substrings import remove_duplicate_substrings
from wheelsdown.session import default_settings, create_local_dataframe


@pytest.fixture
def fixed_plans(spark):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("many_salts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_despite_incorrect_counts(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 31, 1)) AS key", "id"
    )
    counts = [(0, 300), (None, 20), (2, None), (3, 0), (4, 10**15)]
    counts += [(key, 20) for key in range(9, 40)]
    counts_df = create_local_dataframe(spark, counts, "key long, uses long")
    joined_df = salted_join(
        skewed_df, counts_df, "key", how, count="uses", spread_by="id"
    )
    assert joined_df.columns == ["key", "id", "uses"]
    assert sorted_rows(joined_df.collect()) == sorted_rows(
        skewed_df.join(counts_df, "key", how).collect()
    )


@pytest.mark.usefixtures("fixed_plans")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    counts_df = skewed_df.groupBy("key").count()
    joined_df = salted_join(
        skewed_df, counts_df, "key", count="count", spread_by="id", never_broadcast=True
    )
    assert (
        largest_partition_fraction(skewed_df.join(counts_df.hint("merge"), "key"))
        > 1 / 2
    )
    assert largest_partition_fraction(joined_df) < 1 / 4


@pytest.mark.usefixtures("fixed_plans", "many_salts")
def test_substring_deduplication_avoids_skew_on_duplicate_and_null_texts(spark):
    texts = [text(random_words(0, 40)), None] * 200 + [
        text(random_words(seed, 40)) for seed in range(1, 201)
    ]
    deduplicated_df = remove_duplicate_substrings(documents(spark, enumerate(texts)))
    assert largest_partition_fraction(deduplicated_df) < 1 / 4
    assert dict(deduplicated_df.groupBy("n_removed").count().collect()) == {
        40: 200,
        0: 400,
    }
