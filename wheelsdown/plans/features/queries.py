"""Categorical encoding, scaling and class weights, fitted on the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wheelsdown.columns import LABEL
from wheelsdown.operators import encoding
from wheelsdown.operators.encoding import CodeDictionary, Encoder, Scaler
from wheelsdown.sources.tables import read_train_test_sets, read_table


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's values, indexed in code point order, with their counts."""
    dictionary = CodeDictionary.learn(read_table(spark, data_dir, "train_flights"))
    return dictionary.entries.drop("column_index")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot columns for each test flight; unseen categories have none."""
    train, test = read_train_test_sets(spark, data_dir)
    return CodeDictionary.learn(train).indicators(test, "row_id")


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training mean and population standard deviation of each numeric feature."""
    return encoding.compute_scaling_statistics(
        read_table(spark, data_dir, "train_flights")
    )


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the test set's numeric features using training set statistics."""
    train, test = read_train_test_sets(spark, data_dir)
    return Scaler.learn(train).apply(test).select("row_id", *encoding.SCALED_COLUMNS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both splits as sparse rows: one-hot features, then standardised numeric features."""
    train, test = read_train_test_sets(spark, data_dir)
    combined = train.withColumn("split", lit("train")).union(
        test.withColumn("split", lit("test"))
    )
    return Encoder.learn(train).sparse_rows(combined, "split", "row_id", LABEL)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance delayed and on-time flights in training."""
    return encoding.compute_balanced_weights(
        read_table(spark, data_dir, "train_flights")
    )
