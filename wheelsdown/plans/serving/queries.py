"""Score requests and flights with saved models, and evaluate the models on live traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wheelsdown.columns import CATEGORICAL_FEATURES, FEATURES
from wheelsdown.jobs import serve
from wheelsdown.operators import live_traffic
from wheelsdown.operators.ordering import get_top_n_per_key
from wheelsdown.operators.scoring import Model
from wheelsdown.sources.outputs import create_scratch_output
from wheelsdown.sources.registry import ModelRegistry
from wheelsdown.sources.tables import read_table


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each valid request: prediction, anomaly reasons and server drift."""
    output = create_scratch_output(spark, "responses")
    serve.answer_requests(
        _read_calls(spark, data_dir), _load_serving_model(spark, data_dir), output
    )
    return output.read("responses")


def score_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each raw JSON body: HTTP 200 with a prediction, or 422 if invalid."""
    bodies = read_table(spark, data_dir, "request_bodies")
    output = create_scratch_output(spark, "responses")
    return serve.answer_bodies(
        bodies, _load_serving_model(spark, data_dir), output
    ).read("responses.json")


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's prediction for every flight with no missing features."""
    flights = read_table(spark, data_dir, "flights")
    output = create_scratch_output(spark, "predictions")
    return serve.score_flights(
        flights, _load_serving_model(spark, data_dir), output
    ).read("predictions")


def top_risk_flights(
    spark: SparkSession, data_dir: str, per_day: int = 10
) -> DataFrame:
    """Return the flights with the highest delay risk per day, breaking ties by lowest row ID."""
    date_columns = ["flight_year", "flight_month", "flight_day"]
    flights = read_table(spark, data_dir, "flights").dropna(
        subset=["flight_year", *FEATURES]
    )
    scored = _load_serving_model(spark, data_dir).score(flights)
    top_flights = get_top_n_per_key(
        scored, date_columns, [desc("z"), "row_id"], per_day, "risk_rank"
    )
    return top_flights.select(
        *date_columns, "risk_rank", "row_id", *CATEGORICAL_FEATURES, "probability"
    )


def unseen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unseen categories in live requests, which the serving model ignores."""
    return live_traffic.unseen_codes(
        _read_calls(spark, data_dir), _load_serving_model(spark, data_dir)
    )


def candidate_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction disagreement between the serving model and the latest candidate."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    return live_traffic.compute_daily_disagreement(
        _read_calls(spark, data_dir), registry.serving(), registry.newest_candidate()
    )


def live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's daily accuracy against actual flight outcomes."""
    flights = read_table(spark, data_dir, "flights")
    return live_traffic.compute_daily_accuracy(
        _read_calls(spark, data_dir), flights, _load_serving_model(spark, data_dir)
    )


def replay_loaded_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the model its server had loaded, and flag stale models."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    return live_traffic.replay_with_loaded_models(
        _read_calls(spark, data_dir), registry.catalog, registry.terms
    )


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def _load_serving_model(spark: SparkSession, data_dir: str) -> Model:
    return ModelRegistry.from_tables(spark, data_dir).serving()
