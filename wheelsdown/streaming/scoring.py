"""Score and log a stream of prediction requests, given as typed calls or raw JSON bodies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from wheelsdown.operators import events
from wheelsdown.operators.calls import (
    CALL_ORDER,
    is_prediction_request,
    get_rejected_requests,
)
from wheelsdown.operators.drift import get_latest_requests, with_drift
from wheelsdown.operators.responses import (
    HTTP_OK,
    build_alerts,
    build_error_responses,
    responses,
)
from wheelsdown.operators.scoring import Model
from wheelsdown.operators.validation import (
    validate_bodies,
    get_rejected_bodies,
    with_validation_result,
)
from wheelsdown.session import (
    run_concurrently,
    make_scratch_path,
    materialise_to_parquet,
)
from wheelsdown.settings import AnomalyLimits, DriftSettings
from wheelsdown.sources.event_files import EVENT_LOG, read_event_log
from wheelsdown.sources.outputs import Output, write_tables
from wheelsdown.streaming.batches import start

# ``turn`` is 0 for new requests and counts down from -1 for those retained from earlier batches.
# Responses are never retracted, so a late request enters the drift window when it arrives.
ARRIVAL_ORDER = ("turn", *CALL_ORDER)


@dataclass(frozen=True)
class BatchScorer:
    """Scores a validated micro-batch and writes its responses and the state for the next batch.

    Also writes ``alerts``, ``quarantine`` and the event log. ``history`` is the number of
    requests to retain per server in addition to those in its drift window.
    """

    drift: DriftSettings = DriftSettings()
    limits: AnomalyLimits = AnomalyLimits()
    history: int = 0

    def answer_calls(
        self,
        validated: DataFrame,
        model: Model,
        batch_dir: str,
        previous_dir: str | None,
    ) -> DataFrame:
        """Write ``responses`` and return retained and new valid requests with their ``turn``."""
        requests = validated.filter(is_prediction_request())
        request_history = _union_with_previous_state(
            model.score(requests.filter("accepted")), previous_dir
        )
        scored_with_drift, rejected = self._settle(
            request_history, get_rejected_requests(requests), batch_dir
        )
        error_events = events.build_unknown_route_events(validated).union(
            events.build_rejection_events(rejected)
        )
        success_responses = responses(
            scored_with_drift, model, ["request_id", "server_id"], self.limits
        )
        write_tables(
            batch_dir,
            {"responses": success_responses}
            | self._monitoring(scored_with_drift, error_events),
        )
        return request_history

    def answer_bodies(
        self,
        validated: DataFrame,
        model: Model,
        batch_dir: str,
        previous_dir: str | None,
    ) -> None:
        """Writes ``replies.json``: for each body the response, or the errors in ``reply``."""
        request_history = _union_with_previous_state(
            model.score(_bodies_to_calls(validated.filter("accepted"))), previous_dir
        )
        scored_with_drift, rejected = self._settle(
            request_history, get_rejected_bodies(validated), batch_dir
        )
        error_events = events.build_rejection_events(_bodies_to_calls(rejected))
        accepted = scored_with_drift.selectExpr(
            "*", "request_id AS body_id", f"{HTTP_OK} AS status_code"
        )
        success_responses = responses(
            accepted, model, ["body_id", "status_code"], self.limits
        )
        replies = success_responses.unionByName(
            build_error_responses(rejected), allowMissingColumns=True
        )
        write_tables(
            batch_dir,
            {"replies.json": replies}
            | self._monitoring(scored_with_drift, error_events),
        )

    def _settle(
        self, request_history: DataFrame, rejected: DataFrame, batch_dir: str
    ) -> list[DataFrame]:
        """Materialise and return the new requests with drift metrics and the quarantined rows.

        This avoids recomputing them. Also writes the state for the next batch.
        """
        scored_with_drift = with_drift(
            request_history, order=ARRIVAL_ORDER, settings=self.drift
        ).filter("turn = 0")
        latest = get_latest_requests(
            request_history, self.drift.window_size + self.history, ARRIVAL_ORDER
        )
        tables = {
            make_scratch_path(
                request_history.sparkSession, "measured"
            ): scored_with_drift,
            f"{batch_dir}/quarantine": rejected,
            f"{batch_dir}/carried": latest.withColumn("turn", -col("age")),
        }
        materialised = run_concurrently(
            request_history.sparkSession,
            lambda path: materialise_to_parquet(tables[path], path),
            tables,
        )
        return materialised[:2]

    def _monitoring(
        self, scored_with_drift: DataFrame, error_events: DataFrame
    ) -> dict[str, DataFrame]:
        return {
            "alerts": build_alerts(scored_with_drift, self.limits),
            EVENT_LOG: error_events.union(
                events.build_prediction_events(
                    scored_with_drift, self.drift, self.limits
                )
            ),
        }


def score_stream(
    calls: DataFrame,
    model: Model,
    output: Output,
    scorer: BatchScorer = BatchScorer(),
    interval: str | None = None,
) -> StreamingQuery:
    """Score each valid request exactly once; read the results with ``output.read_all("responses")``.

    Micro-batches compute drift with the same range-partitioned windows as static tables, so a busy
    server's requests are distributed across the cluster instead of going to one stateful task.
    For in-order calls, responses and events match the batch jobs regardless of batch boundaries.
    """

    def score_batch(batch: DataFrame, batch_dir: str, previous_dir: str | None) -> None:
        scorer.answer_calls(batch, model, batch_dir, previous_dir)

    return start(
        with_validation_result(calls),
        output,
        score_batch,
        interval,
        once_per="request_id",
    )


def serve_bodies(
    bodies: DataFrame,
    model: Model,
    output: Output,
    scorer: BatchScorer = BatchScorer(),
    interval: str | None = None,
) -> StreamingQuery:
    """Respond to each raw body exactly once, even if malformed. All share one drift window."""

    def score_batch(batch: DataFrame, batch_dir: str, previous_dir: str | None) -> None:
        scorer.answer_bodies(batch, model, batch_dir, previous_dir)

    return start(
        validate_bodies(bodies), output, score_batch, interval, once_per="body_id"
    )


def read_body_outcomes(output: Output) -> DataFrame:
    """Return the response and logged events that ``serve_bodies`` produced for each body."""
    event_log = read_event_log(output, "event string")
    events_by_body = event_log.groupBy(col("request_id").alias("body_id")).agg(
        expr("sort_array(collect_list(struct(event_no, event))).event AS events")
    )
    error_fields_sql = (
        "nvl(transform(reply.details, error -> element_at(error.loc, -1)), array())"
    )
    replies = output.read_all("replies.json").withColumn(
        "error_fields", expr(error_fields_sql)
    )
    return replies.join(events_by_body, "body_id", "left").select(
        "body_id",
        "status_code",
        "error_fields",
        "model_id",
        "probability",
        "delay_risk",
        "anomaly_reasons",
        "drift_detected",
        "distance_drift_score",
        "events",
    )


def _union_with_previous_state(
    scored: DataFrame, previous_dir: str | None
) -> DataFrame:
    new_requests = scored.select(
        "server_id", lit(0).alias("turn"), *CALL_ORDER, *events.LOGGED_COLUMNS
    )
    if previous_dir is None:
        return new_requests
    return new_requests.union(
        scored.sparkSession.read.schema(new_requests.schema).parquet(
            f"{previous_dir}/carried"
        )
    )


def _bodies_to_calls(bodies: DataFrame) -> DataFrame:
    """Convert request bodies to calls on server 0, with null fault and latency."""
    return bodies.withColumnRenamed("body_id", "request_id").selectExpr(
        "*", "0L AS server_id", "string(NULL) AS fault", "double(NULL) AS latency_ms"
    )
