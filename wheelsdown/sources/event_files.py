"""Read the event logs written by jobs as DataFrames of log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, xxhash64

from wheelsdown.functions.expressions import with_columns_evaluated_once
from wheelsdown.sources.outputs import Output
from wheelsdown.sources.tables import read_with_schema

EVENT_LOG = "events.log"

_ENVELOPE_SCHEMA = "request_id bigint, event_no int, log_level string, server_id bigint, logged_at string"


def read_event_log(output: Output, *extra_fields: str) -> DataFrame:
    """Read a log as ``service_logs`` columns plus ``request_id``, ``event_no`` and ``log_level``.

    Any ``extra_fields``, given as DDL such as ``"event string"``, are parsed in the same pass.
    """
    lines_df = (
        output.read_all(EVENT_LOG) if output.is_streamed() else output.read(EVENT_LOG)
    )
    entry = from_json("log_text", ", ".join([_ENVELOPE_SCHEMA, *extra_fields]))
    parsed_df = with_columns_evaluated_once(lines_df.toDF("log_text"), {"entry": entry})
    return parsed_df.select("log_text", "entry.*").withColumns(
        {
            "log_id": xxhash64("request_id", "event_no"),
            "logged_at": col("logged_at").cast("timestamp_ntz"),
        }
    )


def open_log(spark: SparkSession, location: str) -> DataFrame:
    """Read the event log of a job or stream output, falling back to a Parquet log table."""
    output = Output(spark, location)
    return (
        read_event_log(output)
        if output.exists()
        else read_with_schema(spark, location, "service_logs")
    )
