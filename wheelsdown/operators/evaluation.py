"""Evaluate scored flights against their labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from wheelsdown.columns import FEATURES, LABEL
from wheelsdown.functions.expressions import case_when_sql
from wheelsdown.functions.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    confusion_counts,
    log_loss,
    metric_columns,
)
from wheelsdown.operators.ordering import IDS_PER_PARTITION

QUALITY_SCHEMA = ", ".join(
    [f"{name} bigint" for name in ("test_rows", *CONFUSION_COLUMNS)]
    + [f"{name} double" for name in METRICS]
)
REPORT_RATIOS = ("precision", "recall", "f1")
SUMMARY_ROWS = ("accuracy", "macro avg", "weighted avg")


def quality(
    scored: DataFrame, *group_columns: str | Column, rows: str = "test_rows"
) -> DataFrame:
    """Compute the row count, confusion counts and metrics, overall or per group."""
    counts = scored.groupBy(*group_columns).agg(
        count("*").alias(rows), *confusion_counts()
    )
    return counts.withColumns(metric_columns())


def evaluate_by_segment(scored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute metrics for every value of each dimension, and for 'all' flights, in one pass."""
    counts = scored.groupBy(*dimensions).agg(*confusion_counts())
    segments = [f"'{name}', string({name})" for name in dimensions] + ["'all', 'all'"]
    stacked = counts.selectExpr(
        f"stack({len(segments)}, {', '.join(segments)}) AS (dimension, segment)",
        *CONFUSION_COLUMNS,
    )
    # Add a zero-count row so that 'all' is reported even for empty input.
    zero_counts = scored.sparkSession.sql("SELECT 'all', 'all', 0L, 0L, 0L, 0L")
    return (
        stacked.union(zero_counts)
        .groupBy("dimension", "segment")
        .agg(
            expr(f"sum({' + '.join(CONFUSION_COLUMNS)}) AS flight_count"),
            *[F.sum(name).alias(name) for name in CONFUSION_COLUMNS],
        )
        .withColumns(metric_columns())
    )


def class_report(counts: DataFrame) -> DataFrame:
    """Compute metrics for each observed class, plus averages, from one row of confusion counts."""
    class_metrics = (
        counts.selectExpr(
            "stack(2, '0', tn, fn, fp, tp, '1', tp, fp, fn, tn) AS (row_name, tp, fp, fn, tn)"
        )
        .filter("tp + fp + fn > 0")
        .withColumns({**metric_columns(), "support": expr("tp + fn")})
    )
    summary_exprs = {
        "accuracy": ["double(NULL)", "double(NULL)", "nvl(max(accuracy), 0D)"],
        "macro avg": [f"nvl(avg({ratio}), 0D)" for ratio in REPORT_RATIOS],
        "weighted avg": [
            f"nvl(sum({r} * support) / sum(support), 0D)" for r in REPORT_RATIOS
        ],
    }
    summary_sql = ", ".join(
        f"'{name}', {', '.join(summary_exprs[name])}, nvl(sum(support), 0)"
        for name in SUMMARY_ROWS
    )
    return class_metrics.select("row_name", *REPORT_RATIOS, "support").union(
        class_metrics.selectExpr(f"stack({len(SUMMARY_ROWS)}, {summary_sql})")
    )


def format_report_lines(metrics: Row, report: Sequence[Row]) -> list[str]:
    """Format the metrics and a ``class_report`` as lines of text.

    Python does the formatting because it rounds a double's exact value, which Java does not.
    """

    def format_line(name: str, *cells) -> str:
        return f"{name:>12} " + "".join(f" {cell:>9}" for cell in cells)

    def format_row(row: Row) -> str:
        ratios = [
            "" if row[ratio] is None else f"{row[ratio]:.2f}" for ratio in REPORT_RATIOS
        ]
        return format_line(row.row_name, *ratios, row.support)

    lines_by_name = {row.row_name: format_row(row) for row in report}
    return [
        *[f"{name}: {metrics[name]:.4f}" for name in METRICS],
        "",
        format_line("", "precision", "recall", "f1-score", "support"),
        "",
        *[
            lines_by_name[name]
            for name in sorted(lines_by_name)
            if name not in SUMMARY_ROWS
        ],
        "",
        *[lines_by_name[name] for name in SUMMARY_ROWS],
    ]


def threshold_sweep(
    scored: DataFrame, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute metrics for each threshold in one pass, predicting a delay strictly above it."""
    highest_exceeded_sql = case_when_sql(
        (f"probability > {percent} / 100", percent)
        for percent in sorted(percents, reverse=True)
    )
    bin_counts = scored.groupBy(
        expr(highest_exceeded_sql).alias("passed"), LABEL
    ).count()
    # Add a zero-count bin so that every threshold is reported even for empty input.
    bin_counts = bin_counts.union(scored.sparkSession.sql("SELECT int(NULL), 0, 0L"))
    predictions = bin_counts.withColumn(
        "threshold_pct", explode(lit(list(percents)))
    ).withColumn("prediction", expr("if(passed >= threshold_pct, 1, 0)"))
    threshold_counts = predictions.groupBy("threshold_pct").agg(
        *confusion_counts("count")
    )
    f1_window = Window.orderBy(desc("f1"), "threshold_pct")
    return threshold_counts.withColumns(metric_columns()).withColumn(
        "best_f1", row_number().over(f1_window) == 1
    )


def feature_importance(scored: DataFrame) -> DataFrame:
    """Measure importance by ablation: remove each feature's term, holding other weights fixed.

    This is equivalent to an unseen category, or to a numeric feature at its training mean.
    """
    ablated = (
        scored.select(
            LABEL, "z", "prediction", log_loss().alias("usual_loss"), "contributions.*"
        )
        .unpivot(
            [LABEL, "z", "prediction", "usual_loss"], list(FEATURES), "feature", "added"
        )
        .withColumn("z", expr("z - added"))
    )
    return ablated.groupBy("feature").agg(
        avg(F.abs("added")).alias("mean_contribution"),
        avg(log_loss() - col("usual_loss")).alias("log_loss_increase"),
        expr("count_if(int(z > 0) != prediction) AS changed_predictions"),
    )


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed delay rate in equal-width bins."""
    probability_bin = expr(f"int(least(floor({bins} * probability), {bins - 1}))")
    return scored.groupBy(probability_bin.alias("probability_bin")).agg(
        count("*").alias("flight_count"),
        F.sum(LABEL).alias("delayed_count"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("observed_rate"),
    )


def ranking_quality(scored: DataFrame, group_column: str, row_key: str) -> DataFrame:
    """Compute the exact ROC AUC and the mean log loss per group.

    AUC is computed from a rank sum, which needs one range shuffle and no pairwise comparisons.
    Each positive row is duplicated and sorted before and after the negatives with equal ``z``, so
    ties count half. ``row_key`` lets a large set of ties span several range partitions.
    """
    exploded = scored.select(
        group_column,
        "z",
        explode(expr(f"if({LABEL} = 1, array(-1, 1), array(0))")).alias("side"),
        row_key,
    )
    sort_columns = exploded.columns
    ranked = (
        exploded.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(
            group_column,
            "z",
            "side",
            F.abs("side").alias(LABEL),
            spark_partition_id().alias("range"),
            (monotonically_increasing_id() % IDS_PER_PARTITION).alias("rank"),
        )
    )
    partition_stats = ranked.groupBy(group_column, "range").agg(
        F.sum(LABEL).alias("marks"),
        expr("count_if(side = 0) AS negatives"),
        expr(f"sum(rank * {LABEL}) - min(rank) * sum({LABEL}) AS rank_sum"),
        F.sum(when(col("side") >= 0, log_loss())).alias("loss"),
    )
    preceding_window = (
        Window.partitionBy(group_column)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = zeroifnull(F.sum("negatives").over(preceding_window)).cast(
        "decimal(19,0)"
    )
    totals = (
        partition_stats.withColumn("below", preceding_negatives)
        .groupBy(group_column)
        .agg(
            expr("sum(marks) div 2 AS positives"),
            expr("sum(negatives) AS negatives"),
            expr(
                "sum(marks * below + rank_sum - marks * (marks - 1) div 2) AS outranked"
            ),
            expr("sum(loss) AS loss"),
        )
    )
    return totals.selectExpr(
        group_column,
        "positives",
        "negatives",
        "try_divide(double(outranked), 2D * positives * negatives) AS roc_auc",
        "loss / (positives + negatives) AS log_loss",
    )
