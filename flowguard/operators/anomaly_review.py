"""Anomaly score analysis: ranking flows for triage and tuning the alarm threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.numeric import safe_divide
from flowguard.operators.ranking import top_n_per_group, with_running_totals
from flowguard.runtime import broadcast_if_small, checkpoint, run_with_metrics
from flowguard.schema import ANOMALY, BENIGN

CONTAMINATION_PERCENTS = tuple(range(5, 51, 5))


def get_logged_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the anomaly detector's logged predictions, excluding null and NaN scores."""
    score = F.col("anomaly_score")
    return prediction_log.filter(
        (F.col("detector") == ANOMALY.key) & score.isNotNull() & ~F.isnan(score)
    )


def get_top_anomalies(scores: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` scores per run with their ``severity_rank``, breaking ties by earliest row."""
    return top_n_per_group(
        scores, "severity_rank", ["run_id"], [F.desc("anomaly_score"), "row_no"], count
    )


def sweep_contamination(
    scores: DataFrame, percents: Sequence[int] = CONTAMINATION_PERCENTS
) -> DataFrame:
    """Compute precision and recall per run when flagging the top scores at each contamination percentage.

    Tied scores always fall on the same side of the threshold.
    """
    attack_count = F.count_if(F.col("true_label") != BENIGN)
    run_totals = scores.groupBy("run_id").agg(
        F.count("*").alias("run_rows"), attack_count.alias("run_attacks")
    )
    run_totals, metrics = run_with_metrics(
        run_totals, checkpoint, largest=F.max("run_rows")
    )

    score_counts = scores.groupBy("run_id", "anomaly_score").agg(
        F.count("*").alias("tied"), attack_count.alias("attacks")
    )
    cumulative_columns = {
        "rows_up_to": F.col("tied"),
        "attacks_up_to": F.col("attacks"),
    }
    score_counts = with_running_totals(
        score_counts,
        ["run_id"],
        ["anomaly_score"],
        cumulative_columns,
        metrics["largest"] or 0,
    )
    candidates = score_counts.join(
        broadcast_if_small(run_totals, metrics["rows"]), "run_id"
    )
    candidates = candidates.withColumn(
        "contamination_pct", F.explode(F.lit(list(percents)))
    )

    threshold_index = F.expr("(100 - contamination_pct) * (run_rows - 1) DIV 100")
    flagged_count = F.col("run_rows") - F.col("rows_up_to")
    true_positives = F.col("run_attacks") - F.col("attacks_up_to")
    return candidates.filter(
        threshold_index.between(
            F.col("rows_up_to") - F.col("tied"), F.col("rows_up_to") - 1
        )
    ).select(
        "run_id",
        "contamination_pct",
        F.col("anomaly_score").alias("threshold"),
        flagged_count.alias("flagged"),
        true_positives.alias("caught"),
        safe_divide(true_positives, flagged_count).alias("precision_score"),
        safe_divide(true_positives, "run_attacks").alias("recall_score"),
    )


def count_alarms_by_class(scored_flows: DataFrame) -> DataFrame:
    """Count the flows that raise an alarm (anomaly score above 0) for each true class."""
    flagged_count = F.count_if(F.col("anomaly_score") > 0)
    return scored_flows.groupBy("label").agg(
        F.count("*").alias("flows"),
        flagged_count.alias("flagged"),
        safe_divide(flagged_count, F.count("*")).alias("flagged_share"),
        F.avg("anomaly_score").alias("mean_score"),
    )
