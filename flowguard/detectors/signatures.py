"""Hand-written attack signatures on unscaled features. The first matching rule determines the attack label."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.operators.quantiles import approximate_quantiles, column_quantiles
from flowguard.schema import BENIGN
from flowguard.sources.artifacts import load_rows, save_rows
from flowguard.sources.store import TableStore

# The label for each rule, in evaluation order. All floods are labelled 'DoS Hulk'.
RULE_LABELS = (
    "PortScan",
    "DoS Hulk",
    "FTP-Patator",
    "SSH-Patator",
    "Heartbleed",
    "Bot",
    "Web Attack - Brute Force",
)

# Tuning treats the shortest 5% of flows as scans and the 5% with the highest packet rate as floods.
SCAN_QUANTILE = 0.05
FLOOD_QUANTILE = 0.95
_TUNING_COLUMNS = ("flow_duration", "flow_packets_s")


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds and their defaults. Durations are in microseconds."""

    scan_duration_max: float = 100.0
    scan_packets_max: float = 2.0
    flood_packets_s_min: float = 5_000.0
    flood_bytes_s_min: float = 1_000_000.0
    ftp_port: int = 21
    ssh_port: int = 22
    guessing_duration_min: float = 1_000_000.0
    heartbleed_port: int = 443
    heartbleed_bytes_s_min: float = 100_000.0
    bot_duration_min: float = 5_000_000.0
    bot_packets_max: float = 50.0
    web_ports: tuple[int, ...] = (80, 443)

    TABLE = "signature_thresholds"

    def tuned_columns(self) -> list[Column]:
        """Return the two tunable thresholds as literal columns to report alongside results."""
        return [
            F.lit(self.scan_duration_max).alias("duration_max"),
            F.lit(self.flood_packets_s_min).alias("packets_s_min"),
        ]

    def save(self, store: TableStore) -> None:
        rows = [(name, json.dumps(value)) for name, value in asdict(self).items()]
        save_rows(store, self.TABLE, rows, "name string, value string")

    @classmethod
    def load(cls, store: TableStore) -> Self:
        thresholds = {
            name: json.loads(value) for name, value in load_rows(store, cls.TABLE)
        }
        return cls(**{**thresholds, "web_ports": tuple(thresholds["web_ports"])})


DEFAULT_THRESHOLDS = Thresholds()


def build_rule_conditions(
    columns: Sequence[str], thresholds: Thresholds
) -> list[Column]:
    """Build one condition per entry in :data:`RULE_LABELS` for a DataFrame with the given ``columns``."""

    def get_feature(name: str) -> Column:
        # Spark orders NaN above every number, so convert it to null to avoid flagging an undefined rate as a flood.
        return F.nanvl(name, F.lit(None)) if name in columns else F.lit(0.0)

    port = F.col("destination_port") if "destination_port" in columns else F.lit(-1)
    duration = get_feature("flow_duration")
    packets = get_feature("total_fwd_packets")
    packet_rate = get_feature("flow_packets_s")
    byte_rate = get_feature("flow_bytes_s")
    has_brute_force_duration = duration >= thresholds.guessing_duration_min
    return [
        (duration <= thresholds.scan_duration_max)
        & (packets <= thresholds.scan_packets_max),
        (packet_rate >= thresholds.flood_packets_s_min)
        | (byte_rate >= thresholds.flood_bytes_s_min),
        (port == thresholds.ftp_port) & has_brute_force_duration,
        (port == thresholds.ssh_port) & has_brute_force_duration,
        (port == thresholds.heartbleed_port)
        & (byte_rate >= thresholds.heartbleed_bytes_s_min),
        (duration >= thresholds.bot_duration_min)
        & (packets <= thresholds.bot_packets_max),
        port.isin(*thresholds.web_ports),
    ]


def apply_rules(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``rule_no`` (the first matching rule, or null if none matches) and ``predicted_label``."""
    rule_no = first_match(build_rule_conditions(flows.columns, thresholds))
    return flows.withColumn("rule_no", rule_no).withColumn(
        "predicted_label", rule_label(F.col("rule_no"))
    )


def first_match(conditions: Sequence[Column]) -> Column:
    """Return the 1-based index of the first true condition, or null if there is none."""
    return F.coalesce(
        *(
            F.when(condition, rule_no)
            for rule_no, condition in enumerate(conditions, start=1)
        )
    )


def rule_label(rule_no: Column) -> Column:
    """Return the label for ``rule_no``, or BENIGN if no rule matched."""
    return F.coalesce(F.get(F.lit(list(RULE_LABELS)), rule_no - 1), F.lit(BENIGN))


def tune_thresholds(train_df: DataFrame, exact: bool = True) -> Thresholds:
    """Return the default thresholds with the scan duration and flood packet rate set from training quantiles.

    A threshold keeps its default if its column is missing or has no values.
    """
    quantiles = column_quantiles(
        _add_missing_tuning_columns(train_df),
        _TUNING_COLUMNS,
        [SCAN_QUANTILE, FLOOD_QUANTILE],
        exact,
    )
    durations, rates = (quantiles[name].values for name in _TUNING_COLUMNS)
    return replace(
        DEFAULT_THRESHOLDS,
        scan_duration_max=(
            durations[0] if durations else DEFAULT_THRESHOLDS.scan_duration_max
        ),
        flood_packets_s_min=(
            rates[1] if rates else DEFAULT_THRESHOLDS.flood_packets_s_min
        ),
    )


def compute_threshold_drift(train_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate :func:`tune_thresholds` per group, returning ``flows``, ``duration_max`` and ``packets_s_min``."""
    tuning_df = _add_missing_tuning_columns(train_df).withColumn("flow", F.lit(1))
    quantiles = approximate_quantiles(
        tuning_df, ["flow", *_TUNING_COLUMNS], [SCAN_QUANTILE, FLOOD_QUANTILE], by
    )

    def get_stat(feature: str, value: Column, default: float) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("feature") == feature, value)), F.lit(default)
        )

    return quantiles.groupBy(*by).agg(
        get_stat("flow", F.col("value_count"), 0).alias("flows"),
        get_stat(
            "flow_duration", F.col("quantiles")[0], DEFAULT_THRESHOLDS.scan_duration_max
        ).alias("duration_max"),
        get_stat(
            "flow_packets_s",
            F.col("quantiles")[1],
            DEFAULT_THRESHOLDS.flood_packets_s_min,
        ).alias("packets_s_min"),
    )


def _add_missing_tuning_columns(train_df: DataFrame) -> DataFrame:
    return train_df.withColumns(
        {name: F.lit(None) for name in _TUNING_COLUMNS if name not in train_df.columns}
    )


def find_unknown_rule_labels(classes: Iterable[str]) -> list[str]:
    """Return the labels that the rules can predict but that are missing from ``classes``."""
    return sorted({BENIGN, *RULE_LABELS}.difference(classes))


def compute_rule_metrics(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each rule's matches, first matches, shadowed matches, correct predictions and false positives."""
    conditions = build_rule_conditions(flows.columns, thresholds)

    def build_metrics(rule_no: int, label: str) -> Column:
        match_count = F.count_if(conditions[rule_no - 1])
        is_first_match = F.col("rule_no") == rule_no
        return F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(label).alias("rule_label"),
            match_count.alias("matched"),
            F.count_if(is_first_match).alias("decided"),
            (match_count - F.count_if(is_first_match)).alias("shadowed"),
            F.count_if(is_first_match & (F.col("label") == label)).alias("correct"),
            F.count_if(is_first_match & (F.col("label") == BENIGN)).alias(
                "false_alarms"
            ),
        )

    metrics = F.array(
        *(
            build_metrics(rule_no, label)
            for rule_no, label in enumerate(RULE_LABELS, start=1)
        )
    )
    return (
        flows.withColumn("rule_no", first_match(conditions))
        .agg(metrics.alias("rules"))
        .select(F.inline("rules"))
    )
