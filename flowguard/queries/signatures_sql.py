"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`flowguard.queries.signatures`."""

from flowguard.queries.common_sql import HOLDOUT_FLOWS, TRAIN_FLOWS

_LABELS = "['PortScan', 'DoS Hulk', 'FTP-Patator', 'SSH-Patator', 'Heartbleed', 'Bot', 'Web Attack - Brute Force']"


def _verdicts(
    flows: str, duration_max: str = "100", packets_s_min: str = "5000"
) -> str:
    return f"""(
        SELECT *, list_position(matches, true)::INT AS rule_no,
               coalesce({_LABELS}[rule_no], 'BENIGN') AS predicted_label
        FROM (
            SELECT *, [
                flow_duration <= {duration_max} AND total_fwd_packets <= 2,
                if(isnan(flow_packets_s), NULL, flow_packets_s) >= {packets_s_min}
                    OR if(isnan(flow_bytes_s), NULL, flow_bytes_s) >= 1e6,
                destination_port = 21 AND if(isnan(flow_duration), NULL, flow_duration) >= 1e6,
                destination_port = 22 AND if(isnan(flow_duration), NULL, flow_duration) >= 1e6,
                destination_port = 443 AND if(isnan(flow_bytes_s), NULL, flow_bytes_s) >= 1e5,
                if(isnan(flow_duration), NULL, flow_duration) >= 5e6 AND total_fwd_packets <= 50,
                destination_port IN (80, 443)
            ] AS matches FROM {flows}
        )
    )"""


SIGNATURE_VERDICTS = (
    f"SELECT flow_id, rule_no, predicted_label FROM {_verdicts('upload_flows')}"
)

TUNE_SIGNATURE_THRESHOLDS = f"""
    SELECT count(*) AS flows, coalesce(quantile_cont(flow_duration, 0.05), 100) AS duration_max,
           coalesce(quantile_cont(flow_packets_s, 0.95), 5000) AS packets_s_min
    FROM {TRAIN_FLOWS}
"""

TUNED_SIGNATURE_REPORT = f"""
    WITH tuned AS ({TUNE_SIGNATURE_THRESHOLDS}),
         verdicts AS {_verdicts(HOLDOUT_FLOWS, "(SELECT duration_max FROM tuned)", "(SELECT packets_s_min FROM tuned)")}
    SELECT class_name, count(*) FILTER (label = class_name) AS support,
           count(*) FILTER (predicted_label = class_name) AS predicted,
           count(*) FILTER (label = predicted_label) AS correct,
           if(predicted = 0, 0, correct / predicted) AS precision_score,
           if(support = 0, 0, correct / support) AS recall_score, 2 * correct / (support + predicted) AS f1_score
    FROM (SELECT label, predicted_label, unnest(list_distinct([label, predicted_label])) AS class_name FROM verdicts)
    GROUP BY class_name
"""

SIGNATURE_RULE_HITS = f"""
    SELECT number::INT AS rule_no, rule_label, count(*) FILTER (is_match) AS matched,
           count(*) FILTER (winner = number) AS decided, matched - decided AS shadowed,
           count(*) FILTER (winner = number AND label = rule_label) AS correct,
           count(*) FILTER (winner = number AND label = 'BENIGN') AS false_alarms
    FROM (
        SELECT label, rule_no AS winner, unnest(range(1, 8)) AS number, unnest({_LABELS}) AS rule_label,
               unnest(matches) AS is_match
        FROM {_verdicts(TRAIN_FLOWS)}
    ) GROUP BY number, rule_label
"""
