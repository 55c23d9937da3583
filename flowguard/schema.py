"""Column lists, class names and detector metadata shared by every job."""

from typing import NamedTuple

PORTS = ("source_port", "destination_port")

# Per-flow measures recorded by a network tap, in capture file column order.
MEASURES = tuple("""
    flow_duration total_fwd_packets total_backward_packets
    total_length_of_fwd_packets total_length_of_bwd_packets
    fwd_packet_length_max fwd_packet_length_min fwd_packet_length_mean fwd_packet_length_std
    bwd_packet_length_max bwd_packet_length_min bwd_packet_length_mean bwd_packet_length_std
    flow_bytes_s flow_packets_s
    flow_iat_mean flow_iat_std flow_iat_max flow_iat_min
    fwd_iat_total fwd_iat_mean fwd_iat_std fwd_iat_max fwd_iat_min
    bwd_iat_total bwd_iat_mean bwd_iat_std bwd_iat_max bwd_iat_min
    fwd_psh_flags bwd_psh_flags fwd_urg_flags bwd_urg_flags
    fwd_header_length bwd_header_length fwd_packets_s bwd_packets_s
    min_packet_length max_packet_length packet_length_mean packet_length_std packet_length_variance
    fin_flag_count syn_flag_count rst_flag_count psh_flag_count
    ack_flag_count urg_flag_count cwe_flag_count ece_flag_count
    down_up_ratio average_packet_size avg_fwd_segment_size avg_bwd_segment_size
    fwd_avg_bytes_bulk fwd_avg_packets_bulk fwd_avg_bulk_rate
    bwd_avg_bytes_bulk bwd_avg_packets_bulk bwd_avg_bulk_rate
    subflow_fwd_packets subflow_fwd_bytes subflow_bwd_packets subflow_bwd_bytes
    init_win_bytes_forward init_win_bytes_backward act_data_pkt_fwd min_seg_size_forward
    active_mean active_std active_max active_min
    idle_mean idle_std idle_max idle_min
    """.split())

FEATURES = (*PORTS, *MEASURES)
CATEGORIES = ("protocol", "port_group")
CAPTURE_FIELDS = (*PORTS, "protocol", "flow_timestamp", *MEASURES, "label")

# These columns plus the label form a flow's natural key. The protocol is not part of the key.
FLOW_KEY = (
    *PORTS,
    "flow_timestamp",
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
)

# Types of the non-string flow columns. Capture timestamps are wall-clock times without a time zone.
COLUMN_TYPES = {
    **dict.fromkeys(PORTS, "int"),
    "flow_timestamp": "timestamp_ntz",
    **dict.fromkeys(MEASURES, "double"),
}

BENIGN = "BENIGN"
ATTACK = "ATTACK"
BINARY_LABEL_IDS = {BENIGN: 1, ATTACK: 2}

# Default traffic classes, used when no class list has been saved.
STANDARD_CLASSES = (
    "BENIGN",
    "Bot",
    "DDoS",
    "DoS GoldenEye",
    "DoS Hulk",
    "DoS Slowhttptest",
    "DoS slowloris",
    "FTP-Patator",
    "Heartbleed",
    "Infiltration",
    "PortScan",
    "SSH-Patator",
    "Web Attack - Brute Force",
    "Web Attack - SQL Injection",
    "Web Attack - XSS",
)


class Detector(NamedTuple):
    """Detector identifiers used in file names (``key``), the model dimension and model comparisons."""

    key: str
    model_id: int
    model_name: str
    task_type: str
    task: str


BOOSTED = Detector("xgboost", 1, "XGBoost", "Multiclass", "Multiclass (attack type)")
ANOMALY = Detector(
    "isolation_forest", 2, "IsolationForest", "Binary", "Binary (anomaly detection)"
)
SIGNATURES = Detector(
    "rulebased",
    3,
    "Rule-Based Signature Engine",
    "Multiclass",
    "Multiclass (attack type)",
)
DETECTORS = (BOOSTED, ANOMALY, SIGNATURES)

# Maps table column names to CSV headers for the seven summary metrics.
SUMMARY_HEADINGS = {
    "accuracy": "Accuracy",
    "precision_weighted": "Precision_Weighted",
    "recall_weighted": "Recall_Weighted",
    "f1_weighted": "F1_Weighted",
    "precision_macro": "Precision_Macro",
    "recall_macro": "Recall_Macro",
    "f1_macro": "F1_Macro",
}

# Maps table column names to CSV headers for the per-class metrics.
REPORT_HEADINGS = {
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1-score",
    "support": "support",
}
REPORT_SUMMARY_LINES = ("accuracy", "macro avg", "weighted avg")
