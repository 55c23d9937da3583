"""DuckDB SQL fragments shared across queries."""

from flowguard.schema import MEASURES

MEASURE_LIST = f"[{', '.join(MEASURES)}] AS measures"
FLOW_COLUMNS = (
    f"source_port, destination_port, protocol, flow_timestamp, {MEASURE_LIST}"
)
FLAT_FLOW_COLUMNS = f"{FLOW_COLUMNS}, label, binary_label, port_group, source_day"
FACT_COLUMNS = f"label_id, day_id, port_group_id, protocol_id, source_port, destination_port, flow_timestamp, {MEASURE_LIST}"
FLOW_KEY = "source_port, destination_port, flow_timestamp, flow_duration, total_fwd_packets, total_backward_packets"

_IS_LABELLED = r"trim(label, E' \t\r\n') <> '' AND trim(binary_label, E' \t\r\n') <> ''"
TRAIN_FLOWS = f"(SELECT *, hour(flow_timestamp)::INT AS hour_of_day FROM typed_flows WHERE {_IS_LABELLED})"
HOLDOUT_FLOWS = f"(SELECT *, hour(flow_timestamp)::INT AS hour_of_day FROM holdout_flows WHERE {_IS_LABELLED})"
TRAIN_AND_TEST_FLOWS = f"(SELECT 'train' AS dataset, * FROM {TRAIN_FLOWS} UNION ALL SELECT 'test', * FROM {HOLDOUT_FLOWS})"

NON_EMPTY_LINES = (
    r"[line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> '']"
)
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
