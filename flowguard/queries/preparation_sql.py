"""DuckDB SQL equivalents of the queries in :mod:`flowguard.queries.preparation` that have exact results."""

from flowguard.queries.common_sql import (
    TRAIN_AND_TEST_FLOWS,
    HOLDOUT_FLOWS,
    MEASURE_LIST,
    TRAIN_FLOWS,
)
from flowguard.schema import FEATURES

_FEATURE_VALUES = f"[{', '.join(FEATURES)}]::DOUBLE[]"
_FEATURE_VALUES_AND_HOUR = f"list_append({_FEATURE_VALUES}, hour_of_day)"

FIT_ROBUST_SCALER = f"""
    SELECT feature, count(value) AS value_count, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, if(q3 > q1, q3 - q1, 1) AS scale
    FROM (SELECT unnest({list(FEATURES)}) AS feature, unnest({_FEATURE_VALUES}) AS value FROM {TRAIN_FLOWS})
    GROUP BY feature
"""

_SCALES = f"""(
    SELECT list({{median: median, scale: scale}} ORDER BY list_position({list(FEATURES)}, feature))
    FROM ({FIT_ROBUST_SCALER})
) AS scales"""
_CATEGORY_LEVELS = f"""
    (SELECT list_sort(list_distinct(list(protocol))) FROM {TRAIN_FLOWS}) AS protocols,
    (SELECT list_sort(list_distinct(list(port_group))) FROM {TRAIN_FLOWS}) AS port_groups"""
_SCALED_FEATURES = "list_transform(raw, lambda x, i: if(isfinite(x), (x - scales[i].median) / scales[i].scale, NULL))"
_IMPUTED_FEATURES = f"[coalesce(x, 0) FOR x IN {_SCALED_FEATURES}]"
_INDICATORS = "[if(protocol = x, 1, 0) FOR x IN protocols] || [if(port_group = x, 1, 0) FOR x IN port_groups]"

LOAD_TRAINING_FLOWS = f"""
    SELECT flow_id, source_port, destination_port, protocol, {MEASURE_LIST},
           label, binary_label, port_group, source_day, hour_of_day
    FROM {TRAIN_FLOWS}
"""

TRAIN_TEST_OVERLAP = f"""
    SELECT count(*) AS test_flows, count(*) FILTER (trained) AS repeated_flows,
           repeated_flows / nullif(test_flows, 0) AS repeated_share
    FROM (
        SELECT dataset,
               bool_or(dataset = 'train') OVER (PARTITION BY {_FEATURE_VALUES_AND_HOUR}, protocol, port_group) AS trained
        FROM {TRAIN_AND_TEST_FLOWS}
    ) WHERE dataset = 'test'
"""

ONE_HOT_ENCODE = f"""
    SELECT flow_id,
           unnest(['protocol_' || x FOR x IN protocols] || ['port_group_' || x FOR x IN port_groups]) AS column_name,
           unnest({_INDICATORS}) AS indicator
    FROM (SELECT *, {_CATEGORY_LEVELS} FROM {HOLDOUT_FLOWS})
"""

APPLY_ROBUST_SCALER = f"""
    SELECT flow_id, {_SCALED_FEATURES} AS features FROM (SELECT flow_id, {_FEATURE_VALUES} AS raw, {_SCALES} FROM {HOLDOUT_FLOWS})
"""

IMPUTE_TRAIN_MEDIANS = f"""
    WITH cells AS (
        SELECT dataset, flow_id, unnest({[*FEATURES, "hour_of_day"]}) AS feature, unnest({_FEATURE_VALUES_AND_HOUR}) AS value
        FROM {TRAIN_AND_TEST_FLOWS}
    ), medians AS (SELECT feature, median(value) AS fill_value FROM cells WHERE dataset = 'train' GROUP BY ALL)
    SELECT dataset, flow_id, feature, fill_value FROM cells LEFT JOIN medians USING (feature) WHERE value IS NULL
"""

ENCODE_CLASS_LABELS = f"""
    WITH classes AS (
        SELECT label AS decoded_label, (row_number() OVER (ORDER BY label) - 1)::INT AS class_index
        FROM (SELECT DISTINCT label FROM {TRAIN_FLOWS})
    )
    SELECT flow_id, label, class_index, decoded_label FROM {HOLDOUT_FLOWS} LEFT JOIN classes ON label = decoded_label
"""

CLASSIFIER_FEATURE_MATRIX = f"""
    SELECT dataset, flow_id, label, {_IMPUTED_FEATURES} AS features,
           coalesce(hour_of_day, (SELECT median(hour_of_day) FROM {TRAIN_FLOWS}))::DOUBLE AS hour_of_day,
           {_INDICATORS} AS indicators
    FROM (SELECT *, {_FEATURE_VALUES} AS raw, {_SCALES}, {_CATEGORY_LEVELS} FROM {TRAIN_AND_TEST_FLOWS})
"""

# Uploads lack the bulk measures and two other features, so default them to 0.
_MISSING_FEATURE_DEFAULTS = ", ".join(
    f"0 AS {name}"
    for name in FEATURES
    if "bulk" in name or name in ("cwe_flag_count", "min_seg_size_forward")
)

ALIGN_UPLOAD_FEATURES = f"""
    WITH uploads AS (SELECT *, {_MISSING_FEATURE_DEFAULTS}, NULL::VARCHAR AS port_group FROM upload_flows)
    SELECT flow_id, {_IMPUTED_FEATURES} AS features, coalesce(hour(flow_timestamp), 0)::DOUBLE AS hour_of_day,
           {_INDICATORS} AS indicators
    FROM (SELECT *, {_FEATURE_VALUES} AS raw, {_SCALES}, {_CATEGORY_LEVELS} FROM uploads)
"""
