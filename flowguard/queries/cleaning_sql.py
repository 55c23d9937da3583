"""DuckDB SQL equivalents of the queries in :mod:`flowguard.queries.cleaning`."""

from flowguard.functions.flows import MISTAGGED_FILE
from flowguard.queries.common_sql import (
    DECIMAL,
    FLAT_FLOW_COLUMNS,
    FLOW_COLUMNS,
    FLOW_KEY,
    NON_EMPTY_LINES,
)
from flowguard.schema import CAPTURE_FIELDS, COLUMN_TYPES, MEASURES, PORTS

CAPTURES = f"""(
    SELECT *,
           [trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_') FOR name IN string_split(lines[1], ',')]
               = {list(CAPTURE_FIELDS)} AS header_fits
    FROM (SELECT DISTINCT source_file, source_day, {NON_EMPTY_LINES} AS lines FROM capture_files)
)"""

LOAD_CAPTURE_FILES = f"""
    WITH lines AS (SELECT source_day, source_file, unnest(lines[2:]) AS line FROM {CAPTURES} WHERE header_fits),
         split AS (SELECT *, [nullif(text, '') FOR text IN string_split(line, ',')] AS f FROM lines)
    SELECT f[1] AS source_port, f[2] AS destination_port, f[3] AS protocol, f[4] AS flow_timestamp,
           f[5:80] AS measures, f[81] AS label, source_day, source_file
    FROM split WHERE len(f) = 81
"""

QUARANTINED_CAPTURE_LINES = rf"""
    WITH files AS (SELECT DISTINCT source_file, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM capture_files),
         numbered AS (SELECT source_file, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line FROM files),
         body AS (FROM numbered WHERE line <> '' QUALIFY line_no > min(line_no) OVER (PARTITION BY source_file))
    SELECT source_file, line_no, line, if(header_fits, 'wrong_field_count', 'bad_header') AS reason
    FROM body JOIN {CAPTURES} USING (source_file) WHERE NOT header_fits OR len(string_split(line, ',')) <> 81
    UNION ALL
    SELECT source_file, NULL, NULL, if(len(lines) = 0, 'empty', 'bad_header')
    FROM {CAPTURES} WHERE header_fits IS NOT true
"""

_PORT_CAST = "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN try_cast({0} AS INT) END AS {0}"
_MEASURE_CAST = (
    f"CASE WHEN regexp_full_match({{0}}, ' *{DECIMAL} *') AND isfinite(try_cast({{0}} AS DOUBLE))"
    " THEN try_cast({0} AS DOUBLE) END AS {0}"
)
_TIMESTAMP_PATTERN = r" *\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)? *"

TYPED_FLOWS = f"""(
    SELECT record_id, source_file,
           {", ".join(map(_PORT_CAST.format, PORTS))},
           {", ".join(map(_MEASURE_CAST.format, MEASURES))},
           CASE WHEN regexp_full_match(flow_timestamp, '{_TIMESTAMP_PATTERN}')
                THEN try_strptime(trim(flow_timestamp), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']) END AS flow_timestamp,
           nullif(trim(protocol, ' '), '') AS protocol,
           nullif(trim(label, ' '), '') AS label,
           if(source_file = '{MISTAGGED_FILE}', 'Thursday-Afternoon', source_day) AS source_day
    FROM raw_flows
)"""

REPAIRED_FLOWS = f"""(
    SELECT * REPLACE (if(shifted, flow_timestamp + INTERVAL 12 HOUR, flow_timestamp) AS flow_timestamp)
    FROM (
        SELECT *, flow_timestamp AS recorded_at,
               coalesce(source_day ILIKE '%afternoon%' AND hour(flow_timestamp) <> 12, false) AS shifted
        FROM {TYPED_FLOWS}
    )
)"""

_DEDUPLICATED = f"""(
    SELECT *, count(*) OVER flow AS copies FROM {REPAIRED_FLOWS}
    WINDOW flow AS (PARTITION BY {FLOW_KEY}, label)
    QUALIFY row_number() OVER (flow ORDER BY record_id) = 1
)"""

_FIRST_NULL = """
    CASE WHEN flow_duration IS NULL THEN 'flow_duration' WHEN destination_port IS NULL THEN 'destination_port'
         WHEN label IS NULL THEN 'label' END"""
_FIRST_NEGATIVE = """
    CASE WHEN flow_duration < 0 THEN 'flow_duration' WHEN flow_iat_mean < 0 THEN 'flow_iat_mean'
         WHEN flow_iat_max < 0 THEN 'flow_iat_max' WHEN flow_iat_min < 0 THEN 'flow_iat_min'
         WHEN fwd_header_length < 0 THEN 'fwd_header_length' WHEN bwd_header_length < 0 THEN 'bwd_header_length'
         WHEN min_seg_size_forward < 0 THEN 'min_seg_size_forward' END"""
_STANDARD_LABEL = """
    CASE WHEN label ILIKE 'web attack%brute force%' THEN 'Web Attack - Brute Force'
         WHEN label ILIKE 'web attack%xss%' THEN 'Web Attack - XSS'
         WHEN label ILIKE 'web attack%sql injection%' THEN 'Web Attack - SQL Injection' ELSE label END"""
_DERIVED_COLUMNS = """
    if(label = 'BENIGN', 'BENIGN', 'ATTACK') AS binary_label,
    coalesce(MAP {80: 'Web', 443: 'Web', 8080: 'Web', 21: 'FTP', 22: 'SSH'}[destination_port], 'Other') AS port_group"""

CLEAN_FLOWS = f"""(
    SELECT * REPLACE ({_STANDARD_LABEL} AS label), {_DERIVED_COLUMNS} FROM {_DEDUPLICATED}
    WHERE {_FIRST_NULL} IS NULL AND protocol IS NOT NULL AND {_FIRST_NEGATIVE} IS NULL
)"""

TYPE_RAW_FLOWS = (
    f"SELECT record_id, {FLOW_COLUMNS}, label, source_day FROM {TYPED_FLOWS}"
)

CAST_FAILURE_PROFILE = f"""
    WITH cells AS (
        SELECT unnest({list(COLUMN_TYPES)}) AS column_name, trim(unnest([{", ".join(COLUMN_TYPES)}]), ' ') AS text
        FROM raw_flows
    ), texts AS (
        SELECT column_name, count(*) AS total, count(*) FILTER (coalesce(text, '') = '') AS missing,
               count(*) FILTER (regexp_full_match(text, '(?i)[+-]?(nan|infinity)')) AS non_finite
        FROM cells GROUP BY ALL
    ), typed AS (
        SELECT unnest({list(COLUMN_TYPES)}) AS column_name,
               unnest([{", ".join(f"count({name})" for name in COLUMN_TYPES)}]) AS converted
        FROM {TYPED_FLOWS}
    )
    SELECT column_name, missing, converted, non_finite, total - missing - converted - non_finite AS malformed
    FROM texts JOIN typed USING (column_name)
"""

REPAIR_AFTERNOON_CLOCK = f"""
    SELECT record_id, source_day, recorded_at, flow_timestamp AS repaired_at, shifted FROM {REPAIRED_FLOWS}
"""

CLOCK_REPAIR_REPORT = f"""
    SELECT source_day, count(*) AS total_flows, count(*) FILTER (shifted) AS rows_to_shift,
           min(hour(recorded_at))::INT AS min_hour_before, max(hour(recorded_at))::INT AS max_hour_before,
           min(hour(flow_timestamp))::INT AS min_hour, max(hour(flow_timestamp))::INT AS max_hour
    FROM {REPAIRED_FLOWS} WHERE recorded_at IS NOT NULL GROUP BY ALL
"""

DEDUPLICATE_FLOWS = (
    f"SELECT record_id, {FLOW_COLUMNS}, label, source_day, copies FROM {_DEDUPLICATED}"
)

DEDUP_PROTOCOL_COLLISIONS = f"""
    SELECT min(record_id) AS kept_record_id, first(protocol ORDER BY record_id) AS kept_protocol,
           list_sort(list_distinct(list(protocol))) AS protocols, count(DISTINCT record_id) AS records
    FROM {REPAIRED_FLOWS} GROUP BY {FLOW_KEY}, label HAVING count(DISTINCT protocol) > 1
"""

REJECT_INVALID_FLOWS = f"""
    SELECT record_id, source_file,
           CASE WHEN {_FIRST_NULL} IS NOT NULL THEN 'failed_conversion'
                WHEN protocol IS NULL THEN 'blank_protocol' ELSE 'negative_value' END AS reason,
           coalesce({_FIRST_NULL}, if(protocol IS NULL, 'protocol', NULL), {_FIRST_NEGATIVE}) AS column_name
    FROM {TYPED_FLOWS} WHERE column_name IS NOT NULL
"""

STANDARDIZE_LABELS = f"""
    SELECT label AS raw_label, {_STANDARD_LABEL} AS label, flows
    FROM (SELECT label, count(*) AS flows FROM {TYPED_FLOWS} WHERE label IS NOT NULL GROUP BY ALL)
"""

DERIVE_FLOW_COLUMNS = (
    f"SELECT record_id, label, destination_port, {_DERIVED_COLUMNS} FROM {TYPED_FLOWS}"
)

CLEANING_STAGE_COUNTS = f"""
    WITH flows AS {_DEDUPLICATED},
         complete AS (FROM flows WHERE {_FIRST_NULL} IS NULL),
         with_protocol AS (FROM complete WHERE protocol IS NOT NULL),
         clean AS (FROM with_protocol WHERE {_FIRST_NEGATIVE} IS NULL),
         stages (stage_no, stage, rows_left) AS (
             SELECT 1, 'staged', count(*) FROM raw_flows
             UNION ALL SELECT 2, 'deduplicated', count(*) FROM flows
             UNION ALL SELECT 3, 'nulls_removed', count(*) FROM complete
             UNION ALL SELECT 4, 'blanks_removed', count(*) FROM with_protocol
             UNION ALL SELECT 5, 'negatives_removed', count(*) FROM clean
             UNION ALL SELECT 6, 'facts', count(source_day) FROM clean
         )
    SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed FROM stages
"""

REBUILD_CLEAN_FLOWS = f"SELECT record_id, {FLAT_FLOW_COLUMNS} FROM {CLEAN_FLOWS}"
