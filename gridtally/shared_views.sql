-- Views that the statements of all queries may use.
WITH
standard AS (
    SELECT 'Datetime (UTC),Country,Zone name,Zone id,Carbon intensity gCO₂eq/kWh (direct),'
        || 'Carbon intensity gCO₂eq/kWh (Life cycle),Carbon-free energy percentage (CFE%),'
        || 'Renewable energy percentage (RE%),Data source,Data estimated,Data estimation method'
        AS header
),

-- Landed rows with their country and calendar labels.
landed AS (
    SELECT *,
        coalesce(nullif(regexp_extract(file_path, '^.*/([A-Z]{2})_.*\.(?:csv|parquet)$', 1), ''),
            'unknown') AS country_code,
        year(ts)::INT AS year,
        strftime(ts, '%Y_%m') AS month
    FROM hourly_readings
),
usable AS (
    SELECT * FROM landed WHERE ts IS NOT NULL AND isfinite(ci_direct) AND isfinite(cfe_pct)
),
zone_rows AS (SELECT * FROM usable WHERE zone_id <> ''),
zone_months AS (
    SELECT zone_id, year, month, date_trunc('month', min(ts))::DATE AS month_start,
        count(*) AS n_rows, avg(ci_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean
    FROM zone_rows
    GROUP BY zone_id, year, month
),

-- The delivery that stands for each zone and time.
readings AS (
    SELECT * FROM zone_rows
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, ts ORDER BY landed_at DESC, ci_direct DESC, cfe_pct DESC) = 1
),
country_readings AS (
    SELECT * FROM zone_rows WHERE country <> ''
    QUALIFY row_number() OVER (
        PARTITION BY country, zone_id, ts ORDER BY landed_at DESC, ci_direct DESC, cfe_pct DESC) = 1
),

-- Usable feed messages, each once.
messages AS (
    SELECT DISTINCT *,
        CASE lower(trim(data_estimated, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
            AS is_estimated
    FROM hourly_feed
    WHERE ts IS NOT NULL AND isfinite(ci_direct) AND isfinite(cfe_pct)
),
zone_messages AS (SELECT * FROM messages WHERE zone_id <> ''),
standing_messages AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, ts) AS n_messages FROM zone_messages
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, ts ORDER BY received_at DESC, message_id DESC) = 1
),

-- CSV lines, with what is known about their files.
file_lines AS (
    SELECT *,
        coalesce(nullif(regexp_extract(file_path, '^.*/([A-Z]{2})_.*\.(?:csv|parquet)$', 1), ''),
            'unknown') AS country_code,
        line_no = min(line_no) OVER (PARTITION BY file_path) AS is_first,
        arg_min(line_text, line_no) OVER (PARTITION BY file_path) AS first_line
    FROM hourly_csv_lines
),
checked_lines AS (
    SELECT *,
        regexp_replace(first_line, '^\x{FEFF}', '') <> (SELECT header FROM standard) AS is_refused
    FROM file_lines
),

-- Every text record as a list of fields: cut at commas, read as CSV, or from a converted file.
text_records AS (
    SELECT 'split' AS kind, file_path, country_code, line_no, line_text,
        string_split(line_text, ',') AS fields
    FROM file_lines WHERE line_text <> first_line
    UNION ALL
    SELECT 'csv', file_path, country_code, line_no, line_text,
        list_transform(
            regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda piece: CASE WHEN starts_with(piece, '"')
                THEN replace(regexp_extract(piece, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE piece END)
    FROM checked_lines WHERE NOT is_refused AND NOT is_first
    UNION ALL
    SELECT 'converted', file_path,
        coalesce(nullif(regexp_extract(file_path, '^.*/([A-Z]{2})_.*\.(?:csv|parquet)$', 1), ''),
            'unknown'),
        NULL, NULL,
        [datetime__utc_, country, zone_name, zone_id, carbon_intensity_gco_eq_kwh__direct_,
            carbon_intensity_gco_eq_kwh__life_cycle_, carbon_free_energy_percentage__cfe__,
            renewable_energy_percentage__re__, data_source, data_estimated, data_estimation_method]
    FROM hourly_converted
),
numbered_records AS (
    SELECT *,
        list_transform(fields, lambda piece: CASE
            WHEN regexp_full_match(piece, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(piece AS DOUBLE))
            THEN try_cast(piece AS DOUBLE) END) AS numbers
    FROM text_records
),
typed_records AS (
    SELECT kind, file_path, country_code, line_no, line_text, fields,
        CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND NOT starts_with(fields[1], '0000')
            THEN try_cast(fields[1] AS TIMESTAMP) END AS ts,
        nullif(fields[2], '') AS country,
        nullif(fields[3], '') AS zone_name,
        nullif(fields[4], '') AS zone_id,
        numbers[5] AS ci_direct,
        numbers[6] AS ci_lifecycle,
        numbers[7] AS cfe_pct,
        numbers[8] AS re_pct,
        nullif(fields[9], '') AS data_source,
        nullif(fields[10], '') AS data_estimated,
        nullif(fields[11], '') AS estimation_method
    FROM numbered_records
),
measured_records AS (
    SELECT * FROM typed_records WHERE ci_direct IS NOT NULL AND cfe_pct IS NOT NULL
),
validated_lines AS (
    SELECT *,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = (SELECT header FROM standard) THEN 'repeated_header'
            WHEN len(fields) <> 11 THEN 'field_count'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN zone_id IS NULL THEN 'no_zone'
            WHEN ci_direct IS NULL OR cfe_pct IS NULL THEN 'bad_number'
        END AS reason
    FROM typed_records WHERE kind = 'csv'
    UNION ALL BY NAME
    SELECT file_path, line_no, line_text, 'bad_header' AS reason FROM checked_lines WHERE is_refused
),

-- The monthly report of country IT from each kind of input.
report_months AS (
    SELECT kind, date, avg(ci_direct) AS carbon_intensity, avg(cfe_pct) AS cfe
    FROM (
        SELECT 'parquet' AS kind, country_code, month AS date, ci_direct, cfe_pct FROM usable
        UNION ALL
        SELECT kind, country_code, coalesce(strftime(ts, '%Y_%m'), fields[1]), ci_direct, cfe_pct
        FROM measured_records
        WHERE (kind IN ('csv', 'converted') AND ts IS NOT NULL)
            OR (kind = 'split' AND fields[1] <> '' AND fields[6] <> '' AND fields[8] <> '')
    )
    WHERE country_code = 'IT'
    GROUP BY kind, date
),
rankings(ranking, carbon_weight, cfe_weight) AS (
    VALUES ('carbon_desc', -1, 0), ('carbon_asc', 1, 0), ('cfe_desc', 0, -1), ('cfe_asc', 0, 1)
),
report_sections AS (
    SELECT kind, ranking AS section,
        row_number() OVER (
            PARTITION BY kind, ranking
            ORDER BY round(carbon_weight * carbon_intensity + cfe_weight * cfe, 6), date
        )::INT AS position,
        date, carbon_intensity, cfe
    FROM report_months, (SELECT * FROM rankings UNION ALL SELECT 'full', 0, 0)
    QUALIFY section = 'full' OR position <= 5
)
