WITH files AS (
    SELECT file_path, regexp_replace(first_line, '^\x{FEFF}', '') AS own_header,
        starts_with(first_line, chr(65279)) AS has_bom, count(*) AS n_lines,
        count(*) FILTER (NOT is_first AND line_text = regexp_replace(first_line, '^\x{FEFF}', ''))
            AS n_repeated
    FROM file_lines
    GROUP BY file_path, first_line
),
counted AS (
    SELECT *,
        (11 - len(list_intersect(string_split(header, ','), string_split(own_header, ','))))::INT
            AS n_missing
    FROM files, standard
)
SELECT file_path,
    CASE WHEN own_header = header THEN 'standard' WHEN n_missing = 0 THEN 'rearranged'
        WHEN n_missing = 11 THEN 'absent' ELSE 'incomplete' END AS status,
    has_bom, n_missing, n_lines, n_repeated
FROM counted
