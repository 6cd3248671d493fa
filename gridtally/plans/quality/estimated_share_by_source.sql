WITH listed AS (
    SELECT year, lower(trim(data_estimated, ' ')) AS flag, estimation_method,
        list_distinct([trim(piece, ' ') FOR piece IN string_split(data_source, ';')
            IF trim(piece, ' ') <> '']) AS bodies
    FROM landed WHERE ts IS NOT NULL
),
credited AS (SELECT *, unnest(if(len(bodies) > 0, bodies, ['(none)'])) AS source FROM listed),
top_methods AS (
    SELECT source, year, estimation_method AS top_method FROM credited
    WHERE flag = 'true' AND estimation_method <> ''
    GROUP BY source, year, estimation_method
    QUALIFY row_number() OVER (
        PARTITION BY source, year ORDER BY count(*) DESC, estimation_method) = 1
)
SELECT source, year, count(*) FILTER (flag = 'true') AS n_estimated,
    count(*) FILTER (flag = 'false') AS n_measured,
    count(*) - n_estimated - n_measured AS n_unknown,
    n_estimated::DOUBLE / nullif(n_estimated + n_measured, 0) AS estimated_share, top_method
FROM credited LEFT JOIN top_methods USING (source, year)
GROUP BY source, year, top_method
