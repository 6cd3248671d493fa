WITH months AS (
    SELECT country, month, year * 12 + month(ts) AS number, avg(ci_direct) AS carbon_mean
    FROM usable WHERE country <> '' GROUP BY ALL
),
trends AS (
    SELECT centre.*,
        CASE WHEN count(*) = 13
            THEN sum(near.carbon_mean * if(abs(near.number - centre.number) = 6, 0.5, 1)) / 12
        END AS trend
    FROM months centre
    JOIN months near ON near.country = centre.country AND abs(near.number - centre.number) <= 6
    GROUP BY ALL
)
SELECT country, month, carbon_mean, trend,
    avg(carbon_mean - trend) OVER (PARTITION BY country, number % 12) AS seasonal,
    carbon_mean - seasonal AS adjusted
FROM trends
