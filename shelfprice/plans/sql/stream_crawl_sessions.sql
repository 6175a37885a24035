WITH gaps AS (
    SELECT
        lower(regexp_extract(url, '://([^/?#]*)', 1)) AS site, fetched_at, failed,
        epoch_us(fetched_at)
            - lag(epoch_us(fetched_at)) OVER (PARTITION BY site ORDER BY fetched_at) AS gap
    FROM fetch_attempts
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap >= 1800000000) OVER (PARTITION BY site ORDER BY fetched_at) AS visit
    FROM gaps
)
SELECT
    site, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS captures,
    count(*) FILTER (failed) AS failures, count(*) FILTER (gap < 2000000) AS short_pauses
FROM numbered
GROUP BY site, visit
