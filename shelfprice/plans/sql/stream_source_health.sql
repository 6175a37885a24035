WITH numbered AS (
    SELECT
        *,
        row_number() OVER timeline AS attempt_no,
        count(*) FILTER (NOT failed) OVER timeline AS successes
    FROM fetch_attempts
    WINDOW timeline AS (PARTITION BY url ORDER BY fetched_at, capture_id)
), streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY url, successes) AS streak FROM numbered
)
SELECT
    url, count(*) AS captures, count(*) FILTER (failed) AS failures,
    arg_max(streak, attempt_no) AS current_streak, max(streak) AS longest_streak,
    arg_max(captured_on, attempt_no) FILTER (NOT failed) AS last_ok_day
FROM streaks
GROUP BY url
