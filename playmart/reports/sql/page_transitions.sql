WITH steps AS (
    SELECT page AS from_page,
        lead(page) OVER (PARTITION BY user_id, session_id ORDER BY ts, item_in_session NULLS FIRST, page) AS to_page
    FROM (SELECT DISTINCT user_id, session_id, ts, item_in_session, page FROM staging_events)
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps GROUP BY from_page, to_page
