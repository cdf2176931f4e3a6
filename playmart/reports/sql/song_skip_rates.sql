WITH plays AS (
    FROM (SELECT DISTINCT user_id, session_id, ts, artist, song, length FROM staging_events WHERE page = 'NextSong')
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT p.artist, p.song, count(*) AS judged, count(*) FILTER (n.ts - p.ts < 500 * p.length) AS skipped,
    skipped / judged AS skip_rate
FROM plays p ASOF JOIN plays n ON (p.user_id = n.user_id AND p.session_id = n.session_id AND p.ts < n.ts)
GROUP BY p.artist, p.song
