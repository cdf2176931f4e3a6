WITH RECURSIVE plays AS (
    SELECT user_id, session_id, start_time, min(song_id) AS song_id
    FROM dw_songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
), links AS (
    SELECT DISTINCT song_id AS src, lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time) AS dst
    FROM plays
), reached (song_id, hops) USING KEY (song_id) AS (
    (SELECT song_id, 0 FROM plays GROUP BY song_id ORDER BY count(*) DESC, song_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN links ON src = song_id
    WHERE dst NOT IN (SELECT song_id FROM recurring.reached)
)
SELECT song_id, hops FROM (SELECT DISTINCT song_id FROM plays) LEFT JOIN reached USING (song_id)
