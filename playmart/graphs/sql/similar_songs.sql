WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, song_id FROM dw_songplays WHERE song_id IS NOT NULL)
), pairs AS (
    SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_sessions,
        count(*) / (min(a.sessions + b.sessions) - count(*)) AS similarity
    FROM members a JOIN members b USING (user_id, session_id)
    WHERE a.song_id <> b.song_id GROUP BY ALL HAVING shared_sessions >= 2
)
SELECT song_id, (row_number() OVER w)::INT AS rank, other_song_id, shared_sessions, similarity
FROM pairs
WINDOW w AS (PARTITION BY song_id ORDER BY similarity DESC, shared_sessions DESC, other_song_id)
QUALIFY rank <= 10
