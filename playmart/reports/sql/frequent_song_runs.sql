WITH plays AS (
    SELECT user_id, session_id, start_time, min(song_id) AS song_id
    FROM dw_songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT user_id, session_id, song_id AS song_1, lead(song_id) OVER w AS song_2, lead(song_id, 2) OVER w AS song_3
    FROM plays WINDOW w AS (PARTITION BY user_id, session_id ORDER BY start_time)
)
SELECT song_1, song_2, song_3, count(DISTINCT user_id) AS listeners,
    count(DISTINCT (user_id, session_id)) AS sessions, count(*) AS occurrences
FROM runs WHERE song_1 <> song_2 AND song_2 <> song_3 AND song_1 <> song_3
GROUP BY ALL HAVING listeners >= 2
