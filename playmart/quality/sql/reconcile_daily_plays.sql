WITH plays AS (
    SELECT epoch_ms(ts)::DATE AS play_date,
        (SELECT count(*) FROM staging_songs WHERE title = song AND artist_name = artist AND duration = length) AS songs,
        EXISTS (
            FROM dw_songplays p WHERE p.start_time = e.ts AND p.user_id = e.user_id AND p.session_id = e.session_id
        ) AS known
    FROM staging_events e WHERE page = 'NextSong'
)
SELECT play_date, count(*) AS staged, count(*) FILTER (songs = 0) AS unmatched,
    count(*) FILTER (songs > 0 AND known) AS stored, count(*) FILTER (songs > 0 AND NOT known) AS pending,
    sum(if(known, 0, songs))::BIGINT AS pending_rows
FROM plays GROUP BY ALL
