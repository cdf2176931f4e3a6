SELECT song_id, staged_rows,
    song_id NOT IN (SELECT song_id FROM dw_songs) AS not_in_songs,
    song_id NOT IN (SELECT song_id FROM dw_songplays) AS not_in_plays
FROM (SELECT song_id, count(*) AS staged_rows FROM staging_songs GROUP BY ALL)
