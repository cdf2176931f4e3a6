SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id), count(*) AS copies FROM dw_songplays GROUP BY ALL
