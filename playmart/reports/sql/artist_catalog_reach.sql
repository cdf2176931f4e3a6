SELECT artist_id, count(*) AS songs, count(*) FILTER (n IS NULL) AS unplayed_songs,
    coalesce(sum(n), 0)::BIGINT AS plays, max(n) / sum(n) AS top_song_share
FROM (SELECT DISTINCT artist_id, song_id FROM dw_songs WHERE artist_id IS NOT NULL)
LEFT JOIN (SELECT song_id, count(*) AS n FROM dw_songplays GROUP BY ALL) USING (song_id)
GROUP BY ALL
