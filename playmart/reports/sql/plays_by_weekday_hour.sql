SELECT weekday, hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM dw_songplays LEFT JOIN (SELECT DISTINCT * FROM dw_time) USING (start_time)
GROUP BY ALL
