SELECT word, count(*) FILTER (side = 'left') AS left_count,
       count(*) FILTER (side = 'right') AS right_count
FROM tokens
GROUP BY word
