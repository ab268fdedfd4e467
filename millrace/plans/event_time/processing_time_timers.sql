SELECT word, arrived_at + INTERVAL 60 SECOND AS due_at, count(*) AS n_tokens,
       epoch_us(due_at) <= (SELECT max(epoch_us(arrived_at)) FROM left_words) AS fired
FROM tokens
WHERE side = 'left'
GROUP BY word, arrived_at
