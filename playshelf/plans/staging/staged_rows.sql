-- Staging without redelivered copies.
SELECT DISTINCT * FROM staged_games
