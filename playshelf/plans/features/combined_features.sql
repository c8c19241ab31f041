-- uses: current_games
SELECT
    appid,
    regexp_replace(
        lower(concat(array_to_string(genre, ' '), ' ', array_to_string(tags, ' '))),
        '[^\pL\pN_\pZ\x09-\x0d\x1c-\x1f\x85]', '', 'g'
    ) AS combined_features
FROM current_games
