SELECT row_number() OVER (ORDER BY name NULLS LAST) AS pos, name FROM game_versions
