SELECT *, 'cache' AS served_from FROM game_versions
