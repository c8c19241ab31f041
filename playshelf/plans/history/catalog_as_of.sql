-- uses: daily_states
SELECT * EXCLUDE (day) FROM daily_states WHERE day = DATE '2025-08-31'
