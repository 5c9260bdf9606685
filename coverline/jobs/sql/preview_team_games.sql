-- uses: ordered_games
SELECT sport, (row_number() OVER (PARTITION BY sport ORDER BY place))::INT AS row_no,
    * EXCLUDE (sport, place, first_key, second_key, third_key)
FROM ordered_games
QUALIFY row_no <= 5
