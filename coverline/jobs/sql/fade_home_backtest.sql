-- uses: matchup_features
WITH game_days AS (
    SELECT sport, event_start::DATE AS game_day, count(*) AS bets,
        count(*) FILTER (opponent_win_ats = 1) AS wins,
        count(*) FILTER (opponent_spread = team_margin) AS pushes,
        sum(opponent_win_ats * opponent_spread_price) + pushes - bets AS gain
    FROM matchup_features
    WHERE team_win_ats_window_7 < opponent_team_win_ats_window_7
        AND opponent_win_ats IS NOT NULL AND opponent_spread_price > 1
    GROUP BY sport, game_day
)
SELECT * EXCLUDE (gain, balance), round(gain, 6) AS profit, round(balance, 6) AS running_profit,
    round(greatest(max(balance) OVER (PARTITION BY sport ORDER BY game_day), 0) - balance, 6)
        AS drawdown
FROM (SELECT *, sum(gain) OVER (PARTITION BY sport ORDER BY game_day) AS balance FROM game_days)
