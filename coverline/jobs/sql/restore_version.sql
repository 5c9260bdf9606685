-- uses: team_games
FROM team_games
