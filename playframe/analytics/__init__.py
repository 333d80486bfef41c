"""Reports on plays, teams, players and lineups."""
