"""Sequential game analysis: reconstructed scores, corrected stat attribution, possessions, lineups and game flow."""
