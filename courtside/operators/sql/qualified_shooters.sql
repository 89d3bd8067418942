-- The ranked players with at least 50 field-goal attempts.
-- uses: clutch_player_rankings
SELECT * FROM clutch_player_rankings WHERE clutch_fg_attempts >= 50
