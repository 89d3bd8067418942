-- The field-goal rate of each era, in time order.
-- uses: era_bias_summary
SELECT era, fg_pct FROM era_bias_summary ORDER BY era
