"""Player analyses of the corrected plays: box scores, careers, form and comparisons across eras."""
