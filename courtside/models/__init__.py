"""Rating, estimation and prediction models fitted to the corrected play-by-play data."""
