"""Models fitted to the touch log: regression, clustering, survival analysis and response curves."""
