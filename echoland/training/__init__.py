"""Model fitting, experiments and the tracked training job for the land-cover classifier."""
