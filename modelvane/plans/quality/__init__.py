"""Model quality: classification metrics, score quality, slice analysis and late-arriving labels."""
