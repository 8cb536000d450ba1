"""DataFrame → DataFrame operators of the lake, the analysis and the training jobs."""
