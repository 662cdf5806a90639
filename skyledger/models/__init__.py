"""Models trained on the observations, and their evaluation metrics."""
