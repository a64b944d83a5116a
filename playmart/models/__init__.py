"""Models trained on listening history, each with an evaluation metric for held-out data."""
