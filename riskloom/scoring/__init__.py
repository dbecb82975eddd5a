"""Per-source scorers, the model store, and the ensemble that blends their scores."""
