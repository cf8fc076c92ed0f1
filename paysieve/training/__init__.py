"""Data preparation, training, evaluation and persistence for fraud models."""
