"""Probability of default modeling: features, training, evaluation and challenger models."""
