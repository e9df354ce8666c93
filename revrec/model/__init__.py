"""The two-tower neural matrix-factorisation model: weights, scoring and training."""
