"""Skew-resistant building blocks that produce exact results."""
