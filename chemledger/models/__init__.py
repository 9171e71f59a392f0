"""Models trained on completed calculations."""
