"""Training, scoring, persistence and inspection of response models."""
