"""Lightweight models trained on stored replies and traces."""
