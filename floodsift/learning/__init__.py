"""Classifier training, selection, persistence and inference."""
