"""Evaluation metrics and error analysis for prediction tables."""
