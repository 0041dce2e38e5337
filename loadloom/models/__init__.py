"""Load forecasters and demand-level classifiers."""
