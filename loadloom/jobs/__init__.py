"""Batch jobs that read persisted stage outputs and write tables, reports and models."""
