"""Batch jobs. Each applies operators to warehouse datasets and is safe to rerun."""
