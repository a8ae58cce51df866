"""Batch reports on logs, events and orders. Each takes DataFrames and returns one DataFrame."""
