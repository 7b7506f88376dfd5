"""Batch jobs: each takes its inputs as DataFrames and publishes tables in a warehouse."""
