"""Readers that parse raw feeds into typed DataFrames."""
