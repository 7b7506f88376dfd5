"""Individual pipeline steps, each run in isolation on full datasets to demonstrate its behavior."""
