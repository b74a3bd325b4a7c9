"""Business jobs: pure functions from raw or derived DataFrames to result DataFrames."""
