"""Pure DataFrame jobs of the store, grouped by domain.

Each function takes the DataFrames it needs and returns a DataFrame (or a
``Result`` for writes), so the same code runs in batch jobs, in tests on
hand-built rows and inside streaming micro-batches.
"""
