"""DataFrame -> DataFrame building blocks.  None of them collects data."""
