"""Reading inputs and writing results: datasets, NDJSON, committed tables and scratch space."""
