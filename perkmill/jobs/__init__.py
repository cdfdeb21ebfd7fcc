"""Batch jobs that execute plans and write the results. They can be restarted after a failure."""
