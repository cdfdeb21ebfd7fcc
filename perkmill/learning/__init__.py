"""Text classifiers that are trained, saved and applied with Spark."""
