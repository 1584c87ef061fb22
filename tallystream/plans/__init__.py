"""Batch jobs, each a function of a Spark session and the folder of input tables."""
