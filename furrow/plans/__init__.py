"""Batch jobs for the study.

Each job takes a SparkSession and the source table directory and returns its result. Jobs that save
tables also take an ``output_dir``; without one, the tables last only as long as the Spark
application. Each job has an equivalent ``<job>.sql`` query alongside it, which the tests use as a
reference implementation.
"""
