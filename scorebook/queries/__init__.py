"""Query entry points: one function per result, each taking a Spark session and the input table directory.

A query that wraps a job runs the whole job, including checks and writes, in a temporary
workspace. To persist the output, run the job directly from ``scorebook.plans`` or the command line.
"""
