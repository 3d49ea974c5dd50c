"""End-to-end jobs.  Each takes a SparkSession and the folder holding the
source tables and returns a DataFrame; jobs that publish tables, datasets or
models do so before returning."""
