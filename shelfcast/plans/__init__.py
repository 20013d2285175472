"""Named jobs over the raw retail tables.

Each job takes a SparkSession and the folder holding the raw tables (``<name>.parquet``), and returns a DataFrame.
Jobs whose output is a deliverable table also write it (under the session's shared folder unless an output folder
is given) and return the written table, so downstream use starts from storage rather than recomputing the lineage.
"""
