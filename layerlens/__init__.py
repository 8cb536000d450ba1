"""layerlens: a layered Parquet lake and analytics jobs for labelled chest X-ray collections.

Every job is a Spark DataFrame plan: layers are built with projections and filters,
statistics with aggregations, samples with hash ranks, and models with distributed
passes over the data. See the README for the list of jobs.
"""

__version__ = "0.1.0"
