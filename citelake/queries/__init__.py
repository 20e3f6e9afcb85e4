"""Built-in queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

A query that runs a full job uses a scratch lake in the shared checkpoint directory and reads its result back
from the job's outputs. To persist the outputs, call the job in `plans` or `streaming` with your own lake.
Where a query has a SQL equivalent, it is stored in `sql/` under the query's name.
"""
