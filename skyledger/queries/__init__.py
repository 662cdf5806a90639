"""Built-in queries over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries never modify the data folder. Those that run a write job send its output to a new directory under
``spark.checkpoint.dir`` and return the written data. Call the job directly to choose the output location.
"""
