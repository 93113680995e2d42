"""Entry points: one function per job, each taking ``(spark, folder)`` where
``folder`` holds the input tables (``<name>.parquet``), and returning the
job's result as a DataFrame. Jobs that write (staged files, lookups, the
warehouse) do so under the shared folder named by ``spark.checkpoint.dir``.
"""
