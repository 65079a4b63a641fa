"""Built-in jobs. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

A job that writes tables, models or streaming checkpoints also takes an ``output`` directory. Pass the same one
again to resume or overwrite an earlier run; the default is a new directory under ``spark.checkpoint.dir``.
"""
