"""Jobs and reports. Each takes a SparkSession and a directory of HR tables, and returns a DataFrame.

Jobs with an ``output_dir`` argument also publish tables there, defaulting to a new directory under
``spark.checkpoint.dir``. Jobs with an ``as_of`` argument use it as the current date.
"""
