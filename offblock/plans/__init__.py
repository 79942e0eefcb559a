"""Jobs and reports that connect operators to input tables and output directories.

Functions that take ``(spark, data_dir)`` process the full tables in a data directory and
return a DataFrame. Any output they persist is written to ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
