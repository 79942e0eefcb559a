"""Structured Streaming jobs that incrementally update the output tables.

Data can arrive months late, so these jobs use no watermarks and never drop late rows.
Low-cardinality aggregates (airport days, model weeks) are kept in Spark's state store. Where
the key count grows with the data (route days, weather hours, messages), the output table is
the only state, and each micro-batch reads only the partitions it affects.

Each ``start_*`` function takes streaming DataFrames and returns the running query. Each
``stream_*`` function takes ``(spark, data_dir)``, processes all available input and returns
the stored result. Calling it again with the same ``output_dir`` resumes from the checkpoint.
"""
