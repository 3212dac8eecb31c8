"""End-to-end jobs.  Each job is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds one Parquet table per input name.  Jobs that quarantine bad input or
write results do so below the shared checkpoint folder unless a path is given.
"""
