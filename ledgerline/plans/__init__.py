"""The named jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per extract.  The
DataFrame-level logic lives in functions that take DataFrames, so the same job
can run over tables obtained any other way.
"""
