"""Query plans: one function per job, taking (spark, base_path) and returning a DataFrame.

`base_path` is the folder holding the input tables as `<name>.parquet`.
"""
