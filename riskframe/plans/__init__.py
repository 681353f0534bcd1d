"""End-to-end jobs over the survey and cohort tables.

Each job is a function of (spark, folder) returning a DataFrame, where the
folder holds one `<table>.parquet` per table.
"""
