"""riskframe: binary-classification jobs on health tables, built on Spark SQL and MLlib.

Packages:
    sources    declared schemas, readers and writers
    functions  column expressions (number reading, hash splits, missing tests)
    operators  profiling, cleaning, sampling, features, models and metrics
    plans      end-to-end jobs over the survey and cohort tables
    streaming  continuous intake of survey deliveries
"""

__version__ = "0.1.0"
