"""DataFrame operators: profile, clean, sample, prepare features, train, evaluate.

Stateless operators are `DataFrame -> DataFrame` functions that chain with
`DataFrame.transform`; anything that learns from data is a `pyspark.ml`
estimator.
"""

from riskframe.operators import clean, features, metrics, models, profile, sampling

__all__ = ["clean", "features", "metrics", "models", "profile", "sampling"]
