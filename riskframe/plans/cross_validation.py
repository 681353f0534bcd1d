"""Compare classifiers by cross-validation, so that the choice does not hang on one split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.split import hash_bucket
from riskframe.operators import features, metrics, models, sampling
from riskframe.operators.training import repeatable_layout
from riskframe.sources import COHORT_FEATURES, COHORT_KEY, COHORT_LABEL, read_cohort_exams, run_folder, write_and_read

#: Models that are fitted at the same time; each is a chain of short Spark jobs.
FITS_AT_ONCE = 6


def other_folds_range(folds: list, fold: int, name: str) -> tuple[float, float]:
    """Smallest and largest value of a column outside one fold."""
    others = [row[name] for row in folds if row["fold"] != fold]
    return min(low for low, _ in others), max(high for _, high in others)


def cohort_cross_validation(spark: SparkSession, sf_dir: str, out_dir: str | None = None, folds: int = 5) -> DataFrame:
    """Accuracy of the three exam classifiers on each fold, by models that saw only the others.

    Rows are read and cleaned once.  One aggregate gives the column ranges of
    every fold, from which each scaler gets those of the folds it may see.
    """
    out = run_folder(spark, "cohort_cross_validation", out_dir)
    raw = read_cohort_exams(spark, sf_dir).dropna(subset=[COHORT_LABEL])
    numbers = [f"{name}__number" for name in COHORT_FEATURES]
    usable = features.number_reader(raw, COHORT_FEATURES).transform(raw).dropna(subset=numbers)
    fold = hash_bucket(COHORT_KEY, "fold", folds).cast("int").alias("fold")
    rows = repeatable_layout(usable.select(fold, F.col(COHORT_LABEL).cast("double").alias("label"), *numbers)).persist()
    try:
        seen = rows.groupBy("fold").agg(*features.column_ranges(rows, numbers)).collect()
        held_out, jobs = {}, {}
        for at in sorted(row["fold"] for row in seen) if len(seen) > 1 else ():
            scaler = features.clipped_minmax({name: other_folds_range(seen, at, name) for name in numbers})
            held_out[at] = scaler.transform(rows.where(F.col("fold") == at))
            train = scaler.transform(rows.where(F.col("fold") != at)).select("label", "features")
            jobs |= {(name, at): (models.candidate(name), train) for name in models.CANDIDATE_MODELS}
        fitted = models.fit_all(jobs, FITS_AT_ONCE)
        empty = spark.createDataFrame([], "fold int, label double, p_positive double, prediction double, model string")
        scored = sampling.union_all(
            empty, *(models.score(model, held_out[at], ["fold", "label"], name) for (name, at), model in fitted.items())
        )
        accuracy = metrics.accuracy_table(scored, "label", "prediction", ["model", "fold"])
        mean = F.avg("accuracy").over(Window.partitionBy("model"))
        order = F.array_position(F.array(*map(F.lit, models.CANDIDATE_MODELS)), F.col("model"))
        table = write_and_read(spark, accuracy.withColumns({"mean_accuracy": mean, "place": order}), f"{out}/fold_accuracy")
    finally:
        rows.unpersist()
    best = table.agg(F.max_by("model", F.struct("mean_accuracy", -F.col("place")))).first()[0]
    return table.select("model", "fold", "rows", "correct", "accuracy", "mean_accuracy", (F.col("model") == best).alias("is_best"))
