"""Hand-computed cases for the cleaning, sampling, feature and metric operators."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe.functions.numbers import is_integer_text, read_truncated_int
from riskframe.operators import clean, features, metrics, models, profile, sampling, training
from riskframe.plans.reports import schema_report
from riskframe.plans.survey import survey_column_roles
from riskframe.sources import read_cohort_exams


def test_sentinel_to_null_is_exact(spark):
    df = spark.createDataFrame([("NA", 1), ("na", 2), ("", 3), (" NA", 4), (None, 5)], "s string, n int")
    got = [r.s for r in clean.sentinel_to_null(df).orderBy("n").collect()]
    assert got == [None, "na", "", " NA", None]


def test_drop_incomplete_drops_null_and_nan_only(spark):
    rows = [(None, 1.0, "a"), ("x", float("nan"), "b"), ("NA", 2.0, "c"), ("", 3.0, "d")]
    df = spark.createDataFrame(rows, "s string, d double, tag string")
    assert sorted(r.tag for r in clean.drop_incomplete(df).collect()) == ["c", "d"]


def test_missing_counts_works_on_every_type(spark):
    rows = [(None, 1.0, "NA", 1), (2, float("nan"), "x", None), (3, None, None, 2)]
    df = spark.createDataFrame(rows, "i int, d double, s string, j int")
    got = {r.column_name: (r.n_null, r.n_nan, r.n_sentinel) for r in profile.missing_counts(df).collect()}
    assert got == {"i": (1, 0, 0), "d": (1, 1, 0), "s": (1, 0, 1), "j": (1, 0, 0)}


def test_describe_skips_nan_and_has_null_sd_for_one_value(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, None), (float("nan"), None)], "a double, b double")
    got = {r.column_name: r for r in profile.describe_numeric(df, ["a", "b"]).collect()}
    assert (got["a"].n, got["a"].mean, got["a"].min, got["a"].max) == (2, 2.0, 1.0, 3.0)
    assert math.isclose(got["a"].stddev, math.sqrt(2.0))
    assert got["b"].n == 1 and got["b"].stddev is None


@pytest.mark.parametrize(
    "no,yes,expect_no,expect_yes",
    [(7, 2, 7, 6), (2, 7, 6, 7), (5, 0, 5, 0), (0, 4, 0, 4), (3, 3, 3, 3)],
)
def test_oversample_counts(spark, no, yes, expect_no, expect_yes):
    rows = [(i, "No") for i in range(no)] + [(100 + i, "Yes") for i in range(yes)]
    df = spark.createDataFrame(rows, "id int, y string")
    out, balance = sampling.rebalance(df, "y")
    counts = {r.y: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts.get("No", 0) == expect_no and counts.get("Yes", 0) == expect_yes
    assert {tuple(r) for r in out.distinct().collect()} == {tuple(r) for r in df.collect()}


def test_minority_on_tie_is_positive():
    assert sampling.ClassBalance("No", "Yes", 4, 4).minority == "Yes"
    assert sampling.ClassBalance("No", "Yes", 0, 4).ratio is None


def test_weight_matches_replication(spark):
    rows = [(i, "No" if i % 5 else "Yes") for i in range(40)]
    df = spark.createDataFrame(rows, "id int, y string")
    balance = sampling.class_balance(df, "y")
    weighted = df.withColumn("w", sampling.rebalance_weight("y", balance))
    by_weight = {r.y: r.s for r in weighted.groupBy("y").agg(F.sum("w").alias("s")).collect()}
    by_copies = {r.y: r["count"] for r in sampling.oversample(df, "y", balance).groupBy("y").count().collect()}
    assert by_weight == {k: float(v) for k, v in by_copies.items()}


def test_category_index_and_one_hot(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", 3.0), ("c", 4.0)], "cat string, x double")
    enc = features.fit_category_encoding(df, ["cat"], ["x"], handle_invalid="error")
    assert enc.labels["cat"] == ["c", "a", "b"]
    assert enc.feature_names() == ["cat=c", "cat=a", "x"]
    vecs = {
        r.cat: r.v
        for r in enc.transform(df).select("cat", vector_to_array("features").alias("v")).collect()
    }
    assert vecs["c"][:2] == [1.0, 0.0] and vecs["a"][:2] == [0.0, 1.0] and vecs["b"][:2] == [0.0, 0.0]
    freq = {(r.category, r.idx) for r in features.category_frequencies(df, ["cat"]).collect()}
    assert freq == {("c", 0), ("a", 1), ("b", 2)}
    unseen = spark.createDataFrame([("z", 1.0)], "cat string, x double")
    with pytest.raises(Exception):
        enc.transform(unseen).collect()


def test_one_hot_skips_unseen_rows(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", 3.0), ("c", 4.0)], "cat string, x double")
    enc = features.fit_category_encoding(df, ["cat"], ["x"])
    test = spark.createDataFrame([("z", 1.0), ("a", 5.0)], "cat string, x double")
    assert [r.cat for r in enc.transform(test).collect()] == ["a"]


def test_minmax_scaling(spark):
    fit = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    model = features.fit_minmax(fit, ["a", "b"])
    apply = spark.createDataFrame([(0.0, 5.0), (4.0, 9.0)], "a double, b double")
    got = [r.v for r in features.scale_features(apply, model).select(vector_to_array("features").alias("v")).collect()]
    assert got == [[-0.5, 0.5], [1.5, 0.5]]
    ages = spark.createDataFrame([(a,) for a in [32.0, 39.0, 46.0, 61.0, 70.0]], "age double")
    scaled = features.scale_features(ages, features.fit_minmax(ages, ["age"]))
    values = [r.v[0] for r in scaled.select(vector_to_array("features").alias("v")).collect()]
    assert values == pytest.approx([0, 7 / 38, 14 / 38, 29 / 38, 1])


def test_naive_bayes_closed_form(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(0.0, Vectors.dense([1.0, 2.0])), (0.0, Vectors.dense([3.0, 0.0])), (1.0, Vectors.dense([0.0, 4.0]))]
    df = spark.createDataFrame(rows, ["label", "features"])
    nb = models.naive_bayes().fit(df)
    terms = {(c, t): p for c, t, p in models.naive_bayes_terms(nb, ["f1", "f2"], [0, 1], models.class_weights(df))}
    assert terms[(0, "prior")] == pytest.approx(0.6) and terms[(1, "prior")] == pytest.approx(0.4)
    assert terms[(0, "f1")] == pytest.approx(5 / 8) and terms[(0, "f2")] == pytest.approx(3 / 8)
    assert terms[(1, "f1")] == pytest.approx(1 / 6) and terms[(1, "f2")] == pytest.approx(5 / 6)


def test_naive_bayes_with_one_class(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1.0, Vectors.dense([0.0, 4.0])), (1.0, Vectors.dense([1.0, 0.0]))], ["label", "features"])
    found = models.naive_bayes_terms(models.naive_bayes().fit(df), ["f1", "f2"], [0, 1], models.class_weights(df))
    terms = {(c, t): p for c, t, p in found}
    assert terms[(0, "prior")] == pytest.approx(1 / 4) and terms[(1, "prior")] == pytest.approx(3 / 4)
    assert terms[(0, "f1")] == terms[(0, "f2")] == pytest.approx(1 / 2)
    assert terms[(1, "f1")] == pytest.approx(2 / 7) and terms[(1, "f2")] == pytest.approx(5 / 7)


def test_layout_depends_on_content_only(spark):
    rows = [(i % 50, float(i % 7)) for i in range(400)] + [(7, 1.0)] * 300
    df = spark.createDataFrame(rows, "id int, x double")

    def places(table):
        return [[tuple(row) for row in part] for part in training.repeatable_layout(table, 4).rdd.glom().collect()]

    found = places(df.repartition(3))
    assert found == places(df.repartition(7, "x"))
    assert sorted(row for part in found for row in part) == sorted(rows)
    assert sum((7, 1.0) in part for part in found) > 1


SCORES = [(0.9, 1), (0.7, 1), (0.4, 1), (0.7, 0), (0.3, 0), (0.2, 0), (0.1, 0)]


def test_confusion_hard_auc_and_score_auc(spark):
    df = spark.createDataFrame(SCORES, "score double, label int").withColumn(
        "pred", (F.col("score") > 0.5).cast("int")
    )
    counts = metrics.confusion_counts(df, "label", "pred")
    cells = {(r.actual, r.predicted): r.n for r in metrics.confusion_cells(counts).collect()}
    assert cells == {(0, 0): 3, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    rates = metrics.with_rates(counts).first()
    assert rates.auc_hard == pytest.approx(17 / 24)
    assert metrics.rank_auc(df, "score", "label").first().auc_score == pytest.approx(0.875)


def brute_force_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_rank_auc_matches_brute_force_with_ties_and_groups(spark):
    # Scores on a coarse grid so that many ties occur.
    pairs = [((i * 37) % 23 / 4.0, 1 if (i * 7) % 5 < 2 else 0, i % 3) for i in range(400)]
    df = spark.createDataFrame(pairs, "score double, label int, g int")
    got = {r.g: r.auc_score for r in metrics.rank_auc(df, "score", "label", ["g"], rows_per_bucket=10).collect()}
    for g in range(3):
        expected = brute_force_auc([(s, y) for s, y, gg in pairs if gg == g])
        assert got[g] == pytest.approx(expected)


def test_slot_names_cover_the_vector_when_unseen_values_are_kept(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0), ("c", 4.0)], "cat string, x double")
    enc = features.fit_category_encoding(df, ["cat"], ["x"], handle_invalid="keep")
    unseen = spark.createDataFrame([("z", 5.0)], "cat string, x double")
    assert enc.transform(unseen).first().features.toArray().tolist() == [0.0, 0.0, 0.0, 5.0]
    assert enc.feature_names() == ["cat=a", "cat=b", "cat=c", "x"]


def test_rows_are_counted_in_the_same_places_after_one_shuffle(spark):
    rows = [(i % 50, "ab"[i % 2], float(i % 3)) for i in range(600)] + [(1, "b", 1.0)] * 400

    def places(table):
        return [[tuple(row) for row in part] for part in training.counted_layout(table, 4).rdd.glom().collect()]

    df = spark.createDataFrame(rows, "id int, v string, x double")
    found = places(df.repartition(3))
    assert found == places(spark.createDataFrame(rows[::-1], df.schema).repartition(7))
    assert Counter({row[:3]: row[3] for part in found for row in part}) == Counter(rows)
    plan = training.counted_layout(df, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange") == 1


def test_categories_by_label_rank_like_rebalanced_rows(spark):
    rows = [("a", "Yes"), ("b", "No"), ("b", "No"), ("b", "Yes"), (None, "No"), ("c", None)]
    df = spark.createDataFrame(rows, "cat string, y string")
    found = {(row.label, row.column_name, row.category): row.n for row in features.categories_by_label(df, ["cat"], "y").collect()}
    assert found == {
        ("Yes", "cat", "a"): 1, ("No", "cat", "b"): 2, ("Yes", "cat", "b"): 1, (None, "cat", "c"): 1,
        ("Yes", "y", "Yes"): 2, ("No", "y", "No"): 3,
    }


def test_dropping_copies_needs_no_sort(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "id int, v string")
    out = clean.drop_copies(df)
    assert sorted(tuple(row) for row in out.collect()) == [(1, "a"), (2, None)]
    assert "Sort" not in out._jdf.queryExecution().executedPlan().toString()


def test_copies_are_dropped_in_as_many_partitions_as_rows_need(spark, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_PARTITION", 10)
    rows = [(i % 200, x) for i, x in enumerate([0.0, -0.0] * 200)] + [(i % 7, float("nan")) for i in range(70)]
    df = spark.createDataFrame(rows, "id int, x double").repartition(5)
    out = clean.drop_copies(df)
    assert out.rdd.getNumPartitions() == 47
    assert sorted(row.id for row in out.where("not isnan(x)").collect()) == list(range(200))
    assert sorted(row.id for row in out.where("isnan(x)").collect()) == list(range(7))


def test_rank_auc_has_no_largest_number_of_ranges(spark):
    pairs = [(i / 3000, (i * 7) % 5 % 2) for i in range(3000)]
    df = spark.createDataFrame(pairs, "score double, label int")
    bounds, _ = metrics._range_bounds(df, "score", [], 2)
    assert len(bounds) > 1024
    assert metrics.rank_auc(df, "score", "label", rows_per_bucket=2).first().auc_score == pytest.approx(brute_force_auc(pairs))


def test_impute_mean_leaves_an_empty_column_null(spark):
    df = spark.createDataFrame([(1, None), (None, None), (4, float("nan"))], "a int, b double")
    assert [tuple(row) for row in clean.impute_mean(df, ["a", "b"]).collect()] == [(1.0, None), (2.5, None), (4.0, None)]


def test_rank_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0.3, 0), (0.5, 0)], "score double, label int")
    assert metrics.rank_auc(df, "score", "label").first().auc_score is None


def test_no_positives_gives_four_cells_and_null_sensitivity(spark):
    df = spark.createDataFrame([(0, 0), (0, 1)], "label int, pred int")
    counts = metrics.confusion_counts(df, "label", "pred")
    assert metrics.confusion_cells(counts).count() == 4
    assert metrics.with_rates(counts).first().sensitivity is None


def test_baseline_accuracy_is_a_fraction(spark):
    df = spark.createDataFrame([("No",), ("No",), ("No",), ("Yes",)], "y string")
    assert metrics.baseline_accuracy(df, "y", "No").first().baseline_accuracy == 0.75


def test_best_model_tie_goes_to_first(spark):
    df = spark.createDataFrame(
        [("a", 0, "test", 0.8), ("b", 1, "test", 0.8), ("c", 2, "test", 0.7)],
        "model string, model_order int, split string, accuracy double",
    )
    best = [r.model for r in metrics.mark_best(df, "split", "accuracy", "model_order").where("is_best").collect()]
    assert best == ["a"]


def test_impute_mean_uses_exact_mean(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert [r.x for r in clean.impute_mean(df, ["x"]).collect()] == [1.0, 2.0, 1.5]


def test_category_variants_and_normalize(spark):
    # Made-up answers with case and white-space variants.
    rows = [("Yes",), ("Yes",), ("yes",), ("Yes ",), ("No",), (" no",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    table = {r.value: (r.canonical, r.n, r.n_canonical) for r in clean.category_variants(df, ["a"]).collect()}
    assert table["yes"] == ("Yes", 1, 2) and table["Yes "] == ("Yes", 1, 2)
    # 'No' and ' no' tie on one row each; the smaller in binary order wins.
    assert table["No"] == (" no", 1, 1)
    out = [r.a for r in clean.normalize_categories(df, ["a"]).collect()]
    assert out == ["Yes", "Yes", "Yes", "Yes", " no", " no", None]


@pytest.mark.parametrize("broadcast_limit", [2_000_000, 0])
def test_normalize_categories_with_and_without_broadcast(spark, monkeypatch, broadcast_limit):
    # Made-up answers: a hot canonical value, its variants and a null.
    rows = [("No",)] * 50 + [("no",), (" No",), ("Yes",), ("yes ",), ("Yes",), (None,)]
    df = spark.createDataFrame(rows, "a string").withColumn("b", F.upper(F.col("a")))
    monkeypatch.setattr(clean, "BROADCAST_MAP_LIMIT", broadcast_limit)
    found = clean.normalize_categories(df, ["a", "b"]).groupBy("a", "b").count().collect()
    assert {tuple(row) for row in found} == {("No", "NO", 52), ("Yes", "YES", 3), (None, None, 1)}


def test_unreadable_cells(spark):
    # Made-up cells, some deliberately malformed.
    df = spark.createDataFrame([(1, "12", "NA"), (2, "", "4.5"), (3, None, "N/A")], "id long, a string, b string")
    got = {(r.id, r.column_name, r.value) for r in clean.unreadable_cells(df, "id", ["a", "b"]).collect()}
    assert got == {(2, "a", ""), (3, "b", "N/A")}


def test_approx_quantiles_rank_error(spark):
    n = 20000
    df = spark.range(n).select((F.col("id") * 7 % n).cast("double").alias("v"))
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r.probability: r.value for r in profile.approx_quantiles(df, ["v"], probs).collect()}
    for p in probs:
        rank = got[p] + 1
        assert abs(rank - math.ceil(p * n)) <= 0.001 * n


def test_approx_distinct_within_tolerance(spark):
    df = spark.range(50000).select(
        (F.col("id") % 1234).alias("a"), F.when(F.col("id") % 3 == 0, float("nan")).otherwise(1.0).alias("b")
    )
    got = {r.column_name: r.approx_distinct for r in profile.approx_distinct(df).collect()}
    assert abs(got["a"] - 1234) <= 0.05 * 1234
    assert got["b"] == 2


def test_counts_for_listed_values_keep_empty_groups(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 0, 1), ("b", 0, 0)], "model string, y int, p int")
    counts = metrics.confusion_counts_for(df, "y", "p", ["model"], [("a",), ("b",), ("c",)])
    got = {r.model: (r.tn, r.fp, r.fn, r.tp) for r in counts.collect()}
    assert got == {"a": (0, 1, 0, 1), "b": (1, 0, 0, 0), "c": (0, 0, 0, 0)}
    acc = {r.model: r.accuracy for r in metrics.accuracy_from_counts(counts).collect()}
    assert acc == {"a": 0.5, "b": 1.0, "c": None}


def test_select_rename_and_union(spark):
    a = spark.createDataFrame([(1, 2.0, "x")], "id int, v double, s string")
    b = spark.createDataFrame([(3, 4.0, "y")], "id int, v double, s string")
    picked = clean.select_columns(a, ["v", "id"])
    assert picked.columns == ["v", "id"]
    renamed = clean.rename_columns(picked, {"v": "features", "id": "label"})
    assert renamed.columns == ["features", "label"]
    both = sampling.union_all(a, b, a)
    assert both.count() == 3 and both.distinct().count() == 2


def test_split_helpers_agree(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    flagged = {r.k: r.is_train for r in sampling.with_split(df, "k").collect()}
    train, test = sampling.train_test_split(df, "k")
    assert {r.k for r in train.collect()} == {k for k, t in flagged.items() if t}
    assert {r.k for r in test.collect()} == {k for k, t in flagged.items() if not t}
    seventy = {r.k for r in sampling.train_test_split(df, "k", 70)[0].collect()}
    assert seventy <= {k for k, t in flagged.items() if t}


def test_integer_text_ends_at_the_last_character(spark):
    df = spark.createDataFrame([("27",), ("27\n",), ("-3",), ("1e999",)], "t string")
    assert [r[0] for r in df.select(is_integer_text("t")).collect()] == [True, False, True, False]
    assert [r[0] for r in df.select(read_truncated_int("t")).collect()] == [27, 27, -3, None]


def test_changed_files_are_named_and_reported(spark, sf001, scratch):
    exams = spark.read.parquet(f"{sf001}/cohort_exams.parquet")
    changed = exams.withColumnRenamed("BMI", "bmi_value").withColumn("age", F.col("age").cast("string"))
    changed.write.parquet(f"{scratch}/cohort_exams.parquet")
    spark.read.parquet(f"{sf001}/survey_responses.parquet").withColumn("extra", F.lit(1)).write.parquet(f"{scratch}/survey_responses.parquet")
    with pytest.raises(ValueError, match="age is string, not int; BMI is missing"):
        read_cohort_exams(spark, scratch)
    reported = {(r.table_name, r.column_name): r.data_type for r in schema_report(spark, scratch).collect()}
    assert reported["cohort_exams", "age"] == "string"
    assert ("cohort_exams", "bmi_value") in reported and ("survey_responses", "extra") in reported
    assert "extra" in {r.column_name for r in survey_column_roles(spark, scratch).collect()}


def test_more_rows_get_more_partitions(spark):
    few = training.training_partitions(spark.range(9))
    assert few == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert training.training_partitions(spark.range(9), few * training.ROWS_PER_PARTITION + 1) == few + 1
