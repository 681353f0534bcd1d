"""Column expressions: number reading, text classes, hash split, UTC dates."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from riskframe.functions import hash_bucket, is_decimal_text, is_integer_text, read_number, read_truncated_int, train_flag
from riskframe.streaming import interview_date

# Made-up cell texts, including deliberately malformed ones.
TEXTS = [
    ("27.43", 27.43, 27),
    ("-27.43", -27.43, -27),
    ("1e2", 100.0, 100),
    (" 7 ", 7.0, 7),
    (".5", 0.5, 0),
    ("+5", 5.0, 5),
    ("NA", None, None),
    ("na", None, None),
    (" NA", None, None),
    ("N/A", None, None),
    ("", None, None),
    ("NaN", None, None),
    ("Infinity", None, None),
    ("1d", None, None),
    ("0x10", None, None),
    ("1e400", None, None),
    ("99999999999", 99999999999.0, None),
    ('141,250,117,NA,184,120.8,"xxxx"', None, None),
    (None, None, None),
]


def test_read_number_and_truncate(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TEXTS], "s string")
    got = df.select(read_number("s").alias("d"), read_truncated_int("s").alias("i")).collect()
    assert [(r.d, r.i) for r in got] == [(d, i) for _, d, i in TEXTS]


def test_text_classes(spark):
    rows = [("12",), ("-3",), ("007",), ("2147483648",), ("1.5",), ("1e2",), (" 7",), ("NA",), ("",), ("NaN",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(is_integer_text("s").alias("i"), is_decimal_text("s").alias("d")).collect()
    assert [(r.i, r.d) for r in got] == [
        (True, False),
        (True, False),
        (True, False),
        (False, True),
        (False, True),
        (False, True),
        (False, False),
        (False, False),
        (False, False),
        (False, False),
    ]


def python_bucket(key: int, salt: str = "split") -> int:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) % 100


def test_hash_bucket_matches_md5(spark):
    keys = [0, 1, 2, 17, 123456789, 2**40, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r.b for r in df.select(hash_bucket("k").alias("b")).collect()]
    assert got == [python_bucket(k) for k in keys]


def test_split_is_independent_of_layout(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r.k for r in df.where(train_flag("k")).collect()}
    b = {r.k for r in df.repartition(7).where(train_flag("k")).collect()}
    assert a == b
    assert 0.72 < len(a) / 5000 < 0.78


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_interview_date_is_utc(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        assert df.select(interview_date(F.col("ts")).alias("d")).first().d == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
