import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrec.functions import local_timestamp, normalize_url

URLS = [
    ("http://news.example/a/b", "http://news.example/a/b/"),
    ("http://news.example/a//b///", "http://news.example/a//b/"),
    ("/a b/ż", "/a%20b/%C5%BC/"),
    ("/a?x=1#top", "/a%3Fx=1%23top/"),
    ("/a%20b/", "/a%2520b/"),
    ("", "/"),
    (None, None),
]


def test_normalize_url(spark):
    df = spark.createDataFrame([(a,) for a, _ in URLS], "u string")
    got = [r[0] for r in df.select(normalize_url(F.col("u"))).collect()]
    assert got == [b for _, b in URLS]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2016-01-10T12:34:56+01:00", dt.datetime(2016, 1, 10, 12, 34, 56)),
        ("2016-01-10T12:34:56Z", dt.datetime(2016, 1, 10, 12, 34, 56)),
        ("2016-04-16T05:55:29+02:00[Europe/Warsaw]", dt.datetime(2016, 4, 16, 5, 55, 29)),
        ("2016-01-10T12:34", dt.datetime(2016, 1, 10, 12, 34)),
        ("2016-01-10T12:34:56.25", dt.datetime(2016, 1, 10, 12, 34, 56, 250000)),
        ("2016-01-10", None),
        ("2016-13-10T12:34", None),
        ("yesterday", None),
    ],
)
def test_local_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(local_timestamp(F.col("t"))).first()[0]
    assert got == expected
