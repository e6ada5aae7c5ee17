"""Column expressions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from cauce.functions.dates import parse_sample_date
from cauce.functions.numbers import extract_number, parse_number_like, to_double_strict
from cauce.functions.text import normalize_name


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_normalize_name_folds_only_the_listed_letters(spark):
    got = one_col(spark, [" Nariño ", "à", "  ", None, "bogotá d.c."], normalize_name)
    assert got == ["NARINO", "À", None, None, "BOGOTA D.C."]


def test_sample_dates(spark):
    values = ["2019 Mar 05 12:00:00 AM", "2019 Mar  05 01:00:00 PM", "2019-03-05", "2019-03-05 13:00:00",
              "2019/03/05", "20190305", "05/03/2019", "31/02/2020", "ayer", "", None, "2020", " 2019-03-05 "]
    got = one_col(spark, values, parse_sample_date)
    d = dt.date
    assert got == [d(2019, 3, 5), d(2019, 3, 5), d(2019, 3, 5), d(2019, 3, 5), d(2019, 3, 5), d(2019, 3, 5),
                   d(2019, 5, 3), None, None, None, None, None, d(2019, 3, 5)]


def test_extract_number(spark):
    got = one_col(spark, ["<0.5", "7,5", "ND", "1.2.3", " 7.1 ", "-", ">3", "NaN", None, "-0.4"], extract_number)
    assert got == [0.5, 75.0, None, None, 7.1, None, 3.0, None, None, -0.4]


def test_strict_double(spark):
    got = one_col(spark, ["4.5", " -70.1 ", "4,5", "NaN", "Infinity", "1.5d", "", None], to_double_strict)
    assert got == [4.5, -70.1, None, None, None, None, None, None]


def test_locale_aware_numbers(spark):
    values = ["1.234,5", "1,234.5", "1,234", "12%", "1,234,567", "<0.5", "NaN", "  ", None, "Calle 5", "-3,5"]
    got = one_col(spark, values, parse_number_like)
    assert got == [1234.5, 1234.5, 1.234, 0.12, None, 0.5, None, None, None, 5.0, -3.5]
