"""Spark parsers agree with plain-Python statements of the same rules on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import clean_name, parse_list_price, parse_price_vnd, parse_sold_strict

ALPHABET = "0123456789.,kK ₫\xa0\tĐãbán…M-+"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=60)


def py_price_vnd(s):
    rest = re.sub(r"[.\s₫]", "", s)
    return int(rest) if re.fullmatch(r"[+-]?[0-9]+", rest) else 0


def py_list_price(s):
    digits = re.sub(r"[^0-9]", "", s)
    return int(digits) if digits and int(digits) != 0 else None


def _as_number(run):
    try:
        return float(run)
    except ValueError:
        return None


def py_sold_strict(s):
    m = re.search(r"[0-9.]+", s)
    if not m:
        return 0
    run = m.group(0)
    if "k" in s or "K" in s:
        v = _as_number(run)
        return int(v * 1000) if v is not None else 0
    return int(run) if re.fullmatch(r"[0-9]+", run) else 0


def py_clean_name(s):
    return s.replace("...", "").strip()


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsers_match_python(spark, values):
    assert _spark_values(spark, values, parse_price_vnd) == [py_price_vnd(v) for v in values]
    assert _spark_values(spark, values, parse_list_price) == [py_list_price(v) for v in values]
    assert _spark_values(spark, values, parse_sold_strict) == [py_sold_strict(v) for v in values]
    assert _spark_values(spark, values, clean_name) == [py_clean_name(v) for v in values]
