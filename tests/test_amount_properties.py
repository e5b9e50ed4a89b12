"""Amount parsing against a plain-Python statement of the same rules, on
generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finpanel.functions.amounts import lenient_amount, strict_amount

LITERAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\x0b\f\r\xa0 　\x1c\x85"


def py_strict(v):
    if v is None:
        return None
    t = v.strip(WS).replace(",", "")
    return float(t) if LITERAL.fullmatch(t) else None


def py_lenient(v):
    if v is None:
        return 0.0
    t = v.strip(WS)
    if LITERAL.fullmatch(t):
        return float(t)
    kept = "".join(c for c in v if c in "0123456789.-")
    return float(kept) if LITERAL.fullmatch(kept) else 0.0


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789,.-+eE ()" + WS + "aN/₫", max_size=14),
    st.from_regex(r"\A[ ]?-?[0-9]{1,3}(,[0-9]{3}){0,3}(\.[0-9]{1,2})?[ ]?\Z"),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=300, max_size=300))
def test_parsers_match_python_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", strict_amount(F.col("v")).alias("s"), lenient_amount(F.col("v")).alias("l")).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["s"] == py_strict(v), (v, r["s"])
        assert r["l"] == py_lenient(v), (v, r["l"])
