"""Slugs against a plain-Python statement of the rule, on generated names."""

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finpanel.functions.text import slugify


def py_slug(name):
    if name is None:
        return ""
    s = unicodedata.normalize("NFC", name).lower().replace("đ", "d")
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    s = s.replace(" ", "-")
    s = re.sub(r"[^a-z0-9-]", "", s)
    s = re.sub(r"-+", "-", s)
    return s.strip("-")


LETTERS = "aăâbcdđeêghiklmnoôơpqrstuưvxyAĂÂĐÊÔƠƯàáảãạằắẳẵặầấẩẫậèéẻẽẹềếểễệìíỉĩịòóỏõọồốổỗộờớởỡợùúủũụừứửữựỳýỷỹỵ"
names = st.one_of(
    st.none(),
    st.text(alphabet=LETTERS + LETTERS.upper() + "0123456789 -&.,()'\t", max_size=30),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=200, max_size=200), st.booleans())
def test_slug_matches_python_rule(spark, values, decompose):
    if decompose:
        values = [unicodedata.normalize("NFD", v) if v is not None else None for v in values]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    for r in df.select("i", slugify(F.col("v")).alias("s")).collect():
        assert r["s"] == py_slug(values[r["i"]]), (values[r["i"]], r["s"])
