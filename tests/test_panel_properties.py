"""The company-year panel against a plain-Python statement of its rules, on
generated statement lines (made up for the test: invented companies, labels
from the statement vocabulary, junk and missing values, gaps in years)."""

import math
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from finpanel.operators.panel import unscaled_panel
from finpanel.operators.statements import METRIC_KEYWORDS
from finpanel.schema import AMOUNTS, PANEL_COLUMNS
from tests.test_amount_properties import py_lenient

LABELS = [
    "Doanh thu thuần",
    "DOANH THU BÁN HÀNG",
    "Giá vốn hàng bán",
    "Lợi nhuận gộp",
    "Lợi nhuận sau thuế",
    "Tổng tài sản",
    "Tổng tài sản lưu động ngắn hạn",
    "Nợ ngắn hạn",
    "Tổng nợ",
    "Vốn chủ sở hữu (*)",
    "Tổng lợi nhuận trước thuế",
    "EPS",
]
VALUES = ["1,000", "0", "-250", "(30)", "N/A", None, "2.5e3", " 7 ", "-"]
RATIOS = [
    ("roa", "net_income", "total_assets"),
    ("roe", "net_income", "equity"),
    ("debt_ratio", "total_debt", "total_assets"),
    ("current_ratio", "current_assets", "current_liabilities"),
    ("gross_margin", "gross_profit", "revenue"),
    ("net_profit_margin", "net_income", "revenue"),
]


def metric_of(label):
    low = unicodedata.normalize("NFC", label).lower()
    return next((name for kw, name in METRIC_KEYWORDS if kw in low), None)


def py_panel(lines):
    first = {}
    for sym, label, year, value, line_no in lines:
        m = metric_of(label)
        if m is None:
            continue
        key = (sym, m, year)
        if key not in first or line_no < first[key][0]:
            first[key] = (line_no, py_lenient(value))
    out = []
    for sym in sorted({k[0] for k in first}):
        years = sorted({k[2] for k in first if k[0] == sym})
        reported = {m for (s, m, _) in first if s == sym}
        carried, prev = None, None
        for i, y in enumerate(years):
            raw = {m: first[(sym, m, y)][1] if (sym, m, y) in first else None for m in AMOUNTS}
            row = {"symbol": sym, "year": y}
            for m in AMOUNTS:
                row[m] = (raw[m] if raw[m] is not None else 0.0) if m in reported else None
            for r, a, b in RATIOS:
                if a in reported and b in reported:
                    row[r] = raw[a] / raw[b] if raw[a] is not None and raw[b] not in (None, 0.0) else 0.0
                else:
                    row[r] = None
            if raw["revenue"] is not None:
                carried = raw["revenue"]
            if "revenue" in reported:
                if i == 0 or carried is None or prev is None or prev == 0:
                    row["revenue_growth"] = 0.0
                else:
                    row["revenue_growth"] = carried / prev - 1
            else:
                row["revenue_growth"] = None
            prev = carried
            out.append(row)
    return out


line = st.tuples(st.sampled_from(["AB1", "CD2"]), st.sampled_from(LABELS), st.integers(2018, 2023), st.sampled_from(VALUES))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=60))
def test_panel_matches_python_rules(spark, raw):
    lines = [(s, l, y, v, i) for i, (s, l, y, v) in enumerate(raw)]
    df = spark.createDataFrame(lines, "symbol string, metric string, year int, value string, line_no long")
    got = sorted((r.asDict() for r in unscaled_panel(df).collect()), key=lambda r: (r["symbol"], r["year"]))
    want = py_panel(lines)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for c in PANEL_COLUMNS:
            a, b = g[c], w[c]
            if isinstance(b, float) and a is not None:
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (c, g, w)
            else:
                assert a == b, (c, g, w)
