"""Forecasts of next year's risk level."""

from collections import Counter

from finpanel.operators import forecast
from finpanel.plans.models import run_forecast_risk_levels
from finpanel.plans.statements import panel_of
from finpanel.schema import PANEL_METRICS

AMOUNTS = {"current_assets": 50.0, "current_liabilities": 10.0, "total_assets": 100.0, "total_debt": 50.0, "profit_before_tax": 5.0, "revenue": 80.0}


def panel(spark, rows):
    """A panel in which only equity moves the risk level; null equity can't be rated."""
    schema = "symbol string, year int, " + ", ".join(f"{m} double" for m in PANEL_METRICS)
    values = [(s, y, *map((dict.fromkeys(PANEL_METRICS) | AMOUNTS | {"equity": e}).get, PANEL_METRICS)) for s, y, e in rows]
    return spark.createDataFrame(values, schema)


def test_outcomes_and_inputs(spark):
    rows = [("A", 2018, 500.0), ("A", 2020, 1.0), ("A", 2021, None), ("A", 2022, 500.0), ("B", 2020, 500.0)]
    found = {(r.symbol, r.year): r for r in forecast.rated_years(panel(spark, rows)).collect()}
    assert set(found) == {("A", 2018), ("A", 2020), ("A", 2022), ("B", 2020)}
    first, second, last = (found["A", y] for y in (2018, 2020, 2022))
    assert (first.risk_level, first.next_level, first.next_year, first.is_last) == ("Low", second.risk_level, 2020, False)
    assert (second.next_level, second.next_year, second.is_last) == (None, None, False)
    assert (last.next_level, last.is_last, last.earlier_years) == (None, True, 2.0)
    assert first.earlier_x2 == first.x2 and first.change_z == 0.0 and second.change_x2 == -4.99
    assert last.earlier_x2 == round((5.0 + 0.01) / 2, 9)


def test_model_learns_a_rule_whatever_the_layout(spark):
    """Made-up companies whose level turns round every year."""
    rows = [(f"S{i}", 2015 + y, 500.0 if (i + y) % 2 else 1.0) for i in range(60) for y in range(4)]
    found = []
    for parts in (1, 7):
        rated = forecast.rated_years(panel(spark, rows).repartition(parts))
        model = forecast.fit_next_level(rated.where("next_level is not null"))
        found.append({(r.symbol, r.year): r for r in forecast.forecast_next_level(model, rated).collect()})
    assert found[0] == found[1]
    for r in found[0].values():
        assert r.predicted_level == ("High" if r.risk_level == "Low" else "Low")
        assert abs(r.p_low + r.p_moderate + r.p_high - 1) < 1e-9


def test_forecasts_of_stored_statements(spark, tables_dir, tmp_path):
    found = run_forecast_risk_levels(spark, tables_dir, str(tmp_path / "forecast")).collect()
    rated = forecast.rated_years(panel_of(spark, tables_dir)).select("symbol", "year", "next_level", "next_year", "is_last").collect()
    latest = max(r.next_year for r in rated if r.next_year)
    assert {(r.symbol, r.year) for r in found} == {(r.symbol, r.year) for r in rated if r.next_year == latest or r.is_last}
    assert len(found) == len({(r.symbol, r.year) for r in found})
    outcomes = [r for r in found if r.next_level]
    right = sum(r.next_level == r.predicted_level for r in outcomes)
    most = Counter(r.next_level for r in outcomes).most_common(1)[0][1]
    assert len(outcomes) < 200 or right > most
    counted = spark.read.json(str(tmp_path / "forecast" / "confusion")).collect()
    assert sum(r.companies for r in counted) == len(outcomes)
