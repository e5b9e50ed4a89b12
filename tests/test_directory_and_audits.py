"""Directory history, crawl gaps, statement totals and industry trends on small made-up rows."""

import datetime
from finpanel.operators import listing as L
from finpanel.operators import peers, statements
from finpanel.schema import PANEL_METRICS
from finpanel.sources import tables as T

COMPANY = "symbol string, name string, exchange string, category string, price double, crawled_date date"
PAGE = "page_id long, symbol string, url string, html string, crawled_date date"


def day(n: int) -> datetime.date:
    return datetime.date(2024, 1, n)


def test_directory_periods(spark):
    responses = spark.createDataFrame(
        [
            (1, datetime.datetime(2024, 1, 3), '{"Success": true, "Data": [{"Symbol": "AAA", "CompanyName": "Old", "Price": 9}]}'),
            (2, datetime.datetime(2024, 1, 4), '{"Success": true, "Data": [{"Symbol": "AAA", "CompanyName": "New", "TradeCenterId": 2}]}'),
            (3, datetime.datetime(2024, 1, 4), '{"Success": true, "Data": [{"Symbol": "NEW", "CompanyName": " ", "TradeCenterId": null}]}'),
        ],
        "response_id long, fetched_at timestamp, body string",
    )
    companies = spark.createDataFrame(
        [
            ("AAA", None, "UPCOM", "Steel", 1.0, day(1)),
            ("AAA", " Old ", "UPCOM", None, 2.0, day(2)),
            ("AAA", "Old", "UPCOM", "Steel", 2.0, day(5)),
            ("AAA", "Old", "UPCOM", "Steel", 2.0, day(5)),
        ],
        COMPANY,
    )
    found = L.directory_changes(L.parse_company_listing(responses, unlisted=None), companies).orderBy("symbol", "valid_from")
    assert [tuple(r) for r in found.collect()] == [
        ("AAA", " Old ", "UPCOM", "Steel", day(1), day(4), 3),
        ("AAA", "New", "HNX", "Steel", day(4), day(5), 1),
        ("AAA", "Old", "UPCOM", "Steel", day(5), None, 1),
        ("NEW", None, "HOSE", None, day(4), None, 1),
    ]


def test_totals_of_one_crawl(spark):
    lines = [
        ("AAA", "Tổng tài sản", 2020, "1,000", day(1), 1),
        ("AAA", "Tổng nợ", 2020, "600", day(1), 2),
        ("AAA", "Vốn chủ sở hữu", 2020, "399.5", day(1), 3),
        ("AAA", "Vốn chủ sở hữu", 2020, "0", day(1), 4),
        ("AAA", "Tổng tài sản", 2020, "1000", day(2), 5),
        ("AAA", "Tổng nợ", 2020, "600", day(2), 6),
        ("AAA", "Vốn chủ sở hữu", 2020, "300", day(2), 7),
        ("AAA", "Doanh thu", 2020, "999", day(2), 8),
        ("AAA", "Giá vốn hàng bán", 2020, "7", day(2), 9),
        ("AAA", "Lợi nhuận gộp", 2020, "3", day(2), 10),
        ("AAA", "Doanh thu thuần", 2020, "0", day(2), 11),
        ("BBB", "Tổng tài sản", 2020, "junk", day(1), 12),
        ("BBB", "Tổng nợ", 2020, "1", day(1), 13),
        ("BBB", "Vốn chủ sở hữu", 2020, "1", day(1), 14),
        ("BBB", None, 2020, None, day(1), 15),
    ]
    lines = spark.createDataFrame(lines + lines[:3], "symbol string, metric string, year int, value string, crawled_date date, line_no long")
    found = statements.statement_totals(lines).select("crawled_date", "check_name", "reported", "computed", "failed")
    assert {tuple(r) for r in found.collect()} == {
        (day(1), "balance", 1000.0, 999.5, False),
        (day(2), "balance", 1000.0, 900.0, True),
        (day(2), "gross", 0.0, 10.0, True),
    }


def test_growth_counts_only_companies_of_both_years(spark):
    def row(symbol, year, revenue, roa):
        values = dict.fromkeys(PANEL_METRICS) | {"revenue": revenue, "roa": roa}
        return (symbol, year, *map(values.get, PANEL_METRICS))

    schema = "symbol string, year int, " + ", ".join(f"{m} double" for m in PANEL_METRICS)
    panel = [row("A", 2020, 10.0, 0.1), row("A", 2021, 15.0, 0.2), row("B", 2021, 100.0, 0.4), row("C", 2019, 5.0, 0.0), row("C", 2021, 9.0, None)]
    companies = spark.createDataFrame([(s, s, "HNX", "Steel", 1.0, day(1)) for s in "AB"], COMPANY)
    found = peers.industry_trends(spark.createDataFrame(panel, schema), companies)
    rows = {(r.category, r.year): r for r in found.collect()}
    steel = rows["Steel", 2021]
    assert (steel.companies, steel.revenue, steel.matched_companies, steel.revenue_growth) == (2, 115.0, 1, 0.5)
    assert abs(steel.median_roa - 0.3) < 1e-12 and steel.median_debt_ratio is None and steel.net_income is None
    assert rows[None, 2021].matched_companies == 0 and rows[None, 2021].revenue_growth is None
    assert sum(r.companies for r in rows.values()) == len(panel)
