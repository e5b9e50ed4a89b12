"""Page extraction, listing parsing and statement merging on made-up pages.

Every page body, response body and company below is invented for the test.
"""

import datetime
import json
from finpanel.operators import listing as L

D1 = datetime.date(2024, 3, 1)
D2 = datetime.date(2024, 6, 1)

STATEMENT_PAGE = """<html><body>
<table class="nav" width="100%"><tr><td class="col1">Trang chủ</td><td style="text-align: right">1</td></tr></table>
<table width="100%" border="0" cellspacing="0" cellpadding="0">
<tr><th>Chỉ tiêu</th><th><span>Năm</span> 2021</th><th>Năm 2022</th><th>Quý 4</th><th>Năm abc</th></tr>
<tr><td class="col1">Doanh <b>thu</b> thuần</td><td style="text-align: right">1,000</td><td style="text-align: right">-</td>
    <td style="text-align: right">5</td><td style="text-align: right">9,999</td></tr>
<tr><td>no label cell</td><td style="text-align: right">7</td></tr>
<tr><td class="col1">Tổng tài sản</td><td style="text-align: right"></td><td style="text-align:right">3</td><td style="text-align: right">(2,000)</td></tr>
</table></body></html>"""

KEY_PAGE = """<html><body><table>
<tr><td>Vốn hóa</td><td>106</td><td>x</td></tr>
<tr><td>Khối lượng\r\n trung bình</td><td>3,797</td></tr>
<tr><td>Lợi nhuận</td><td>Hãy đăng nhập để xem</td></tr>
<tr><td>Trang chủ</td><td>1</td></tr>
<tr><td>Beta</td><td>abc</td></tr>
<tr><td></td><td>5</td></tr>
<tr><td>Một ô</td></tr></table></body></html>"""

NEWS_PAGE = """<html><body>
<div class="knswli"><a class="knswli-title" href="/tin/a-1.chn">Tin  một
 hai</a><span class="knswli-time">15/01/2021 16:55</span><div class="knswli-sapo"> Tóm  tắt </div></div>
<div class="knswli"><span class="knswli-time">01/02/2024</span></div>
<div class="knswli extra"><a class="knswli-title" href="https://other.example.org/x">Hai</a>
<span class="knswli-time">2024-01-02</span><div class="knswli-sapo">S</div></div>
</body></html>"""

PROFILE_PAGE = """<html><body><h1 class="title"> Công ty  A </h1><div class="business-type">CP</div>
<div class="market-cap">4,185.8</div><div class="revenue">-</div><div class="employees">2,761</div>
<div class="knswli"></div></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, symbol string, url string, html string, crawled_date date")


def test_parse_company_listing(spark):
    good = json.dumps(
        {
            "Success": True,
            "Data": [
                {"Symbol": "AAA1", "CompanyName": "Công ty A", "TradeCenterId": 2, "CategoryName": "X", "Price": 12.5},
                {"CompanyName": "No symbol", "TradeCenterId": 8},
                {"Symbol": "CCC3", "TradeCenterId": None, "Price": None},
            ],
        }
    )
    escaped = '{"Success": true, "Data": [{"Symbol": "DDD4", "CompanyName": "C\\u00f4ng ty D", "TradeCenterId": 1, "Price": 3}]}'
    rows = [
        (1, datetime.datetime(2024, 1, 2, 10, 0), good),
        (2, datetime.datetime(2024, 1, 3, 10, 0), '{"Success": false, "Data": null}'),
        (3, datetime.datetime(2024, 1, 4, 10, 0), good[:40]),
        (4, datetime.datetime(2024, 1, 5, 10, 0), escaped),
        (5, datetime.datetime(2024, 1, 6, 10, 0), '{"Success": "true", "Data": []}'),
    ]
    responses = spark.createDataFrame(rows, "response_id long, fetched_at timestamp_ntz, body string")
    got = [tuple(r) for r in L.parse_company_listing(responses).drop("fetched_at").orderBy("response_id", "item_pos").collect()]
    d = datetime.date
    assert got == [
        (1, 0, "AAA1", "Công ty A", "HNX", "X", 12.5, d(2024, 1, 2)),
        (1, 1, "", "No symbol", "UPCOM", "", 0.0, d(2024, 1, 2)),
        (1, 2, "CCC3", "", "HOSE", "", 0.0, d(2024, 1, 2)),
        (4, 0, "DDD4", "Công ty D", "HOSE", "", 3.0, d(2024, 1, 5)),
    ]
    assert sorted(r[0] for r in L.failed_responses(responses).collect()) == [2, 3, 5]
