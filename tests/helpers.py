"""Small tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "line_no long, date string, movieNm string, openDt string, audiCnt string, audiAcc string, "
    "scrnCnt string, showCnt string, rank string, rankInten string, movieCd string, areaCd string, "
    "loaded_at timestamp_ntz"
)

# A worked panel: film A1 launched 2026-02-04 with a duplicate day 2, a pre-launch
# preview, a late row and an unparsable audience; B2 is incomplete; C3 has a blank date.
GOLDEN_CSV = """20260203,Alpha,2026-02-04,500,9999999,10,10,9,0,A1
20260204,Alpha,2026-02-04,117783,117783,1658,7000,1,10,A1
20260205,Alpha,2026-02-04,91731,209514,1600,6900,1,0,A1
20260205,Alpha,2026-02-04,1,209514,1,1,9,9,A1
20260206,Alpha,2026-02-04,126625,336139,1620,6950,1,0,A1
20260207,Alpha,2026-02-04,327112,663251,1700,7300,1,0,A1
20260208,Alpha,2026-02-04,308083,971334,1690,7250,1,0,A1
20260209,Alpha,2026-02-04,98379,1069713,1590,6764,1,0,A1
20260210,Alpha,2026-02-04,95582,1165295,1572,6700,1,,A1
20260305,Alpha,2026-02-04,4000,3000000,300,600,8,-1,A1
20260306,Alpha,2026-02-04,oops,8888888,300,600,8,0,A1
20260204,Beta,2026-02-04,100,100,5,5,2,0,B2
20260230,Beta,2026-02-04,100,200,5,5,2,0,B2
20260204,Gamma, ,100,100,5,5,3,0,C3"""


def golden_chart(spark):
    rows = []
    for i, line in enumerate(GOLDEN_CSV.splitlines(), start=1):
        f = line.split(",")
        rows.append((i, *f, "01", dt.datetime(2026, 3, 10)))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def chart_from_rows(spark, rows):
    """Raw chart rows from (date, name, openDt, audiCnt, audiAcc, movieCd) tuples."""
    out = []
    for i, (date, name, open_dt, cnt, acc, code) in enumerate(rows, start=1):
        out.append((i, date, name, open_dt, cnt, acc, "10", "20", "1", "0", code, "01",
                    dt.datetime(2026, 1, 1)))
    return spark.createDataFrame(out, RAW_SCHEMA)
