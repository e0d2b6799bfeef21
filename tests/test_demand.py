"""Monthly demand against plain Python over the link tables."""

import calendar
import datetime as dt

import pytest
from marquee.plans.catalogue import performer_show_counts
from marquee.plans.demand import monthly_demand, show_demand_monthly


def test_made_up_months(spark):
    shows = spark.createDataFrame(
        [("A", "One", "g", "v", dt.date(2024, 1, 30), dt.date(2024, 3, 2)), ("B", "Two", None, None, None, None),
         ("C", "One", "g", "v", dt.date(2024, 5, 1), dt.date(2024, 4, 1))],
        "mt20id string, prfnm string, genrenm string, mt10id string, prfpdfrom date, prfpdto date")
    ranks = spark.createDataFrame([("202401", 3, "One", "20240130"), ("202401", 3, "one", "20240130"),
                                   ("202499", 1, "One", "20240501"), ("202402", 1, "Two", None)],
                                  "p_ymd string, rank_co int, pblprfr_nm string, pblprfr_begin_de string")
    trend = spark.createDataFrame([("Two", "20240201", 5), ("two", "20240201", None), ("Two", None, 9),
                                   ("One", "20240201", 7)], "srchwrd_nm string, sccnt_de string, sccnt_sm_value int")
    got = {(r.mt20id, r.month): tuple(r)[5:] for r in monthly_demand(shows, ranks, trend).collect()}
    assert got == {("A", "202401"): (2, 2, 3, 0, 0), ("B", "202402"): (0, 0, None, 5, 1),
                   ("C", "202499"): (0, 1, 1, 0, 0)}
