"""Chart datasets hold the figures of their chart tables, and stored charts are replaced whole."""

import datetime as dt
import json

from pyspark.sql import functions as F

from niaga.operators import rollups, series
from niaga.plans import charts, jobs


def test_datasets_hold_the_figures(spark, data_root):
    folder = f"{data_root}/sf0.001"
    drawn = jobs.sales_chart_documents(spark, folder)
    points = drawn.select("channel", "dt_range", "graph_type", "surface", "chart", "label", F.explode(F.arrays_zip("labels", "data")).alias("p"))
    lines = jobs._chart_lines(spark, folder)
    weekly = series.weekly_product_sales(lines).select("channel", "dt_range", "company", "product", "week_label", "amount_million")
    got = points.where("surface = 'web' and graph_type = 'bar_com_weeks'").select("channel", "dt_range", "chart", "label", "p.labels", "p.data")
    assert got.exceptAll(weekly).count() == 0 == weekly.exceptAll(got).count()
    in_city = rollups.product_by_company_in_city(lines)
    got = points.where("graph_type like 'all companies%'").select("channel", "dt_range", "chart", "label", "p.labels", "p.data")
    assert got.exceptAll(in_city).count() == 0 == in_city.exceptAll(got).count()
    weeks = drawn.where("surface = 'web' and graph_type = 'bar_com_weeks'").first().labels
    assert weeks == sorted(weeks, reverse=True)
