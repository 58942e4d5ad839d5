"""niaga: sales analytics for a trading-card distributor on Spark DataFrames.

The library turns spreadsheet sales reports into clean sales lines, keeps a
dated and geocoded customer master, de-duplicates and validates each load,
and builds chart tables and chart documents (shares, product mixes, gap-free
weekly and monthly series, RFM segments) for two sales channels.

Modules:

* ``niaga.functions``  column expressions (text cleaning, units, calendar, colours)
* ``niaga.operators``  DataFrame -> DataFrame operators
* ``niaga.sources``    table scans, workbook reader, stores and sinks
* ``niaga.plans``      composite jobs (dashboards, loads, refresh) and table jobs
* ``niaga.streaming``  Structured Streaming intake and running aggregates
"""

from niaga.config import Settings

__all__ = ["Settings"]
