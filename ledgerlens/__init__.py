"""ledgerlens: an actuals-versus-forecast KPI engine on Spark DataFrames.

The package classifies raw tonnage and fee records into an account, group and
series hierarchy, stitches the governing forecast editions into one timeline,
builds a monthly ledger, and answers actual, forecast, prior-year and variance
questions over a Gregorian, ISO and fiscal calendar.

Layout:

* ``sources``   - declared schemas, typed readers and table sinks
* ``functions`` - ``Column`` builders (text matching, calendar arithmetic)
* ``operators`` - ``DataFrame -> DataFrame`` transforms (classification,
  forecasts, ledger, calendar, star schema, measures, data quality, trends)
* ``plans``     - runnable jobs that read tables from a folder and compose
  the operators, one function per report or build
* ``streaming`` - Structured Streaming versions of the ledger and fee totals
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
