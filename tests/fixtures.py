"""Small hand-made source tables for the golden example and edge cases.

Every row here is made up for the tests; entity and facility names are invented.
"""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.tables import SCHEMAS

D = dt.date
AS_OF = D(2021, 10, 15)
LOADED = dt.datetime(2021, 9, 1, tzinfo=dt.timezone.utc)

REGISTER = [
    ("Alder Creek Recovery", "F2a", "Alder", 38),
    ("Birch Hill Transfer", "F2b", "Birch", 36),
    ("Cobalt Disposal LLC", "F2c", "Cobalt", 37),
    ("Harbor Recycling", "F2d", "Harbor", 39),
    ("Juniper Road Transfer", "F2e", "Juniper", 40),
    ("Kestrel Station", "F2f", "Kestrel", 41),
    ("Larch Resources", "F2g", "Larch", 43),
]

DELIVERIES = [
    # id, year, month, entity, material, origin, tons; 999 must never reach the ledger
    (1, 2015, 6, "Metro Central", "Wet MSW", "In-district", 999.0),       # before the floor
    (2, 2020, 7, "Metro Central", "Wet MSW", "In-district", 100.0),
    (3, 2020, 10, "Metro Central", "Wet MSW", "In-district", 90.0),
    (4, 2021, 7, "Metro Central", "Wet MSW", "In-district", 110.0),
    (5, 2021, 7, "Metro Central", "Wet MSW", "Out-of-district", 10.0),    # generation only
    (6, 2021, 7, "Harbor Recycling", "Dry residual", "In-district", 40.0),
    (7, 2021, 7, "Metro South", "Inert", "In-district", 999.0),           # material out of scope
    (8, 2021, 10, "Metro Central", "Wet MSW", "In-district", 999.0),      # open month
]

FEES = [
    (11, D(2021, 7, 1), "Harbor Recycling", "Full ET", "Other Revenue Wastes", 7.0),
    (12, D(2021, 7, 1), "Metro South", "Tonnage Fee", "Clean wood", 5.0),
    (13, D(2021, 7, 1), "Metro Central", "Transaction Fee", "Load Staff", 30.0),
    (14, D(2021, 8, 1), "Harbor Recycling", "EF", "MSW", 12.0),
]

VINTAGES = [
    (1, "Fall 2019", D(2019, 10, 1)),      # governs FY2021
    (2, "Annual 2020", D(2020, 10, 1)),    # governs FY2022
    (3, "Spring 2020", D(2020, 4, 1)),     # does not qualify
]

FORECASTS = [
    (1, D(2020, 7, 1), 1, 95.0),
    (1, D(2021, 7, 1), 1, 999.0),    # outside the window
    (2, D(2021, 7, 1), 1, 125.0),
    (2, D(2022, 6, 1), 30, 50.0),    # last day of the window
    (2, D(2022, 6, 15), 30, 999.0),  # after the window's last day
    (3, D(2021, 7, 1), 1, 999.0),    # edition does not qualify
    (2, D(2021, 7, 1), 44, 999.0),   # unmapped code
]


def frames(spark, deliveries=None, fees=None, vintages=None, forecasts=None, register=None):
    d = [r + (LOADED,) for r in (deliveries if deliveries is not None else DELIVERIES)]
    f = [r + (LOADED,) for r in (fees if fees is not None else FEES)]
    return (
        spark.createDataFrame(d, SCHEMAS["deliveries"]),
        spark.createDataFrame(f, SCHEMAS["fees"]),
        spark.createDataFrame(vintages if vintages is not None else VINTAGES, SCHEMAS["vintages"]),
        spark.createDataFrame(forecasts if forecasts is not None else FORECASTS, SCHEMAS["forecasts"]),
        spark.createDataFrame(register if register is not None else REGISTER, SCHEMAS["facility_register"]),
    )
