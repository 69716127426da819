"""The KPI catalogue: accounts, label rules, forecast crosswalk and display order.

These values define the reporting hierarchy and must match the labels the
dashboard shows, so they are stated here as plain data. Facility series
(``F2a`` to ``F2g``) are not listed: they come from the facility register.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Actuals before this date are not reported.
HISTORY_FLOOR = _dt.date(2015, 7, 1)
# Default reporting day and the dashboard's default year selection.
DEFAULT_AS_OF = _dt.date(2024, 6, 20)
DEFAULT_YEAR = "FY2024"
FY_START_MONTH = 7

# The six KPI accounts, in display order.
WASTE_GENERATION = "Waste Generation"
FEE_AND_TAX = "Fee and Tax"
METRO_TONNAGE = "Metro Tonnage"
METRO_LOADS = "Metro Loads"
WET_ALLOCATION = "Wet Allocation"
COM_ENHANCEMENT = "Com Enhancement"
ACCOUNT_ORDER = [WASTE_GENERATION, FEE_AND_TAX, METRO_TONNAGE, METRO_LOADS, WET_ALLOCATION, COM_ENHANCEMENT]
# Group labels in display order.
GROUP_ORDER = ["Wet", "Dry", "Central", "South", "Metro", "Private"]
# Series labels in display order; the facility labels (ordered by series id) go before "Special".
SERIES_ORDER_HEAD = [
    "Central", "South", "Metro", "Private", "MSW", "Res Organics", "Com Organics",
    "Clean wood", "Yard debris", "Staffed", "Automated", "Minimum",
]
SERIES_ORDER_TAIL = ["Special"]
UNLISTED_SORT = 99

# The two public sites.
METRO_CENTRAL = "Metro Central"
METRO_SOUTH = "Metro South"

# Delivery materials in scope of waste generation.
SCOPE_MATERIALS = ["Wet MSW", "Dry MSW", "Dry residual"]
KNOWN_ORIGINS = ["In-district", "Out-of-district"]
# Fee rate types that feed an account, and the full list of spellings used in reports.
FEE_RATE_TYPES = ["Full ET", "Tonnage Fee", "Transaction Fee", "Minimum Fee", "EF"]
REPORTED_RATE_TYPES = ["Full ET", "Tonnage Fee", "Transaction Fee", "Minimum Fee", "EF", "Reduced ET"]
# Tonnage-fee revenue types and the letter of their series id.
TONNAGE_TYPES = [("MSW", "a"), ("Res Organics", "b"), ("Com Organics", "c"), ("Clean wood", "d"), ("Yard debris", "e")]
# Revenue types South reports under its own tonnage series (yard debris falls into C2e).
SOUTH_TONNAGE_TYPES = ["MSW", "Res Organics", "Com Organics", "Clean wood"]
SPECIAL_REVENUE = "Other Revenue Wastes"

# Forecast crosswalk: integer series code -> (account, series id, group, series).
# A code may feed several accounts; facility codes are added from the register.
FORECAST_CROSSWALK = [
    (1, WASTE_GENERATION, "A1a", "Wet", "Central"),
    (15, WASTE_GENERATION, "A1b", "Wet", "South"),
    (29, WASTE_GENERATION, "A1c", "Wet", "Private"),
    (2, WASTE_GENERATION, "A2a", "Dry", "Central"),
    (16, WASTE_GENERATION, "A2b", "Dry", "South"),
    (30, WASTE_GENERATION, "A2c", "Dry", "Private"),
    (1, FEE_AND_TAX, "B1a", "Central", "MSW"),
    (2, FEE_AND_TAX, "B1a", "Central", "MSW"),
    (15, FEE_AND_TAX, "B2a", "South", "MSW"),
    (16, FEE_AND_TAX, "B2a", "South", "MSW"),
    (31, FEE_AND_TAX, "B3a", "Private", "MSW"),
    (32, FEE_AND_TAX, "B3b", "Private", "Special"),
    (1, METRO_TONNAGE, "C1a", "Central", "MSW"),
    (2, METRO_TONNAGE, "C1a", "Central", "MSW"),
    (5, METRO_TONNAGE, "C1b", "Central", "Res Organics"),
    (6, METRO_TONNAGE, "C1c", "Central", "Com Organics"),
    (3, METRO_TONNAGE, "C1d", "Central", "Clean wood"),
    (4, METRO_TONNAGE, "C1e", "Central", "Yard debris"),
    (15, METRO_TONNAGE, "C2a", "South", "MSW"),
    (16, METRO_TONNAGE, "C2a", "South", "MSW"),
    (19, METRO_TONNAGE, "C2b", "South", "Res Organics"),
    (20, METRO_TONNAGE, "C2c", "South", "Com Organics"),
    (17, METRO_TONNAGE, "C2d", "South", "Clean wood"),
    (18, METRO_TONNAGE, "C2e", "South", "Yard debris"),
    (7, METRO_LOADS, "D1a", "Central", "Staffed"),
    (8, METRO_LOADS, "D1b", "Central", "Automated"),
    (9, METRO_LOADS, "D1c", "Central", "Minimum"),
    (21, METRO_LOADS, "D2a", "South", "Staffed"),
    (22, METRO_LOADS, "D2b", "South", "Automated"),
    (23, METRO_LOADS, "D2c", "South", "Minimum"),
    (1, WET_ALLOCATION, "E1a", "Metro", "Central"),
    (15, WET_ALLOCATION, "E1b", "Metro", "South"),
    (45, WET_ALLOCATION, "E2a", "Private", "Total"),
    (1, COM_ENHANCEMENT, "F1a", "Metro", "Central"),
    (2, COM_ENHANCEMENT, "F1a", "Metro", "Central"),
    (3, COM_ENHANCEMENT, "F1a", "Metro", "Central"),
    (4, COM_ENHANCEMENT, "F1a", "Metro", "Central"),
    (5, COM_ENHANCEMENT, "F1a", "Metro", "Central"),
    (6, COM_ENHANCEMENT, "F1a", "Metro", "Central"),
    (15, COM_ENHANCEMENT, "F1b", "Metro", "South"),
    (16, COM_ENHANCEMENT, "F1b", "Metro", "South"),
    (17, COM_ENHANCEMENT, "F1b", "Metro", "South"),
    (18, COM_ENHANCEMENT, "F1b", "Metro", "South"),
    (19, COM_ENHANCEMENT, "F1b", "Metro", "South"),
    (20, COM_ENHANCEMENT, "F1b", "Metro", "South"),
]

CROSSWALK_SCHEMA = T.StructType([
    T.StructField("series_code", T.LongType(), False),
    T.StructField("account", T.StringType(), False),
    T.StructField("series_id", T.StringType(), True),
    T.StructField("series_group", T.StringType(), True),
    T.StructField("series", T.StringType(), True),
])


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def constant_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small table of literal rows, planned as a local relation whose size the planner knows."""
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    names = ", ".join(f.name for f in schema.fields)
    casts = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({names})")


def crosswalk(spark: SparkSession, register: DataFrame) -> DataFrame:
    """Code-to-series map: the fixed list plus one row per registered facility."""
    fixed = constant_table(spark, FORECAST_CROSSWALK, CROSSWALK_SCHEMA)
    facilities = register.select(
        F.col("forecast_code").cast("long").alias("series_code"),
        F.lit(COM_ENHANCEMENT).alias("account"),
        F.col("series_id"),
        F.lit("Private").alias("series_group"),
        F.col("series_label").alias("series"),
    ).where(F.col("series_code").isNotNull())
    return fixed.unionByName(facilities)
