"""Declared schemas of the input tables and of the enriched table.

Inputs are never type-inferred: every reader conforms what it finds to these
schemas, so a drifted header or a stray text value cannot change a type.
"""

from pyspark.sql import types as T

OLDER_EXTRACT = "crime_reports_2010_2019"
NEWER_EXTRACT = "crime_reports_2020_on"
GEOCODES = "geocodes"
INCOMES = "incomes"
STATIONS = "stations"

EXTRACTS = (OLDER_EXTRACT, NEWER_EXTRACT)
INPUT_TABLES = (OLDER_EXTRACT, NEWER_EXTRACT, GEOCODES, INCOMES, STATIONS)


def _schema(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_I, _L, _D, _S, _DT = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(), T.DateType()

# One report as delivered; dates are still raw text.
REPORT_SCHEMA = _schema([
    ("incident_id", _L),
    ("date_reported", _S),
    ("date_occurred", _S),
    ("time_occurred", _I),
    ("area", _I),
    ("area_name", _S),
    ("reporting_district", _I),
    ("offense_part", _I),
    ("offense_code", _I),
    ("offense_desc", _S),
    ("mo_codes", _S),
    ("victim_age", _I),
    ("victim_sex", _S),
    ("victim_descent", _S),
    ("premise_code", _I),
    ("premise_desc", _S),
    ("weapon_code", _I),
    ("weapon_desc", _S),
    ("status", _S),
    ("status_desc", _S),
    ("offense_code_1", _I),
    ("offense_code_2", _I),
    ("offense_code_3", _I),
    ("offense_code_4", _I),
    ("location", _S),
    ("cross_street", _S),
    ("lat", _D),
    ("lon", _D),
])

GEOCODE_SCHEMA = _schema([("lat", _D), ("lon", _D), ("zip_code", _S)])

INCOME_SCHEMA = _schema([("income_zip", _I), ("community", _S), ("median_income_text", _S)])

STATION_SCHEMA = _schema([
    ("station_lon", _D),
    ("station_lat", _D),
    ("station_id", _I),
    ("division", _S),
    ("station_address", _S),
    ("precinct", _I),
])

SCHEMAS = {
    OLDER_EXTRACT: REPORT_SCHEMA,
    NEWER_EXTRACT: REPORT_SCHEMA,
    GEOCODES: GEOCODE_SCHEMA,
    INCOMES: INCOME_SCHEMA,
    STATIONS: STATION_SCHEMA,
}

REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)
DATE_COLUMNS = ("date_reported", "date_occurred")

# The enriched table: report columns with typed dates, then the lookups.
ENRICHED_SCHEMA = T.StructType(
    [T.StructField(f.name, _DT if f.name in DATE_COLUMNS else f.dataType, True)
     for f in REPORT_SCHEMA.fields]
    + [T.StructField("zip_code", _S, True),
       T.StructField("community", _S, True),
       T.StructField("median_income_text", _S, True)]
)
ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_SCHEMA.fields)

# Header names of the original public deliveries, per table, mapped to ours.
# Older report extracts carry a trailing space after AREA; names are trimmed
# before this lookup.
LEGACY_HEADERS = {
    "reports": {
        "DR_NO": "incident_id", "Date Rptd": "date_reported", "DATE OCC": "date_occurred",
        "TIME OCC": "time_occurred", "AREA": "area", "AREA NAME": "area_name",
        "Rpt Dist No": "reporting_district", "Part 1-2": "offense_part",
        "Crm Cd": "offense_code", "Crm Cd Desc": "offense_desc", "Mocodes": "mo_codes",
        "Vict Age": "victim_age", "Vict Sex": "victim_sex", "Vict Descent": "victim_descent",
        "Premis Cd": "premise_code", "Premis Desc": "premise_desc",
        "Weapon Used Cd": "weapon_code", "Weapon Desc": "weapon_desc", "Status": "status",
        "Status Desc": "status_desc", "Crm Cd 1": "offense_code_1", "Crm Cd 2": "offense_code_2",
        "Crm Cd 3": "offense_code_3", "Crm Cd 4": "offense_code_4", "LOCATION": "location",
        "Cross Street": "cross_street", "LAT": "lat", "LON": "lon",
    },
    "geocodes": {"LAT": "lat", "LON": "lon", "ZIPcode": "zip_code"},
    "incomes": {"Zip Code": "income_zip", "Community": "community",
                "Estimated Median Income": "median_income_text"},
    "stations": {"X": "station_lon", "Y": "station_lat", "FID": "station_id",
                 "DIVISION": "division", "LOCATION": "station_address", "PREC": "precinct"},
}

LEGACY_HEADERS_BY_TABLE = {
    OLDER_EXTRACT: LEGACY_HEADERS["reports"],
    NEWER_EXTRACT: LEGACY_HEADERS["reports"],
    GEOCODES: LEGACY_HEADERS["geocodes"],
    INCOMES: LEGACY_HEADERS["incomes"],
    STATIONS: LEGACY_HEADERS["stations"],
}
