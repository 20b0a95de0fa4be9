"""Column names and types for the monthly source files and the bronze table."""

from __future__ import annotations

from typing import NamedTuple


class RawField(NamedTuple):
    """A column definition for the monthly source files."""

    name: str
    type: str
    publisher_name: str


# The 31 raw columns in their standard order, each with its name in the publisher's full 109-field layout.
RAW_FIELDS = (
    RawField("YEAR", "int", "Year"),
    RawField("MONTH", "int", "Month"),
    RawField("DAY_OF_MONTH", "int", "DayofMonth"),
    RawField("OP_UNIQUE_CARRIER", "string", "Reporting_Airline"),
    RawField("TAIL_NUM", "string", "Tail_Number"),
    RawField("OP_CARRIER_FL_NUM", "int", "Flight_Number_Reporting_Airline"),
    RawField("ORIGIN_AIRPORT_ID", "bigint", "OriginAirportID"),
    RawField("ORIGIN", "string", "Origin"),
    RawField("ORIGIN_CITY_NAME", "string", "OriginCityName"),
    RawField("DEST_AIRPORT_ID", "bigint", "DestAirportID"),
    RawField("DEST", "string", "Dest"),
    RawField("DEST_CITY_NAME", "string", "DestCityName"),
    RawField("CRS_DEP_TIME", "int", "CRSDepTime"),
    RawField("DEP_TIME", "double", "DepTime"),
    RawField("DEP_DELAY_NEW", "double", "DepDelayMinutes"),
    RawField("TAXI_OUT", "double", "TaxiOut"),
    RawField("TAXI_IN", "double", "TaxiIn"),
    RawField("CRS_ARR_TIME", "int", "CRSArrTime"),
    RawField("ARR_TIME", "double", "ArrTime"),
    RawField("ARR_DELAY_NEW", "double", "ArrDelayMinutes"),
    RawField("CANCELLED", "double", "Cancelled"),
    RawField("CANCELLATION_CODE", "string", "CancellationCode"),
    RawField("DIVERTED", "double", "Diverted"),
    RawField("CRS_ELAPSED_TIME", "double", "CRSElapsedTime"),
    RawField("ACTUAL_ELAPSED_TIME", "double", "ActualElapsedTime"),
    RawField("DISTANCE", "double", "Distance"),
    RawField("CARRIER_DELAY", "double", "CarrierDelay"),
    RawField("WEATHER_DELAY", "double", "WeatherDelay"),
    RawField("NAS_DELAY", "double", "NASDelay"),
    RawField("SECURITY_DELAY", "double", "SecurityDelay"),
    RawField("LATE_AIRCRAFT_DELAY", "double", "LateAircraftDelay"),
)

# Raw column names are uppercase in source files and the bronze table, and lowercase in the typed tables.
RAW_TYPES = {field.name: field.type for field in RAW_FIELDS}
RAW_COLUMNS = tuple(RAW_TYPES)
FLIGHT_COLUMNS = tuple(name.lower() for name in RAW_COLUMNS)

PUBLISHER_ALIASES = tuple((field.publisher_name, field.name) for field in RAW_FIELDS)

# Raw columns required to derive dates, filter by scope, sort and label records.
REQUIRED_COLUMNS = (
    "YEAR",
    "MONTH",
    "DAY_OF_MONTH",
    "ORIGIN",
    "DEST",
    "ARR_DELAY_NEW",
    "CRS_DEP_TIME",
    "CRS_ARR_TIME",
)

# Columns that the bronze table adds to the raw schema.
DERIVED_COLUMNS = (
    "FlightDate",
    "year_month",
    "sort_time",
    "is_delayed_15",
    "DayOfWeek",
    "IsWeekend",
    "IsPublicHoliday",
)
LINEAGE_COLUMNS = ("source_file", "processing_timestamp")
OTHER_FIELDS = "other_fields"

# Deterministic bronze columns: they depend only on the input, not on processing time.
BRONZE_COLUMNS = (*RAW_COLUMNS, "source_file", *DERIVED_COLUMNS)

FLIGHT_KEY = (
    "year",
    "month",
    "day_of_month",
    "op_unique_carrier",
    "op_carrier_fl_num",
    "origin",
)
SERVICE_KEY = ("op_unique_carrier", "op_carrier_fl_num", "origin", "dest")
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
