"""Schemas and column lists shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# One raw flight record as delivered by the flight-status API: every leaf the
# jobs use is read as text so that all coercion happens in one place (Silver).
RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", S),
        T.StructField("flight_status", S),
        T.StructField("airline", T.StructType([T.StructField(f, S) for f in ("name", "iata", "icao")])),
        T.StructField("flight", T.StructType([T.StructField(f, S) for f in ("number", "iata", "icao")])),
        T.StructField("aircraft", T.StructType([T.StructField(f, S) for f in ("registration", "iata")])),
        T.StructField(
            "departure",
            T.StructType(
                [T.StructField(f, S) for f in ("airport", "iata", "icao", "terminal", "gate", "delay", "scheduled", "actual")]
            ),
        ),
        T.StructField(
            "arrival",
            T.StructType(
                [
                    T.StructField(f, S)
                    for f in ("airport", "iata", "icao", "terminal", "gate", "baggage", "delay", "scheduled", "actual")
                ]
            ),
        ),
    ]
)

# The 27 flat fields of a flight record, in Silver column order, with the nested
# path each one comes from.
RAW_FIELD_PATHS = [
    ("flight_date", "flight_date"),
    ("flight_status", "flight_status"),
    ("airline_name", "airline.name"),
    ("airline_iata", "airline.iata"),
    ("airline_icao", "airline.icao"),
    ("flight_number", "flight.number"),
    ("flight_iata", "flight.iata"),
    ("flight_icao", "flight.icao"),
    ("aircraft_registration", "aircraft.registration"),
    ("aircraft_iata", "aircraft.iata"),
    ("dep_airport", "departure.airport"),
    ("dep_iata", "departure.iata"),
    ("dep_icao", "departure.icao"),
    ("dep_terminal", "departure.terminal"),
    ("dep_gate", "departure.gate"),
    ("dep_delay", "departure.delay"),
    ("dep_scheduled", "departure.scheduled"),
    ("dep_actual", "departure.actual"),
    ("arr_airport", "arrival.airport"),
    ("arr_iata", "arrival.iata"),
    ("arr_icao", "arrival.icao"),
    ("arr_terminal", "arrival.terminal"),
    ("arr_gate", "arrival.gate"),
    ("arr_baggage", "arrival.baggage"),
    ("arr_delay", "arrival.delay"),
    ("arr_scheduled", "arrival.scheduled"),
    ("arr_actual", "arrival.actual"),
]
RAW_FIELDS = [name for name, _ in RAW_FIELD_PATHS]

# Fields that must be present for a record to enter Silver.
REQUIRED_FIELDS = ["flight_date", "flight_iata", "dep_iata", "arr_iata"]
# A flight event: re-polls of one flight share these raw texts.
BUSINESS_KEY = ["flight_date", "flight_iata", "dep_scheduled"]

TIME_FIELDS = ["dep_scheduled", "dep_actual", "arr_scheduled", "arr_actual"]
DELAY_FIELDS = ["dep_delay", "arr_delay"]

SILVER_TYPES: dict[str, T.DataType] = {name: S for name in RAW_FIELDS}
SILVER_TYPES.update({"flight_date": T.DateType(), "dep_delay": T.IntegerType(), "arr_delay": T.IntegerType()})
SILVER_TYPES.update({name: T.TimestampType() for name in TIME_FIELDS})

SILVER_SCHEMA = T.StructType(
    [T.StructField("src_file", S), T.StructField("src_pos", T.IntegerType())]
    + [T.StructField(name, SILVER_TYPES[name]) for name in RAW_FIELDS]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# The analysed departure airports, in report order.
ANALYSED_AIRPORTS = ["JFK", "LGA", "ISP"]
