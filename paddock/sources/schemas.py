"""Declared schemas of the eight raw racing datasets.

Schemas are applied on read, never inferred: a drop whose files disagree with
the declaration still loads, with bad values read as null (Spark's PERMISSIVE
mode). Column names keep the source's camelCase; the processed layer renames
them to snake_case.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CIRCUITS = _schema(
    ("circuitId", LongType()),
    ("circuitRef", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("alt", IntegerType()),
    ("url", StringType()),
)

RACES = _schema(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("url", StringType()),
)

CONSTRUCTORS = _schema(
    ("constructorId", LongType()),
    ("constructorRef", StringType()),
    ("name", StringType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

DRIVER_NAME = _schema(("forename", StringType()), ("surname", StringType()))

DRIVERS = _schema(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("number", IntegerType()),
    ("code", StringType()),
    ("name", DRIVER_NAME),
    ("dob", DateType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

RESULTS = _schema(
    ("resultId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("grid", IntegerType()),
    ("position", IntegerType()),
    ("positionText", StringType()),
    ("positionOrder", IntegerType()),
    ("points", FloatType()),
    ("laps", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
    ("fastestLap", IntegerType()),
    ("rank", IntegerType()),
    ("fastestLapTime", StringType()),
    ("fastestLapSpeed", FloatType()),
    ("statusId", StringType()),
)

PIT_STOPS = _schema(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("stop", StringType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", IntegerType()),
)

LAP_TIMES = _schema(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("lap", IntegerType()),
    ("position", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
)

QUALIFYING = _schema(
    ("qualifyId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("position", IntegerType()),
    ("q1", StringType()),
    ("q2", StringType()),
    ("q3", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}

DATASETS: tuple[str, ...] = tuple(RAW_SCHEMAS)
