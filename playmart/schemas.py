"""Column types of the seven warehouse tables and of the quarantine tables.

All columns are nullable and no key is enforced: the declared keys below are
documentation for data-quality reports, not constraints.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "SMALLINT": ShortType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}
_DECIMAL = re.compile(r"^DECIMAL\((\d+),(\d+)\)$")


def struct(ddl: str) -> StructType:
    """A StructType from 'name TYPE, ...' (the flat types used here); every
    column nullable. Works without a Spark session."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        type_name = type_name.strip().upper()
        m = _DECIMAL.match(type_name)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


# Staging table of log records, in the column order the path mapping fills.
STAGING_EVENTS = struct(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DECIMAL(10,5), level STRING, location STRING, method STRING, "
    "page STRING, registration BIGINT, sessionId INT, song STRING, status INT, ts BIGINT, "
    "userAgent STRING, userId INT"
)

# Staging table of song metadata records.
STAGING_SONGS = struct(
    "num_songs INT, artist_id STRING, artist_location STRING, artist_latitude STRING, "
    "artist_longitude STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration DECIMAL(18,0), year SMALLINT"
)

FCT_SONGPLAYS = struct(
    "songplay_id STRING, start_time TIMESTAMP_NTZ, user_id INT, level STRING, song_id STRING, "
    "artist_id STRING, session_id INT, location STRING, user_agent STRING"
)

DIM_USERS = struct(
    "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING"
)

DIM_SONGS = struct(
    "song_id STRING, title STRING, artist_id STRING, year INT, duration DECIMAL(18,0)"
)

DIM_ARTISTS = struct(
    "artist_id STRING, artist_name STRING, artist_location STRING, artist_latitude STRING, "
    "artist_longitude STRING"
)

DIM_TIME = struct(
    "start_time TIMESTAMP_NTZ, hour SMALLINT, day SMALLINT, week SMALLINT, month SMALLINT, "
    "year SMALLINT, weekday SMALLINT"
)

# Rejected raw input, kept for inspection instead of failing a load.
QUARANTINE_LOG_LINES = struct(
    "file_path STRING, line_no BIGINT, reason STRING, line STRING"
)
QUARANTINE_SONG_DOCS = struct("file_path STRING, reason STRING, body STRING")

# The seven warehouse tables in the order they are created and audited.
WAREHOUSE_TABLES: dict[str, StructType] = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "fct_songplays": FCT_SONGPLAYS,
    "dim_users": DIM_USERS,
    "dim_songs": DIM_SONGS,
    "dim_artists": DIM_ARTISTS,
    "dim_time": DIM_TIME,
}

# Declared (not enforced) single-column keys of the star tables.
DECLARED_KEYS: dict[str, str] = {
    "fct_songplays": "songplay_id",
    "dim_users": "user_id",
    "dim_songs": "song_id",
    "dim_artists": "artist_id",
}


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
