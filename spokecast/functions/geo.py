"""Grid cell and distance helpers for coordinates stored as strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

EARTH_RADIUS_METRES = 6_371_000


def parse_millidegrees(text: str) -> Column:
    """Parse a plain decimal coordinate into millidegrees, returning null for any other text.

    Digits after the second decimal place count as one millidegree unless all are zero. Unlike a
    numeric cast, this keeps cell boundaries and range checks exact at any input precision.
    """
    degrees = f"try_cast(substring_index(ltrim('-', {text}), '.', 1) AS INT)"
    hundredths = rf"CAST(rpad(regexp_extract({text}, r'\.(\d\d?)', 1), 2, '0') AS INT)"
    remainder = rf"CAST({text} RLIKE r'\.\d\d0*+[1-9]' AS INT)"
    return expr(rf"""CASE WHEN {text} RLIKE r'^-?\d++(\.\d++)?\z' THEN
            IF(startswith({text}, '-'), -1, 1)
            * ({degrees} * 1000L + {hundredths} * 10 + {remainder})
        END""")


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check that a :func:`parse_millidegrees` position is in range and not the 0, 0 placeholder."""
    return (F.abs(lat) <= 90_000) & (F.abs(lng) <= 180_000) & ((lat != 0) | (lng != 0))


def unit_vector(lat: str, lng: str) -> Column:
    """Convert a position in degrees to an ``x, y, z`` struct on the unit sphere."""
    cos_lat = f"cos(radians({lat}))"
    lng_rad = f"radians({lng})"
    return expr(
        f"struct({cos_lat} * cos({lng_rad}) AS x, {cos_lat} * sin({lng_rad}) AS y, sin(radians({lat})) AS z)"
    )


def chord_length(metres: float) -> float:
    """Convert a great-circle distance to the chord length between :func:`unit_vector` points."""
    return 2 * math.sin(metres / EARTH_RADIUS_METRES / 2)
