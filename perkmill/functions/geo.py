"""Coordinate validation, geohash encoding and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def valid_coordinates(lat: str = "lat", lng: str = "lng") -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return F.expr(f"({lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180) IS TRUE")


def geohash(lat: str, lng: str, length: int) -> Column:
    """Encode a location as a standard geohash, or null if its coordinates are invalid.

    Cells include their lower bounds, and latitude 90 and longitude 180 fall in the last cell.
    """
    if not 1 <= length <= 12:
        raise ValueError(f"a geohash has 1 to 12 characters, not {length}")
    remaining_bits = {"lng": (5 * length + 1) // 2, "lat": 5 * length // 2}
    bin_indices = {
        "lng": _bin_index_sql(lng, 180, remaining_bits["lng"]),
        "lat": _bin_index_sql(lat, 90, remaining_bits["lat"]),
    }

    def consume_bits(axis: str, num_bits: int) -> str:
        remaining_bits[axis] -= num_bits
        return f"(shiftright({bin_indices[axis]}, {remaining_bits[axis]}) & {2**num_bits - 1})"

    char_exprs = []
    for position in range(length):
        row_axis, column_axis = ("lat", "lng") if position % 2 else ("lng", "lat")
        index_sql = f"CAST({consume_bits(row_axis, 3)} * 4 + {consume_bits(column_axis, 2)} AS int)"
        char_exprs.append(f"substr('{_build_digit_grid()}', {index_sql} + 1, 1)")
    return F.when(
        valid_coordinates(lat, lng), F.expr(f"concat({', '.join(char_exprs)})")
    )


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    return F.expr(
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(IF({haversine} > 1, 1, {haversine})))"
    )


def _bin_index_sql(degrees: str, bound: int, bits: int) -> str:
    """Build SQL for a coordinate's index among ``2**bits`` equal bins from ``-bound`` to ``bound``.

    Floating-point division can round a coordinate just below a bin boundary up into the next bin.
    Boundaries are exactly representable in binary, so multiplying back detects this.
    """
    half_num_bins = 2 ** (bits - 1)
    bin_width = f"{bound / half_num_bins!r}D"
    approx_index = f"floor({degrees} / {bin_width})"
    return f"least({approx_index} - IF({approx_index} * {bin_width} > {degrees}, 1, 0) + {half_num_bins}, {2 * half_num_bins - 1})"


def _build_digit_grid() -> str:
    """Order the alphabet as an 8x4 grid: a digit interleaves three row bits and two column bits."""

    def deinterleave_bits(digit: str) -> tuple[str, str]:
        bits = f"{GEOHASH_ALPHABET.index(digit):05b}"
        return bits[0::2], bits[1::2]

    return "".join(sorted(GEOHASH_ALPHABET, key=deinterleave_bits))
