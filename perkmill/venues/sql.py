"""DuckDB reference SQL that produces the expected results for the venue query tests.

The distance queries compare all pairs of locations, so they are only suitable for test data.
"""


def _geohash(lat: str, lng: str, length: int) -> str:
    """Build geohash SQL: bit ``n`` is bit ``n // 2`` of the longitude (even ``n``) or latitude."""
    lng_index = f"least(floor(({lng} + 180) / 360 * 32768), 32767)::INTEGER"
    lat_index = f"least(floor(({lat} + 90) / 180 * 32768), 32767)::INTEGER"
    bit = f"((if(n % 2 = 0, {lng_index}, {lat_index}) >> (14 - n // 2)) & 1) << (4 - n % 5)"
    digit = f"list_sum([{bit} FOR n IN range(5 * d, 5 * d + 5)])::INTEGER"
    return f"""CASE WHEN abs({lat}) <= 90 AND abs({lng}) <= 180 THEN array_to_string(
        ['0123456789bcdefghjkmnpqrstuvwxyz'[{digit} + 1] FOR d IN range({length})], '') END"""


_DISTANCE = """2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)))"""

PLACED_VENUES = f"""
SELECT *, {_geohash("lat", "lng", 4)} AS geohash FROM restaurants
WHERE abs(lat) <= 90 AND abs(lng) <= 180
"""

USABLE_READINGS = f"""
SELECT DISTINCT *, try_cast(wthr_date AS DATE) AS weather_date, {_geohash("lat", "lng", 4)}
       AS geohash
FROM weather
WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND isfinite(avg_tmpr_c)
  AND try_cast(wthr_date AS DATE)::TEXT = wthr_date
"""

_WEATHER_CELLS = f"SELECT *, {_geohash('lat', 'lng', 4)} AS geohash FROM weather"

_CITIES = """
SELECT * FROM lookup_entries WHERE kind = 'city'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY match_rank) = 1
"""

ENRICHED_VENUES = f"""
WITH repaired AS (
    SELECT id, franchise_name, city, if(r.lat + r.lng IS NULL, g.lat, r.lat) AS latitude,
           if(r.lat + r.lng IS NULL, g.lng, r.lng) AS longitude
    FROM restaurants r
    LEFT JOIN ({_CITIES}) g ON code = city
), latest AS (
    SELECT * FROM ({_WEATHER_CELLS})
    QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY wthr_date DESC, lat DESC, lng DESC,
                                                             avg_tmpr_c DESC, avg_tmpr_f DESC) = 1
)
SELECT * FROM (SELECT *, {_geohash("latitude", "longitude", 4)} AS geohash FROM repaired)
LEFT JOIN latest USING (geohash)
"""

FILLED_VENUES = f"""
SELECT *, {_geohash("latitude", "longitude", 4)} AS geohash
FROM (SELECT id, city, coalesce(lat, 40.7306) AS latitude, coalesce(lng, -73.9352) AS longitude,
             lat IS NULL OR lng IS NULL AS was_filled FROM restaurants)
"""

QUALITY_COUNTS = f"""
SELECT (SELECT count(*) FROM restaurants) AS venue_rows,
       (SELECT count(*) FROM restaurants WHERE lat + lng IS NULL) AS missing_before,
       count(*) AS enriched_rows, count(*) - count(latitude + longitude) AS missing_after,
       count(latitude + longitude) FILTER (abs(latitude) > 90 OR abs(longitude) > 180)
           AS out_of_range,
       count(*) FILTER (len(geohash) != 4) AS bad_cells, count(readings) AS with_weather,
       count(DISTINCT geohash) AS cells,
       coalesce(sum(coalesce(readings, 1)), 0)::BIGINT AS unreduced_rows
FROM ({ENRICHED_VENUES})
LEFT JOIN (SELECT geohash, count(*) AS readings FROM ({_WEATHER_CELLS}) GROUP BY 1) USING (geohash)
"""

MISPLACED_VENUES = f"""
SELECT DISTINCT id, city, a.lat, a.lng, {_DISTANCE} AS distance_km
FROM ({PLACED_VENUES}) a JOIN ({_CITIES}) b ON code = city
WHERE b.lat + b.lng IS NOT NULL AND distance_km > 50
"""

CELL_ROLLUP = f"""
WITH places AS (
    SELECT *, {_geohash("lat", "lng", 6)} AS finest
    FROM (SELECT id, lat, lng, NULL AS degrees FROM ({PLACED_VENUES})
          UNION ALL SELECT NULL, lat, lng, avg_tmpr_c FROM ({USABLE_READINGS}))
)
SELECT left(finest, cell_length) AS geohash, cell_length, count(DISTINCT id) AS venues,
       count(DISTINCT (lat, lng)) FILTER (id IS NULL) AS points, count(degrees) AS readings,
       avg(degrees) AS mean_c
FROM places, range(1, 7) AS lengths (cell_length) GROUP BY ALL
"""

CELL_DAYS = f"""
SELECT *, count(*) OVER week_before AS prior_days, avg(mean_c) OVER week_before AS prior_mean_c
FROM (SELECT geohash, weather_date, count(*) AS readings, min(avg_tmpr_c) AS min_c,
             max(avg_tmpr_c) AS max_c, avg(avg_tmpr_c) AS mean_c
      FROM ({USABLE_READINGS}) GROUP BY ALL)
WINDOW week_before AS (PARTITION BY geohash ORDER BY weather_date
                       RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

FILLED_SERIES = f"""
WITH observed AS (
    SELECT lat, lng, weather_date AS seen, avg(DISTINCT avg_tmpr_c) AS degrees
    FROM ({USABLE_READINGS}) GROUP BY ALL
), days AS (
    SELECT lat, lng, unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE
           AS weather_date
    FROM observed GROUP BY lat, lng
)
SELECT d.*,
       if(a.seen = b.seen, a.degrees,
          a.degrees + (b.degrees - a.degrees) * (weather_date - a.seen) / (b.seen - a.seen))
           AS temperature_c,
       a.seen != b.seen AS interpolated
FROM days d
ASOF JOIN observed a ON a.lat = d.lat AND a.lng = d.lng AND a.seen <= weather_date
ASOF JOIN observed b ON b.lat = d.lat AND b.lng = d.lng AND b.seen >= weather_date
"""

FRANCHISE_WEATHER = f"""
SELECT franchise_name, weather_date, count(*) AS sites, avg(d.mean_c) AS mean_c,
       min(d.mean_c) AS min_c, max(d.mean_c) AS max_c
FROM (SELECT DISTINCT id, franchise_name, lat, lng, geohash FROM ({PLACED_VENUES}))
JOIN ({CELL_DAYS}) d USING (geohash)
WHERE franchise_name IS NOT NULL GROUP BY ALL
"""

_SITES = f"""
SELECT id, lat, lng, min(franchise_name) AS franchise FROM ({PLACED_VENUES}) GROUP BY ALL
"""

NEAREST_WEATHER = f"""
WITH points AS (
    SELECT * FROM ({USABLE_READINGS})
    QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY weather_date DESC,
        avg_tmpr_c DESC) = 1
)
SELECT a.id, a.lat, a.lng, b.lat AS point_lat, b.lng AS point_lng,
       if(b.lat IS NULL, NULL, {_DISTANCE}) AS distance_km, weather_date, avg_tmpr_c
FROM ({_SITES}) a LEFT JOIN points b ON {_DISTANCE} <= 50
QUALIFY row_number() OVER (PARTITION BY a.id, a.lat, a.lng
                           ORDER BY round(distance_km, 9), b.lat, b.lng) = 1
"""

COMPETITORS = f"""
WITH sites AS ({_SITES})
SELECT a.id, a.lat, a.lng, count(*) FILTER (a.franchise = b.franchise) AS own_nearby,
       count(b.id) - own_nearby AS rivals_nearby,
       min({_DISTANCE}) FILTER (b.id IS NOT NULL AND (a.franchise = b.franchise) IS NOT TRUE)
           AS nearest_rival_km
FROM sites a LEFT JOIN sites b ON a.id != b.id AND {_DISTANCE} <= 0.5
GROUP BY a.id, a.lat, a.lng
"""
