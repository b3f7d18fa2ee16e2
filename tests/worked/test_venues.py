from perkmill.venues import queries

# Geohash cell s000 starts at latitude and longitude 0 and spans about 0.18 by 0.35 degrees.
READINGS = [
    *[(0.0, 0.0, None, 10.0, "2025-09-01")] * 2,
    (0.0, 0.0, None, 20.0, "2025-09-01"),
    (0.0, 0.0, None, 21.0, "2025-09-04"),
    (0.0, 0.0, None, float("nan"), "2025-09-02"),
    (0.0, 0.0, None, 5.0, "2025-09-31"),
    (-999.0, 0.0, None, 5.0, "2025-09-02"),
]
CITIES = [
    {"kind": "city", "code": "Zero", "match_rank": 2, "lat": 0.0, "lng": 0.0},
    {"kind": "city", "code": "Zero", "match_rank": 3, "lat": 50.0, "lng": 50.0},
]


def test_fills_missing_coordinates_independently(run):
    venues = [(1, "A", "X", None, None)] * 2 + [(2, "A", None, 95.0, None)]
    venues += [(3, "A", "X", 0.0, 0.0), (4, "A", "X", 90.0, 180.0)]
    assert run(queries.geo_fill_default, restaurants=venues) == [
        *[(1, "X", 40.7306, -73.9352, True, "dr5r")] * 2,
        (2, None, 95, -73.9352, True, None),
        (3, "X", 0, 0, False, "s000"),
        (4, "X", 90, 180, False, "zzzz"),
    ]


def test_quality_counts_show_join_preserves_venue_row_count(run):
    venues = [(1, "A", "Zero", 33.0, None)] * 2 + [(2, "A", "ZERO", None, 1.0)]
    venues += [(3, "A", "Zero", 95.0, 0.0), (4, "A", "Zero", 50.0, 50.0)]
    tables = {"restaurants": venues, "weather": READINGS, "lookup_entries": CITIES}
    assert run(queries.geo_quality_counts, **tables) == [
        (5, 3, 5, 1, 1, 0, 2, 2, 2 * 6 + 3)
    ]


def test_flags_venues_over_50_km_from_city_as_misplaced(run):
    # A degree of latitude is 111.2 km.
    venues = [(1, "A", "Zero", 0.44, 0.0), *[(2, "A", "Zero", 0.46, 0.0)] * 2]
    venues += [(3, "A", "Elsewhere", 9.0, 9.0), (4, "A", "Zero", None, 9.0)]
    tables = {"restaurants": venues, "lookup_entries": CITIES}
    assert run(queries.geo_misplaced_venues, "id", "round(distance_km)", **tables) == [
        (2, 51)
    ]


def test_cell_rollup_aggregates_each_geohash_prefix(run):
    venues = [(1, "A", "X", 0.0, 0.0)] * 2 + [
        (1, "A", "X", 90.0, 180.0),
        (2, "A", "X", None, 0.0),
    ]
    assert run(queries.geo_cell_rollup, restaurants=venues, weather=READINGS) == [
        *[("s00000"[:length], length, 1, 1, 3, 17) for length in range(1, 7)],
        *[("z" * length, length, 1, 0, 0, None) for length in range(1, 7)],
    ]


def test_trailing_average_covers_previous_7_days_with_equal_weights(run):
    later_readings = [
        (0.1, 0.1, None, 0.0, "2025-09-08"),
        (0.1, 0.1, None, 1.0, "2025-09-09"),
    ]
    assert run(queries.weather_cell_days, weather=READINGS + later_readings) == [
        ("s000", "2025-09-01", 2, 10, 20, 15, 0, None),
        ("s000", "2025-09-04", 1, 21, 21, 21, 1, 15),
        ("s000", "2025-09-08", 1, 0, 0, 0, 2, 18),
        ("s000", "2025-09-09", 1, 1, 1, 1, 2, 10.5),
    ]


def test_gap_fill_uses_linear_interpolation(run):
    assert run(queries.weather_gap_fill, weather=READINGS) == [
        (0, 0, "2025-09-01", 15, False),
        (0, 0, "2025-09-02", 17, True),
        (0, 0, "2025-09-03", 19, True),
        (0, 0, "2025-09-04", 21, False),
    ]


def test_franchise_average_weights_sites_equally(run):
    venues = [(1, "A", "X", 0.0, 0.0), (1, "A", "Y", 0.0, 0.0), (2, "A", "X", 0.1, 0.1)]
    venues += [(3, "A", "X", 50.0, 50.0), (4, None, "X", 0.0, 0.0)]
    weather = [*READINGS, (50.0, 50.0, None, 0.0, "2025-09-01")]
    assert run(queries.franchise_weather_days, restaurants=venues, weather=weather) == [
        ("A", "2025-09-01", 3, 10, 0, 15),
        ("A", "2025-09-04", 2, 21, 21, 21),
    ]
