"""Test that malformed CSV records are quarantined or fail the job. The bad records are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from perkmill.sources.files import read_csv
from perkmill.sources.schemas import INPUT_SCHEMAS
from perkmill.venues.intake import VenueIngestion
from tests.support import Crash, crash, collect_tuples

HEADER = "id,franchise_name,city,lat,lng\n"

VALID_RECORDS = {
    '1,"a, ""b""\n\\", é😀 ,-1.5E2,.5': (1, 'a, "b"\n\\', " é😀 ", "-150.0", "0.5"),
    '-2,,"",,""': (-2, None, None, None, None),
    "3,x,y,NaN,-Infinity": (3, "x", "y", "NaN", "-Infinity"),
}
REJECTED_RECORDS = {
    "x7,a,b,1,2": ("bad_id", None, "a", "b", 1.0, 2.0, "x7"),
    "7.5,a,b,?,2": ("bad_id", None, "a", "b", None, 2.0, "7.5"),
    "9223372036854775808,a,b,1,2": (
        "bad_id",
        None,
        "a",
        "b",
        1.0,
        2.0,
        "9223372036854775808",
    ),
    ",a,b,1,2": ("bad_id", None, "a", "b", 1.0, 2.0, None),
    '8,a,b,"48,85",2': ("bad_lat", 8, "a", "b", None, 2.0, "48,85"),
    "9,a,b,48d,n/a": ("bad_lat", 9, "a", "b", None, None, "48d"),
    "10,a,b,, ": ("bad_lng", 10, "a", "b", None, None, " "),
    '11,"two\nlines",b,1,2,extra': ("bad_shape", *[None] * 6),
    "12,a,b,1,2,": ("bad_shape", *[None] * 6),
    "13,a,b,1": ("bad_shape", *[None] * 6),
}


def test_records_are_stored_once_and_rejects_keep_reason_and_raw_text(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        HEADER + "\n".join([*REJECTED_RECORDS, *VALID_RECORDS, *VALID_RECORDS])
    )

    def make_ingestion():
        return VenueIngestion(spark, f"{tmp_path}/venues", f"{tmp_path}/rejects")

    failing_ingestion = make_ingestion()
    ingestion = make_ingestion()
    failing_ingestion.venues.append = crash
    with pytest.raises(Crash):
        failing_ingestion.load(f"{tmp_path}/*.csv", "monday")
    assert ingestion.load(f"{tmp_path}/*.csv", "monday") == (6, 10)
    venues = collect_tuples(
        ingestion.venues.read(), "* EXCEPT (lat, lng)", "string(lat)", "string(lng)"
    )
    assert venues == collect_tuples([*VALID_RECORDS.values()] * 2)
    assert {
        row[-1]: row[:-1]
        for row in collect_tuples(ingestion.rejects.read().drop("file"))
    } == REJECTED_RECORDS
    assert ingestion.records().count() == 16


@pytest.mark.parametrize("record", ["x7,a,b,1,2", '8,a,b,"48,85",2', "12,a,b,1,2,3"])
def test_read_csv_fails_on_malformed_record_despite_column_pruning(
    spark, tmp_path, record
):
    (tmp_path / "export.csv").write_text(HEADER + record)
    for line_breaks in (True, False):
        with pytest.raises(
            SparkRuntimeException, match="malformed CSV record.*export.csv"
        ):
            read_csv(
                spark, str(tmp_path), INPUT_SCHEMAS["restaurants"], line_breaks
            ).count()
