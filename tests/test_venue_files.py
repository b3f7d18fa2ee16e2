"""Test that venue enrichment validates row counts before overwriting and returns the stored data."""

import pytest

from perkmill.session import changed_settings
from perkmill.sources.files import (
    read_csv_with_errors,
    read_csv,
    find_splittable_files,
    write_csv,
)
from perkmill.sources.inputs import input_path, read_input
from perkmill.sources.lookups import Lookups
from perkmill.venues import enrichment
from tests.support import assert_rows_equal, data_dir, collect_tuples


def test_enrichment_returns_stored_output_and_preserves_it_on_failure(
    spark, tmp_path, monkeypatch
):
    input_dir = data_dir("sf0.001")
    export_dir = str(tmp_path / "export")
    output_dir = str(tmp_path / "out")
    write_csv(read_input(spark, input_dir, "restaurants"), export_dir)
    inputs = (
        spark,
        export_dir,
        input_path(input_dir, "weather"),
        Lookups.read(spark, input_dir),
    )
    result = enrichment.enrich_venue_files(*inputs, output_dir)
    assert all(output_dir in path for path in result.inputFiles())
    snapshot = result.toArrow()

    monkeypatch.setattr(
        enrichment, "attach_weather", lambda venues_df, *_: venues_df.union(venues_df)
    )
    with pytest.raises(enrichment.RowCountMismatchError):
        enrichment.enrich_venue_files(*inputs, output_dir, "overwrite")
    assert_rows_equal(spark.read.parquet(output_dir).select(result.columns), snapshot)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_is_split_only_when_multiline_is_disabled(spark, tmp_path, line_breaks):
    (tmp_path / "big.csv").write_text(
        "id,name\n" + "".join(f"{n},x\n" for n in range(2000))
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        df = read_csv(spark, str(tmp_path), "id int", line_breaks)
        assert (df.count(), df.rdd.getNumPartitions() == 1) == (2000, line_breaks)


def test_large_files_are_split_only_when_records_are_unaffected(spark, tmp_path):
    # The malformed and ambiguous records are synthetic.
    base_lines = [
        "id,name",
        *[f'{n},"a, ""b"""' for n in range(900)],
        'x7,5" pipe',
        "1,2,3",
        "8,",
    ]
    exports = {
        "plain file": "\n".join([*base_lines, "", '9,"' + 'long ""' * 5000 + '"']),
        "windows": "\r\n".join([*base_lines, ""]),
        "small": "\n".join(base_lines[:5]),
        "broken line": "\n".join([*base_lines, '9,"two\n10,lines"']),
        "even quotes": "\n".join([*base_lines, '9","two\nlines",5"']),
        "mixed ends": "\n".join([*base_lines, "9,x\r", ""]),
        "blanks": "\n".join([*base_lines, "  ", ""]),
    }
    for name, text in exports.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        splittable_files = find_splittable_files(spark, str(tmp_path))
        assert {path.rpartition("/")[2] for path in splittable_files} == {
            "plain%20file.csv",
            "windows.csv",
        }
        split_df, unsplit_df = (
            read_csv_with_errors(spark, str(tmp_path), "id int", multiline)
            for multiline in (None, True)
        )
        assert collect_tuples(split_df, "id", "name", "_fault.*") == collect_tuples(
            unsplit_df, "id", "name", "_fault.*"
        )
        assert (
            split_df.rdd.getNumPartitions()
            > unsplit_df.rdd.getNumPartitions()
            == len(exports)
        )
