import json
import uuid
from datetime import date, datetime

import pytest

from cropsky.cli import find_jobs, main
from cropsky.operators.catalog import flatten_catalog
from cropsky.sources.sql_tables import DatabaseTable
from cropsky.sources.stored import read_published
from cropsky.sources.us_catalog import build_catalog_tables
from tests.awkward import box, npz
from tests.comparing import assert_rows


def test_lists_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(find_jobs())


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "heat_patches", "--data", "anywhere", "--strict"])
    assert "heat_patches does not take: strict" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("", "needs --work-dir"),
        ("--work-dir work --jdbc-url jdbc:any", "say with --sql"),
    ],
)
def test_rejects_missing_or_ambiguous_table_destination(capsys, options, complaint):
    with pytest.raises(SystemExit):
        main(f"run yearly_weather_run --data anywhere {options}".split())
    assert complaint in capsys.readouterr().err


def test_builtin_catalog_has_34_entries_in_24_states(spark):
    entries = flatten_catalog(build_catalog_tables(spark)["crop_regions"]).collect()
    assert (len(entries), len({entry.sub_location for entry in entries})) == (34, 24)


def test_import_and_run_load_fact_table_end_to_end(spark, database_url, tmp_path):
    grids_dir, regions_dir, data_dir, output_dir = (
        tmp_path / name for name in ("grids", "regions", "data", "out")
    )
    grids_dir.mkdir()
    regions_dir.mkdir()
    # The readings and the region boundary are synthetic.
    july = date(2024, 7, 1)
    (grids_dir / "tmax.2024.npz").write_bytes(
        npz("tmax", july, [34, 38], [38.25], [260.25, 260.75])
    )
    kansas = {
        "location": "US",
        "sub_location": "Kansas",
        "coordinates": box(38, -100, 39, -99),
    }
    (regions_dir / "crop_regions_US.json").write_text(json.dumps([kansas]))

    main(
        f"import --data {data_dir} --grid-files {grids_dir} --region-files {regions_dir}".split()
    )
    options = f"--countries US --run-time 2025-02-01T08:00 --output {output_dir} --work-dir {tmp_path}"
    jdbc_options = f"--sql rebuild --jdbc-url {database_url}"
    main(f"run yearly_weather_run --data {data_dir} {options} {jdbc_options}".split())

    values = {"TMAX": 36, "HI33": 2 / 9, "HI35": 1 / 9, "HI40": 0}
    entry = ("US", "Kansas", "", "HRW")
    run_time = datetime(2025, 2, 1, 8)
    expected = [(run_time, july, code, *entry, value) for code, value in values.items()]
    assert_rows(read_published(spark, str(output_dir)).drop("id"), expected)
    assert_rows(DatabaseTable(spark, database_url).read(), expected)
