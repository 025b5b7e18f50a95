import pytest

from pharmaloom.cli import discover_jobs, main
from tests import catalogues


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_job_runs_on_raw_source_files(spark, tmp_path):
    # Both lines are synthetic; the second is intentionally truncated.
    (tmp_path / "week.txt").write_bytes(catalogues.make_price_line() + b"\r\n1\t2\r\n")
    source_arg = f"--source=price_lines={tmp_path}/week.txt"
    main(
        [
            "clean_tolerant",
            source_arg,
            f"--out-dir={tmp_path}/out",
            f"--save={tmp_path}/clean",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/clean").first().pack_label == "boîte"
    assert spark.read.json(f"{tmp_path}/out/rejects").first().reason == "field_count"


def test_job_options_are_exposed_as_cli_flags(spark, awkward, capsys):
    main(["limit_rows", "--data", awkward.folder, "--n-entries", "2"])
    assert capsys.readouterr().out.count("log-0.json") == 2


@pytest.mark.parametrize("arguments", [[], ["--source", "prices=somewhere"]])
def test_missing_and_unknown_sources_are_usage_errors(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["clean_tolerant", *arguments])
    assert exc_info.value.code == 2
