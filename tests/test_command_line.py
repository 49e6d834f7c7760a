"""Test that the CLI runs jobs by name and forwards their options."""

import pytest

from pathcredit.cli import main


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "Credit each channel in proportion" in " ".join(
        capsys.readouterr().out.split()
    )


def test_job_accepts_options_and_writes_output(spark, empty_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("pathcredit.cli.build_session", lambda cores: spark)
    output_dir = tmp_path / "result"
    warehouse_dir = tmp_path / "tables"
    options = ["--budget=250", f"--warehouse={warehouse_dir}", f"--output={output_dir}"]
    main(["ad_spend_insert", empty_dir, *options])
    assert {row[1] for row in spark.read.parquet(str(output_dir)).collect()} == {250}
    assert spark.table("attribution.gold_ad_spend").count() == 1
    assert (warehouse_dir / "gold_ad_spend").is_dir()
