"""The command-line runner resolves a job and shows or writes its result."""

from __future__ import annotations

import pytest

from granary.__main__ import main


def test_cli_writes_a_job_result(spark, small_dir, scratch, capsys):
    main(["rentals.rentals_monthly_rollup", small_dir, "--rows", "2"])
    assert "start_date_month" in capsys.readouterr().out
    out = f"{scratch}/rollup"
    main(["rentals.rentals_monthly_rollup", small_dir, "--out", out])
    assert spark.read.parquet(out).columns == ["start_date_month", "nb", "nb_days"]


def test_cli_rejects_a_bare_name(small_dir):
    with pytest.raises(SystemExit):
        main(["rentals_monthly_rollup", small_dir])
