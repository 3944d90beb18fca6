"""The command-line entry point: results written, and a failing status when the gate fires."""

from atalaya.__main__ import main
from conftest import data_dir


def test_writes_result_and_exits_zero(spark, tmp_path):
    out = tmp_path / "kpis"
    assert main(["kpi_by_genre", data_dir("sf0.001"), "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_quality_gate_fails_the_run(spark):
    # The bundled tables' saved counts are larger than the feeds' current counts, so growth fails.
    assert main(["quality_checks", data_dir("sf0.001")]) == 2
