"""Tests for the CLI and the documented examples."""

import re
import runpy
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from examples.bad_rollout import run_demo
from modelvane.cli import EXIT_CONDITION_MET, main
from modelvane.monitor import commands
from modelvane.plans import all_jobs, get_module_jobs
from modelvane.session import get_shared_dir
from tests.support.tables import collect_rows


@pytest.fixture(autouse=True)
def build_session(spark, monkeypatch):
    """Patch the session builder to return the test SparkSession without changing its config."""
    builder = Mock(return_value=spark)
    for module in ("cli", "session"):
        monkeypatch.setattr(f"modelvane.{module}.build_session", builder)
    return builder


def test_list_and_describe_cover_all_jobs(capsys):
    jobs = all_jobs() | get_module_jobs(commands)
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        jobs
    )
    assert all(main(["describe", name]) == 0 for name in jobs)
    assert "threshold: float = 0.85" in capsys.readouterr().out


def test_run_applies_settings_and_writes_output(spark, sample_dir, tmp_path):
    spec = 'spec={"granularities": ["1 month"], "slices": [], "columns": ["hang_time"]}'
    assert (
        main(
            [
                "run",
                "refresh_profile_metrics",
                sample_dir,
                spec,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    output_df = (
        spark.read.parquet(str(tmp_path / "out"))
        .select("granularity", "column_name")
        .distinct()
    )
    assert set(map(tuple, output_df.collect())) == {
        ("1 month", "hang_time"),
        ("1 month", ":table"),
    }


def test_run_drops_temporary_schema(spark, sample_dir):
    def snapshot_schemas():
        schema_dirs = Path(urlparse(get_shared_dir(spark)).path).glob("modelvane_*")
        return {schema.name for schema in spark.catalog.listDatabases()}, set(
            schema_dirs
        )

    before = snapshot_schemas()
    assert main(["run", "publish_inference_log", sample_dir]) == 0
    assert snapshot_schemas() == before and spark.catalog.currentDatabase() in before[0]


def test_fail_if_sets_exit_code_when_any_row_matches(sample_dir):
    command = ["run", "log_health_check", sample_dir, "--fail-if"]
    assert main([*command, "hang_time_nulls > 0"]) == EXIT_CONDITION_MET
    assert main([*command, "max_ts IS NULL"]) == 0


def test_spark_options_are_passed_to_session_builder(sample_dir, build_session):
    assert (
        main(
            [
                "run",
                "preview_log",
                sample_dir,
                "--master",
                "yarn",
                "--conf",
                "spark.app.name=a=b",
            ]
        )
        == 0
    )
    build_session.assert_called_once_with("yarn", {"spark.app.name": "a=b"})


def test_readme_examples_detect_bad_rollout(spark, tmp_path):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    (tmp_path / "example.py").write_text(example, encoding="utf-8")
    example_globals = runpy.run_path(str(tmp_path / "example.py"))
    assert example_globals["verdicts"].filter("alert = 'accuracy'").first().triggered
    example_globals["namespace"].make_current()
    (query,) = re.findall(r"```sql\n(.*?)```", readme, re.DOTALL)
    top_row = collect_rows(spark.sql(query))[0]
    assert (top_row["day"], top_row["column_name"]) == (
        datetime(2025, 5, 29),
        "caught_probability",
    )


def test_demo_detects_injected_fault_dates(spark, capsys, setting):
    setting("spark.sql.session.timeZone", "UTC")
    run_demo(spark, rows=60_000)
    sections = dict(
        re.findall(r"^(\w.*)\n((?:[+|].*\n)+)", capsys.readouterr().out, re.MULTILINE)
    )
    assert set(re.findall(r"2025-\d\d-\d\d", sections["When the steps happened"])) == {
        "2025-05-29"
    }
    assert set(re.findall(r"2025-\d\d-\d\d", sections["It sees the bad batch"])) == {
        "2025-06-04"
    }
    assert "true" in sections["The accuracy alert fires"]


def test_run_rejects_unknown_setting(sample_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "preview_log", sample_dir, "limit=5"])
    assert "no setting 'limit'" in capsys.readouterr().err
