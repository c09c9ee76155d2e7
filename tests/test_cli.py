"""Tests for configuration loading and the CLI."""

from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.config import Config
from orderloom.jobs import JOBS
from tests.shops import parse_utc

ROOT = Path(__file__).parents[1]


def test_example_config_loads(monkeypatch):
    config = Config.load(str(ROOT / "config.example.toml"))
    assert config.inputs.path("shop_orders") == "hdfs:///shop/exports/shop_orders.csv"
    assert config.inputs.path("review_files") == "hdfs:///shop/landing/reviews"
    # Dummy password for this test.
    monkeypatch.setenv("SHOP_DB_PASSWORD", "made-up")
    assert config.database.credentials() == {"user": "loader", "password": "made-up"}
    assert "made-up" not in repr(config)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('inputs.folder = "in"', "warehouse"),
        (
            'warehouse = "w"\ninputs.folder = "in"\ntopic.start_from = "middle"',
            "earliest, latest",
        ),
        ('warehouse = "w"\ninputs.folder = "in"\nschedule.run_secs = 1', "run_secs"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "shop.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        Config.load(str(tmp_path / "shop.toml"))


def test_failure_is_logged_and_raised(tmp_path, caplog):
    with pytest.raises(FileNotFoundError):
        main(["orders_per_day", "--config", str(tmp_path / "missing.toml")])
    assert "orders_per_day failed" in caplog.text


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    listings = [capsys.readouterr().out, (ROOT / "README.md").read_text()]
    assert [name for name in JOBS for listing in listings if name not in listing] == []
