"""Test the command-line interface."""

import csv
import json
from pathlib import Path

import pytest

from closebook import Books, cli
from closebook.jobs import discover_jobs
from tests.samples import clean_tables, document, line


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in guide] == []


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        cli.main(["pnl_monthly", "somewhere"])
    assert "--target" in capsys.readouterr().err


def test_builds_mart_and_exports_report(spark, make_source, target, tmp_path):
    assert cli.main(["pnl_monthly", make_source(), "--target", target], spark) == 0
    output = tmp_path / "report"
    assert (
        cli.main(["pnl_by_entity", target, f"--output={output}", "--format=csv"], spark)
        == 0
    )
    (file,) = output.glob("*.csv")
    (row,) = csv.DictReader(file.read_text().splitlines())
    assert (row["entity_id"], row["net_eur"]) == ("E1", "-41.0")


@pytest.mark.parametrize(
    "flags, status", [([], cli.EXIT_CHECKS_FAILED), (["--lenient"], 0)]
)
def test_failed_checks_set_exit_status(
    spark, make_source, target, capsys, flags, status
):
    source = make_source(fx_rates=clean_tables()["fx_rates"] * 2)
    assert (
        cli.main(["gated_build", source, "--target", target, *flags], spark) == status
    )
    assert "fx_rates" in capsys.readouterr().out


def test_sql_can_query_views_and_mart(spark, make_source, capsys):
    statement = """SELECT customer_name, net_eur, (SELECT count(*) FROM ledger_posted_eur) AS lines
                   FROM pnl_monthly JOIN staged_salesforce_customers USING (salesforce_customer_id)
                   WHERE is_deleted"""
    assert cli.main(["sql", make_source(), statement], spark) == 0
    assert "|Closed Lodge |-220.0 |7    |" in capsys.readouterr().out


def test_sql_can_query_job_output_tables(spark, make_source, target, capsys):
    assert (
        cli.main(["crm_customer_history", make_source(), "--target", target], spark)
        == 0
    )
    statement = "SELECT upper(min(name)) FROM crm_customer_history"
    assert cli.main(["sql", target, statement], spark) == 0
    assert "CLOSED LODGE" in capsys.readouterr().out


def test_missing_table_prints_one_line_error(spark, tmp_path, capsys):
    assert cli.main(["pnl_headline", str(tmp_path)], spark) == cli.EXIT_MISSING_TABLE
    assert capsys.readouterr().err == f"No table ledger in {tmp_path}\n"


def test_initial_and_incremental_load_end_to_end(spark, tmp_path, target):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def write_bundle(name: str, **sections: list[dict]) -> None:
        (landing_dir / name).write_text(json.dumps(document(**sections), default=str))

    def run_job(job: str, source: str) -> None:
        assert cli.main([job, source, "--target", target], spark) == 0

    def get_revenue(mart: str = "stored_mart") -> float:
        return sum(
            row.revenue_eur
            for row in getattr(Books.read(spark, target), mart).collect()
        )

    write_bundle("monday.json", **clean_tables())
    run_job("bundles_to_pnl", f"json:{landing_dir}")
    assert get_revenue() == 209

    journal_update = {"journal_id": "JU", "status": "posted"}
    write_bundle(
        "tuesday.json", ledger=[line("new", 1.0)], journal_entries=[journal_update]
    )
    impact = discover_jobs()["delivery_impact"](spark, f"{target},json:{landing_dir}")
    assert sum(row.revenue_change_eur for row in impact.collect()) == 1
    run_job("load_new_keys", f"json:{landing_dir}")
    run_job("upsert_journal_entries", f"json:{landing_dir}")
    assert (get_revenue(), get_revenue("mart")) == (209, 209 + 1 + 500)
    run_job("gated_build", target)
    assert get_revenue() == 209 + 1 + 500
