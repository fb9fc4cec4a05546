"""End-to-end CLI tests, from source files to query results."""

from datetime import datetime

import pyarrow.parquet as pq

from landfall.cli import main
from landfall.model.tables import NOTIFICATIONS
from landfall.model.versions import CURRENT_ARRIVALS
from landfall.plans.daily_run import DAILY_OUTBOX
from landfall.plans.monthly_load import MONTHLY_ARRIVALS
from landfall.plans.serving import ARRIVAL_SUMMARY
from tests.support.compare import collect_sorted_rows
from tests.support.deliveries import write_delivered_files
from tests.support.records import make_arrival, make_arrow_table, write_sources


def test_build_check_and_query(spark, tmp_path, capsys, caplog):
    source_dir = write_delivered_files(tmp_path / "source")
    lake_dir = str(tmp_path / "lake")
    assert (
        main(
            ["build", source_dir, lake_dir, "--month", "any", "--max-median-age", "60"]
        )
        == 0
    )
    assert main(["check", source_dir, lake_dir]) == 1
    assert "rows_with_a_key" in caplog.text and "duplicate_keys" not in caplog.text

    assert main(["report", lake_dir, "spread_by_travel_mode"]) == 0
    assert "ALASKA" in capsys.readouterr().out
    assert main(["report", source_dir, "repeated_source_keys"]) == 0
    assert "5000000000" in capsys.readouterr().out
    updates_dir = write_sources(
        tmp_path / "later", arrivals=[make_arrival(6, i94port="PHO"), make_arrival(10)]
    )
    assert main(["merge", updates_dir, lake_dir]) == 0
    merge_output = capsys.readouterr().out
    assert "inserted|    1" in merge_output and "updated|    1" in merge_output
    assert main(["report", lake_dir, "arrivals_decoded"]) == 0
    assert "PHOENIX" in capsys.readouterr().out
    assert main(["report", str(tmp_path), "state_flows"]) == 1
    assert "holds no arrival_files" in caplog.text

    output_dir = str(tmp_path / "answer")
    query = (
        "SELECT count(*) FROM notification JOIN imm_visa ON code_of_imm_visa = imm_visa"
    )
    assert main(["sql", lake_dir, query, "--output", output_dir]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [(12,)]

    assert main(["update", updates_dir, lake_dir]) == 0
    assert (
        main(["sql", lake_dir, "SELECT min(imm_main_cic_id) || '!' FROM notification"])
        == 0
    )
    assert " 10!" in capsys.readouterr().out


def test_maintenance_commands(tmp_path, lake):
    source_dir = write_sources(
        tmp_path / "source", arrivals=[make_arrival(1), make_arrival(2, i94mon=5)]
    )
    commands = {
        MONTHLY_ARRIVALS: (["load-months", "2016-05"], 1),
        CURRENT_ARRIVALS: (["merge"], 2),
        NOTIFICATIONS: (
            ["backfill", "--first-day", "2016-03-30", "--last-day", "2016-04-01"],
            1,
        ),
        DAILY_OUTBOX: (["daily-run", "2016-04-02"], 1),
        ARRIVAL_SUMMARY: (["refresh", "summary"], 16),
    }
    for table, ((command, *options), row_count) in commands.items():
        assert main([command, source_dir, lake.root.uri, *options]) == 0
        assert lake.read(table).count() == row_count

    landing_dir = tmp_path / "landing" / "arrivals"
    landing_dir.mkdir(parents=True)
    correction = make_arrival(2, i94mon=6, received_at=datetime(2016, 7, 1))
    pq.write_table(
        make_arrow_table("arrivals", [correction]), landing_dir / "july.parquet"
    )
    assert (
        main(["stream", str(landing_dir.parent), lake.root.uri, "arrival-updates"]) == 0
    )
    assert collect_sorted_rows(lake.read(CURRENT_ARRIVALS), "imm_month") == [(4,), (6,)]
