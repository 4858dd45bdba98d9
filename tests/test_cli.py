import shlex

import pytest

from tests import made_up
from tests.comparing import assert_same_rows, sorted_rows
from tillstream.cli import build_parser, main
from tillstream.plans.catalog import all_plans


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    (tmp_path / "menu.csv").write_text("\n".join(made_up.PRICE_LIST), encoding="utf-8")
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_generated_orders_flow_end_to_end_to_warehouse_dashboard_and_archive(
    spark, run, tmp_path, capsys
):
    run(
        "generate --menu ~/menu.csv --count 10 --countries UK Peru --base-time 2024-05-06T12:00 --log ~/log"
    )
    run("bronze --log ~/log --lake ~/lake --start earliest --trigger drain")
    run("silver --lake ~/lake --trigger drain")
    run("rebuild-silver --lake ~/lake --topics orders")
    run("upgrade-silver --lake ~/lake")
    run("expire-bronze --lake ~/lake --before 2999-01-01")
    run("export --lake ~/lake --warehouse path=~/warehouse")
    run("export-by-name --warehouse path=~/by-name")
    assert_same_rows(
        *(
            spark.read.parquet(f"{tmp_path}/{export_dir}/orders")
            for export_dir in ("warehouse", "by-name")
        )
    )
    run("tables --tables silver_orders")
    assert "CustomerName" in capsys.readouterr().out
    run("all-layers --log ~/log --lake ~/lake --warehouse path=~/warehouse")
    run("dashboard --lake ~/lake --warehouse path=~/warehouse")
    dashboard = spark.read.parquet(f"{tmp_path}/warehouse/dashboard")
    assert sorted_rows(dashboard.select("country", "order_count")) == [
        ("Peru", 10),
        ("UK", 10),
    ]

    run(
        "archive --log ~/log --topics orders --root ~/raw --checkpoints ~/progress --start earliest --trigger drain"
    )
    run("compact --root ~/raw --target ~/compacted")
    assert (
        spark.read.json(f"{tmp_path}/compacted").select("OrderID").distinct().count()
        == 20
    )

    run("live order-completion --log ~/log --lake ~/lake --trigger drain")
    assert capsys.readouterr().out.count("|complete|") == 20


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("settlements", "mismatch"),
        ("dead-letters", "resend"),
        ("relink-items", "doubtful"),
    ],
)
def test_recovery_commands_print_written_row_counts(
    run, awkward_data, capsys, command, shown
):
    run(f"{command} --log {awkward_data}/broker_log.parquet --lake ~/lake")
    assert shown in capsys.readouterr().out


def test_till_lines_are_published(spark, run, tmp_path, awkward_data):
    run(
        f"publish --till-lines {awkward_data}/till_lines.parquet --menu ~/menu.csv --log ~/log --lake ~/lake"
    )
    topics = spark.read.parquet(f"{tmp_path}/log/*").select("topic").distinct()
    assert sorted_rows(topics) == [("orderitems",), ("orders",)]


def test_price_mismatch_raises_alert_and_stalled_layer_fails_freshness_check(
    spark, run, tmp_path
):
    made_up.append_messages(
        f"{tmp_path}/log", [made_up.item_message(0, made_up.item(unit_price=50))]
    )
    run("price-alerts --menu ~/menu.csv --log ~/log --lake ~/lake --trigger drain")
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/lake/price_alerts").select("alert")
    ) == [("overcharged",)]
    with pytest.raises(SystemExit, match="stalled"):
        run("freshness --log ~/log --lake ~/lake")
    run("bronze --log ~/log --lake ~/lake --start earliest --trigger drain")
    run("freshness --log ~/log --lake ~/lake")


def test_runs_plan_by_name(spark, run, tmp_path, awkward_data):
    run(f"run sales_performance --data {awkward_data} --out ~/result")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        all_plans()["sales_performance"](spark, awkward_data),
    )


@pytest.mark.parametrize("option", ["no-equals-sign", "password=env:TILLSTREAM_UNSET"])
def test_invalid_option_is_rejected_before_spark_starts(option):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["export", "--lake", "lake", "--warehouse", option])
