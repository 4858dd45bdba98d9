from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import sorted_rows
from tests.made_up import table
from tillstream.functions.orders import line_total
from tillstream.jobs.lake_tables import upsert_menu
from tillstream.operators.pricing import price_lines, with_max_item_id
from tillstream.schemas import MENU_SCHEMA
from tillstream.sources.dataset import Dataset
from tillstream.sources.menu_csv import read_menu, read_price_list


@pytest.fixture
def menu_csv(tmp_path) -> str:
    (tmp_path / "menu.csv").write_text(
        "\r\n".join(made_up.PRICE_LIST), encoding="utf-8"
    )
    return str(tmp_path / "menu.csv")


def test_read_menu_keeps_all_rows_and_nulls_invalid_fields(spark, menu_csv):
    assert sorted_rows(read_menu(spark, menu_csv)) == [
        (None, "Huge id", 50),
        (None, "No id", 50),
        (1, "Soup", 49),
        (2, "Broth", 53),
        (2, "Stock", 54),
        (3, 'Say "when", please', 60),
        (4, "Back\\slash", 61),
        (5, "Half", None),
        (6, None, 50),
        (7, "Short", None),
        (11, " Padded ", -5),
        (12, "Spaced", None),
    ]
    assert (
        sorted_rows(with_max_item_id(read_menu(spark, menu_csv)).select("max_item_id"))
        == [(12,)] * 12
    )


def test_whitespace_only_line_is_read_as_null_row(spark, tmp_path):
    (tmp_path / "menu.csv").write_text("Id,Item,Price\r\n   \r\n\r\n1,Soup,50\r\n\t")
    assert sorted_rows(read_menu(spark, str(tmp_path / "menu.csv"))) == [
        (None, None, None)
    ] * 2 + [(1, "Soup", 50)]


def test_price_list_keeps_last_valid_row_per_id(spark, menu_csv):
    assert sorted_rows(read_price_list(spark, menu_csv).drop("item_name")) == [
        (1, 49),
        (2, 54),
        (3, 60),
        (4, 61),
        (11, -5),
    ]


@pytest.mark.parametrize("item_id", [900, None])
def test_strict_pricing_raises_on_unknown_item(spark, item_id):
    lines = table(spark, "item_id bigint, quantity int", [(1, 2), (item_id, 1)])
    with pytest.raises(SparkRuntimeException, match="not on the menu"):
        price_lines(lines, table(spark, MENU_SCHEMA, made_up.MENU), strict=True).count()


def test_strict_pricing_accepts_known_items(spark):
    lines = table(spark, "item_id bigint, quantity int", [(1, 2)])
    assert sorted_rows(
        price_lines(lines, table(spark, MENU_SCHEMA, made_up.MENU), strict=True)
    ) == [(1, 2, "Soup", 49, 98, True)]


def test_line_total_rounds_half_even_to_two_decimals(spark):
    totals = [
        line_total(F.lit(1), F.lit(Decimal(price))) for price in ("2.665", "2.675")
    ]
    assert sorted_rows(spark.range(1).select(*totals)) == [
        (Decimal("2.66"), Decimal("2.68"))
    ]


def test_menu_upsert_is_idempotent_and_quarantines_invalid_lines(
    spark, awkward_data, lake
):
    data = Dataset(spark, awkward_data)
    first_run = sorted_rows(upsert_menu(data.menu, data.menu_file, lake))
    second_run = sorted_rows(upsert_menu(data.menu, data.menu_file, lake))
    assert [row[:3] for row in second_run] == [row[:3] for row in first_run]
    assert {row[-1] for row in second_run} == {"unchanged", "kept"}
    assert sorted_rows(lake.read("unusable_menu_lines").select("line_no")) == [
        (11,),
        (12,),
        (13,),
        (14,),
        (16,),
        (17,),
    ]
