"""Tests for payments, dead letters and offline items, using synthetic messages and hand-computed expected results."""

import json

import pytest

from tests.comparing import sorted_rows
from tests.made_up import (
    append_messages,
    at,
    item,
    item_message,
    message,
    order,
    order_message,
    encode_record,
)
from tillstream.jobs import recovery
from tillstream.operators.recovery import link_offline_items, compute_settlement_status
from tillstream.schemas import DEAD_LETTER_TOPIC, ITEMS, OFFLINE_ORDER_ID, ORDERS


def test_reconciles_latest_settled_payment_with_latest_order(log):
    payments = [
        ("twice", True, 100),
        ("twice", True, 100),
        ("corrected", True, 100),
        ("corrected", True, 90),
        ("corrected", False, 100),
        ("close", True, 100.004),
        ("text", "true", 100),
        ("no amount", True, 100),
        ("no amount", True, "100"),
        ("stray", True, 5),
        (None, True, 5),
    ]
    payloads = [
        json.dumps({"Tender": {"Amount": amount}, "OrderID": key, "Settled": settled})
        for key, settled, amount in payments
    ]
    order_ids = ["twice", "corrected", "close", "text", "no amount", "unpaid"]
    append_messages(
        log.path,
        [
            message("payments", offset, payload)
            for offset, payload in enumerate(payloads)
        ],
    )
    append_messages(
        log.path,
        [
            order_message(offset, order(order_id))
            for offset, order_id in enumerate(order_ids)
        ],
    )
    append_messages(
        log.path, [order_message(9, order("twice", total_amount=1), at(seconds=-1))]
    )
    assert sorted_rows(
        compute_settlement_status(log.read()).select(
            "order_id", "payment_count", "settled_amount", "status"
        )
    ) == [
        ("close", 1, 100.004, "ok"),
        ("corrected", 3, 90.0, "mismatch"),
        ("no amount", 2, None, "unknown"),
        ("stray", 1, 5.0, "no_order"),
        ("text", 1, None, "unsettled"),
        ("twice", 2, 100.0, "ok"),
        ("unpaid", 0, None, "no_payment"),
    ]


def test_missing_orders_are_resent_once_with_original_payload(log, lake):
    latest = encode_record(ORDERS, order("lost", country="Türkiye"))
    payloads = [
        None,
        "[1]",
        "{}",
        *(encode_record(ORDERS, order(key)) for key in ("known", "KNOWN", "", "lost")),
        latest,
    ]
    append_messages(
        log.path,
        [
            message(DEAD_LETTER_TOPIC, offset, payload)
            for offset, payload in enumerate(payloads)
        ],
    )
    append_messages(
        log.path, [order_message(0, order("known")), order_message(1, order(None))]
    )

    def get_outcomes(dead_letters) -> list[str]:
        return [
            outcome
            for _, outcome in sorted_rows(dead_letters.select("msg_offset", "outcome"))
        ]

    invalid_outcomes = ["malformed", "malformed", "no_id"]
    first_run = get_outcomes(recovery.resend_dead_letters(log, lake))
    assert first_run == [
        *invalid_outcomes,
        "delivered",
        "resend",
        "resend",
        "superseded",
        "resend",
    ]
    assert (latest.encode(),) in sorted_rows(
        log.read().filter("topic = 'orders'").select("msg_value")
    )
    assert get_outcomes(recovery.resend_dead_letters(log, lake)) == [
        *invalid_outcomes,
        *["delivered"] * 5,
    ]
    assert log.read().filter("topic = 'orders'").count() == 5


def test_offline_items_link_to_latest_order_without_items(log, lake):
    orders = [
        ("b", 3.5),
        ("a", 3.5),
        ("has items", 3.9),
        ("earlier", 3.4),
        ("short", 20),
        ("a", 30),
    ]
    items = [
        ("same instant", 3.5),
        ("last instant", 4.5),
        ("too late", 4.500001),
        ("half", 20.5),
        ("half", 25),
    ]
    items += [("after a repeat", 30.5), (None, 3.6)]
    offline_items = [
        (item(key, OFFLINE_ORDER_ID, total_price=50), at(seconds=sent_at))
        for key, sent_at in items
    ]
    append_messages(
        log.path,
        [
            order_message(n, order(key), at(seconds=sent_at))
            for n, (key, sent_at) in enumerate(orders)
        ],
    )
    append_messages(
        log.path,
        [
            item_message(n, *event)
            for n, event in enumerate([*offline_items, (item("i", "has items"), at())])
        ],
    )

    links = recovery.relink_offline_items(log.read(), lake)
    assert sorted_rows(
        links.select("order_item_id", "order_id", "linked_total", "status")
    ) == [
        ("after a repeat", None, None, "unmatched"),
        ("half", "short", 50.0, "doubtful"),
        ("last instant", "a", 100.0, "confirmed"),
        ("same instant", "a", 100.0, "confirmed"),
        ("too late", None, None, "unmatched"),
    ]
    relinked = lake.read(recovery.RELINKED_ITEMS)
    assert relinked.columns == ITEMS.columns and sorted_rows(
        relinked.select("order_id")
    ) == [("a",), ("a",)]
    assert lake.read(recovery.UNRESOLVED_ITEMS).count() == 3

    zero_delay_links = link_offline_items(log.read(), within_milliseconds=0).dropna(
        subset="order_id"
    )
    assert sorted_rows(zero_delay_links.select("order_item_id")) == [("same instant",)]
    with pytest.raises(ValueError, match="negative"):
        link_offline_items(log.read(), within_milliseconds=-1)
