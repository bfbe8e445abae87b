"""Tests that traveller identity resolution minimizes shuffles of wide rows. All passengers are synthetic."""

from hashlib import md5

import pytest

from fareloom.operators.bookings import identity
from tests.support.feeds import make_bookings_df, values
from tests.support.plans import record_shuffles


@pytest.fixture
def shuffles(spark, settings, monkeypatch, capsys):
    """Return the shuffles recorded while resolving two bookings to the same traveller."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passenger = {
        "source_system": "Sabre",
        "passenger_name": "ANA LIMA",
        "passenger_type": "ADULT",
        "ticket_number": "7",
    }
    bookings_df = make_bookings_df(
        spark, *(passenger | {"booking_id": booking_id} for booking_id in "AB")
    )
    recorded_shuffles = record_shuffles(monkeypatch, capsys)
    expected_id = min(
        md5(f'["Sabre","{booking_id}","ANA LIMA","ADULT"]'.encode()).hexdigest()
        for booking_id in "AB"
    )
    assert values(identity.traveller_identity(bookings_df), "traveller_id") == [
        expected_id,
        expected_id,
    ]
    return recorded_shuffles


def test_low_frequency_match_keys_are_shuffled_once(shuffles):
    assert sum("clue" in columns for columns in shuffles) == 1


def test_home_airport_is_derived_without_shuffling_individual_segments(shuffles):
    assert shuffles and not any(
        {"booking_id", "origin", "node"} <= set(columns) for columns in shuffles
    )
