"""Tests that names are matched within their departure's partition. All passengers are synthetic."""

import pytest

from fareloom.operators.bookings import matching
from tests.support.feeds import make_bookings_df, values
from tests.support.plans import record_shuffles


@pytest.mark.parametrize("has_busy_departure", [False, True])
def test_name_signatures_are_shuffled_only_for_skewed_departures(
    spark, monkeypatch, capsys, has_busy_departure
):
    if has_busy_departure:
        monkeypatch.setattr(matching, "NAMES_PER_TASK", 2)
    passengers = [
        ("F", "Amadeus", "ANA LIMA MRS"),
        ("F", "Sabre", "ANNA LIMA"),
        ("F", "Sabre", "JON DOE"),
        ("G", "Amadeus", "JON DOE"),
        ("G", "Vueling", "JON DOE"),
    ]
    bookings_df = make_bookings_df(
        spark,
        *(
            dict(zip(("flight_number", "source_system", "passenger_name"), row))
            for row in passengers
        )
    )
    shuffles = record_shuffles(monkeypatch, capsys)
    matches = values(
        matching.cross_source_matches(bookings_df),
        "flight_number",
        "name_a",
        "name_b",
        "distance",
    )
    assert matches == [
        ("F", "ANA LIMA", "ANNA LIMA", 1),
        ("G", "JON DOE", "JON DOE", 0),
    ]
    assert (
        shuffles
        and any("signature" in columns for columns in shuffles) == has_busy_departure
    )
