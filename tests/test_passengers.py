"""Tests for name matching, traveller identity resolution and journey construction. All passengers are synthetic."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from fareloom.operators.bookings import identity, journeys, matching, timetable
from fareloom.operators.bookings.segments import current_segments
from fareloom.queries import inputs
from fareloom.sources.feeds import SCHEDULE_SCHEMA
from tests.support.compare import assert_same_rows
from tests.support.feeds import make_bookings_df, make_df, values


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        previous, row = row, [i]
        for j, right in enumerate(b, start=1):
            row.append(
                min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (left != right))
            )
    return row[-1]


@pytest.mark.parametrize(
    "crowd_factor", [1000, 0.3, 0], ids=["no piece split", "some split", "all split"]
)
def test_signature_blocking_finds_same_pairs_as_brute_force(
    spark, monkeypatch, crowd_factor
):
    monkeypatch.setattr(matching, "CROWD_FACTOR", crowd_factor)
    rng = random.Random(3)
    names = ["".join(rng.choices("AÉ𝒳", k=rng.randint(1, 9))) for _ in range(240)]
    entries = sorted(
        (rng.choice(["Amadeus", "Sabre", "Vueling"]), f"B{n}", name)
        for n, name in enumerate(names)
    )
    bookings_df = make_bookings_df(
        spark,
        *(dict(zip(identity.PASSENGER_RECORD_KEY_COLUMNS, entry)) for entry in entries),
    )
    pairs = [
        (*a, *b, edit_distance(a[2], b[2]))
        for a, b in combinations(entries, 2)
        if a[0] != b[0]
    ]
    for max_edits in (1, 2, 3):
        matches_df = matching.cross_source_matches(bookings_df, max_edits).drop(
            *matching.DEPARTURE_KEY_COLUMNS
        )
        assert_same_rows(
            matches_df.collect(), [pair for pair in pairs if pair[-1] <= max_edits]
        )


def make_passenger_record(
    booking_id, name, source="Sabre", flight=None, **extra_fields
):
    """Build a passenger record. The flight number defaults to the booking ID, giving each booking its own flight."""
    return dict(
        extra_fields,
        booking_id=booking_id,
        passenger_name=name,
        source_system=source,
        flight_number=flight or booking_id,
    )


def test_bookings_cluster_transitively_by_ticket_and_cross_source_match(spark):
    bookings_df = make_bookings_df(
        spark,
        make_passenger_record("A", "ANA", ticket_number="11"),
        make_passenger_record("B", "ANA", ticket_number="11", flight="F"),
        make_passenger_record("C", "ANA MRS", "Amadeus", flight="F"),
        make_passenger_record("D", "BEA", ticket_number="000", flight="G"),
        make_passenger_record("E", "BEA", ticket_number="000", flight="G"),
    )
    assert values(
        identity.booking_clusters(bookings_df),
        "booking_id",
        "cluster_key",
        "cluster_size",
    ) == [
        *((booking_id, "Amadeus|C", 3) for booking_id in "ABC"),
        ("D", "Sabre|D", 1),
        ("E", "Sabre|E", 1),
    ]


def test_identity_resolution_merges_linked_records_and_separates_namesakes(spark):
    bookings_df = make_bookings_df(
        spark,
        make_passenger_record(
            "ana1", "ANA LIMA", frequent_flyer_number="M1", flight="F"
        ),
        make_passenger_record(
            "ana2", "ANA LMA", frequent_flyer_number="M1", ticket_number="77"
        ),
        make_passenger_record("ana3", "A LIMA MRS", "Amadeus", ticket_number="77"),
        make_passenger_record("ana4", "ÁNA LÍMA", "Vueling", flight="F"),
        make_passenger_record("ana5", "АНА ЛИМА", "Vueling", flight="F"),
        make_passenger_record("ana6", "ANNA LIMA MS", "Amadeus", flight="F"),
        make_passenger_record(
            "elder1", "JON DOE", frequent_flyer_number="M2", flight="G"
        ),
        make_passenger_record("elder2", "JON DOE MR", "Amadeus", flight="G"),
        make_passenger_record("younger1", "JON DOE", frequent_flyer_number="M3"),
        make_passenger_record("sister1", "MARIA RUIZ", flight="H"),
        make_passenger_record("sister2", "MARIA RUIZ MISS", "Amadeus", flight="H"),
        make_passenger_record("brother1", "MARIO RUIZ", flight="H"),
        make_passenger_record("group1", "TBA", ticket_number="77"),
    )
    identities_df = identity.traveller_identity(bookings_df)
    ids_by_person = defaultdict(set)
    for booking_id, traveller_id in values(identities_df, "booking_id", "traveller_id"):
        ids_by_person[booking_id[:-1]].add(traveller_id)

    assert ids_by_person.pop("group") == {None}
    assert all(len(ids) == 1 for ids in ids_by_person.values())
    assert len(set.union(*ids_by_person.values())) == 5
    counts_df = identity.route_travellers(current_segments(bookings_df), identities_df)
    assert values(counts_df, "seats", "unnamed_seats", "names", "travellers") == [
        (13, 1, 12, 5)
    ]


def test_parent_child_and_unrelated_adult_with_same_name_get_distinct_ids(spark):
    bookings_df = make_bookings_df(
        spark,
        make_passenger_record(
            "A", "JOHN SMITH", "Amadeus", passenger_type="ADULT", ticket_number="1"
        ),
        make_passenger_record(
            "A", "JOHN SMITH", "Amadeus", passenger_type="CHILD", ticket_number="2"
        ),
        make_passenger_record(
            "B",
            "JOHN SMITH",
            "Amadeus",
            passenger_type="ADULT",
            ticket_number="3",
            origin="XXX",
        ),
        make_passenger_record(
            "C", "JOHN SMITH", "Vueling", flight="A", passenger_type="CHILD"
        ),
    )
    parent_id, child_id, unrelated_id, vueling_child_id = (
        row[-1]
        for row in values(
            identity.traveller_identity(bookings_df),
            "booking_id",
            "passenger_type",
            "traveller_id",
        )
    )
    assert (
        len({parent_id, child_id, unrelated_id}) == 3 and vueling_child_id == child_id
    )


def test_same_name_departing_two_airports_on_same_day_gets_distinct_ids(spark):
    trips = make_passenger_record(
        "A", "JOHN SMITH", ticket_number="1"
    ), make_passenger_record("B", "JOHN SMITH", ticket_number="2", origin="XXX")
    assert (
        len(
            set(
                values(
                    identity.traveller_identity(make_bookings_df(spark, *trips)),
                    "traveller_id",
                )
            )
        )
        == 2
    )


def _make_synthetic_trips(rng):
    """Yield three trips for each of 600 people, two thirds of whom have one of 100 common names."""
    letters = "BDFGKLMNPRSTVZ"
    for person_id in range(600):
        surname = (
            rng.choice(letters[:10]) + "ONES"
            if person_id % 3
            else "".join(rng.choices(letters, k=7))
        )
        name = f"{rng.choice(letters[:10])}ANA {surname}"
        home_airport = f"H{rng.randrange(40)}"
        is_member = rng.random() < 0.4
        for trip in range(3):
            yield make_passenger_record(
                f"{person_id}-{trip}",
                name,
                origin=home_airport if rng.random() < 0.9 else "AWAY",
                departure_date=date(2025, 1, 1)
                + timedelta(days=100 * trip + rng.randrange(100)),
                ticket_number=f"1{person_id:04d}{trip}",
                frequent_flyer_number=f"M{person_id}" if is_member else None,
            )


def test_identity_resolution_outperforms_name_only_baseline(spark):
    identities = values(
        identity.traveller_identity(
            make_bookings_df(spark, *_make_synthetic_trips(random.Random(5)))
        ),
        "booking_id",
        "passenger_name",
        "traveller_id",
    )

    def find_pairs(key):
        return {
            (a[0], b[0]) for a, b in combinations(identities, 2) if key(a) == key(b)
        }

    true_pairs = find_pairs(lambda row: row[0].split("-")[0])
    name_pairs = find_pairs(lambda row: row[1])
    resolved_pairs = find_pairs(lambda row: row[2])
    assert len(true_pairs & resolved_pairs) >= 0.9 * len(resolved_pairs) and len(
        true_pairs & resolved_pairs
    ) >= 0.7 * len(true_pairs)
    assert len(true_pairs ^ resolved_pairs) < len(true_pairs ^ name_pairs) / 5


def test_later_schedule_change_causes_missed_connection(spark):
    first_day = date(2025, 5, 1)
    second_day = date(2025, 5, 2)
    legs = [("IN", "A", "H"), ("ON", "H", "Z")]
    rows = [
        {
            "booking_id": str(day),
            "passenger_name": name,
            "departure_date": day,
            **dict(zip(("flight_number", "origin", "destination"), leg)),
        }
        for day in (first_day, second_day)
        for name in ("ANA", "BEA")
        for leg in legs
    ]
    periods = [
        (
            1,
            datetime(2025, 1, 1),
            "in ",
            "a",
            "H",
            first_day,
            date(2099, 12, 31),
            600,
            60,
        ),
        (2, datetime(2025, 1, 1), *legs[1], first_day, date(2099, 12, 31), 690, 60),
        (3, datetime(2025, 4, 1), *legs[1], second_day, second_day, 650, 60),
        (4, datetime(2025, 4, 2), *legs[1], second_day, second_day, 1440, 60),
    ]
    connections_df = journeys.booked_connections(
        current_segments(make_bookings_df(spark, *rows))
    )
    missed_df = timetable.missed_connections(
        connections_df,
        timetable.timetable_periods(make_df(spark, SCHEDULE_SCHEMA, periods)),
    )
    assert missed_df.collect() == [
        (
            "H",
            "A",
            "IN",
            datetime(2025, 5, 2, 11),
            "Z",
            "ON",
            datetime(2025, 5, 2, 10, 50),
            -10,
            2,
        )
    ]


def test_journeys_merge_connecting_legs_and_split_at_turnarounds_and_stopovers(spark):
    trips = {
        "via hub and back": [
            ("Z", "H", 1),
            ("H", "A", 1),
            ("A", "H", 2),
            ("H", "Z", 3),
        ],
        "three legs in a day": [("Z", "M", 1), ("M", "H", 1), ("H", "A", 1)],
        "day trip": [("A", "B", 1), ("B", "A", 1)],
        "circle": [("A", "M", 1), ("M", "B", 1), ("B", "A", 2)],
        "stopover": [("Z", "H", 1), ("H", "A", 5)],
    }
    legs = [
        {
            "booking_id": trip,
            "origin": origin,
            "destination": destination,
            "departure_date": date(2025, 5, day),
        }
        for trip, flights in trips.items()
        for origin, destination, day in flights
    ]
    cancelled_leg = legs[-1] | {"origin": "A", "destination": "Q", "status": "XX"}
    journeys_df = journeys.passenger_journeys(
        current_segments(make_bookings_df(spark, *legs, cancelled_leg))
    )
    assert values(
        journeys_df, "booking_id", "journey", "origin", "destination", "via"
    ) == [
        ("circle", 1, "A", "B", "M"),
        ("circle", 2, "B", "A", None),
        ("day trip", 1, "A", "B", None),
        ("day trip", 2, "B", "A", None),
        ("stopover", 1, "Z", "H", None),
        ("stopover", 2, "H", "A", None),
        ("three legs in a day", 1, "Z", "A", "M,H"),
        ("via hub and back", 1, "Z", "A", "H"),
        ("via hub and back", 2, "A", "Z", "H"),
    ]
    hubs_df = journeys.connecting_airports(journeys_df)
    assert values(hubs_df, "airport", "connections", "markets") == [
        ("H", 3, 2),
        ("M", 2, 2),
    ]
    demand_df = journeys.origin_destination_demand(journeys_df).filter("origin = 'Z'")
    markets = values(
        demand_df, "destination", "journeys", "connecting_journeys", "top_via"
    )
    assert markets == [("A", 2, 2, "H"), ("H", 1, 0, None)]


def test_every_live_leg_is_in_exactly_one_journey(spark, awkward_store):
    segments_df = inputs.segments(spark, awkward_store)
    legs_df = (
        segments_df.filter("is_live")
        .select(
            *journeys.PASSENGER_KEY_COLUMNS, "origin", "destination", "departure_date"
        )
        .distinct()
    )
    assert (
        sum(values(journeys.passenger_journeys(segments_df), "legs")) == legs_df.count()
    )
