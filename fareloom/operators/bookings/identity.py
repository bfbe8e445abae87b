"""Entity resolution: clustering bookings into trips and passenger records into travellers.

Nodes that share a match key are linked to one anchor node rather than pairwise, so the edge count
stays linear in the row count even when thousands of bookings have the same ticket number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.expressions import alias_columns
from fareloom.functions.text import name_key, without_title
from fareloom.operators.bookings.dimensions import BOOKING_KEY_COLUMNS, booking_key
from fareloom.operators.bookings.matching import (
    DEPARTURE_KEY_COLUMNS,
    PLACEHOLDER_NAME,
    named_passengers,
    filter_to_shared_departures,
    find_similar_names,
    filter_to_paired_names,
)
from fareloom.operators.bookings.segments import SEGMENT_KEY_COLUMNS
from fareloom.operators.bookings.traffic import ROUTE_KEY_COLUMNS
from fareloom.operators.frames import union_all
from fareloom.operators.graphs import connected_components
from fareloom.operators.grouping import with_key_aggregates, with_sparse_key_aggregates
from fareloom.sources.scratch import materialize

# The passenger type distinguishes a parent and a child with the same name in one booking.
PASSENGER_RECORD_KEY_COLUMNS = (
    "source_system",
    "booking_id",
    "passenger_name",
    "passenger_type",
)

# A name is used as a match key only if fewer than this many other people are expected to share it.
_MAX_EXPECTED_NAME_COLLISIONS = 0.05

# A record's trip starts with its first flight when ordered by these columns.
_TRIP_START_COLUMNS = ("departure_date", "origin")


def _build_match_keys(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return each ``node`` with its ``passenger_type`` and a match key (``clue``) built from ``columns``, where all are non-null."""
    key_parts = [F.col(name).cast("string") for name in columns]
    # Append the part lengths to prevent key collisions, whatever characters the parts contain.
    match_key = F.concat(
        *key_parts, F.lit("|"), F.concat_ws(",", *map(F.length, key_parts))
    )
    non_null_rows = df.dropna(subset=list(columns))
    return non_null_rows.select(
        match_key.alias("clue"),
        F.lit(kind).alias("kind"),
        "node",
        "source_system",
        "passenger_type",
    )


def _min_max_aggregates(*columns: str) -> dict[str, Column]:
    return {
        f"{prefix}_{name}": agg_func(name)
        for name in columns
        for prefix, agg_func in (("least", F.min), ("greatest", F.max))
    }


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values in the column, based on its ``_min_max_aggregates``."""
    return F.coalesce(
        F.col(f"least_{column}") != F.col(f"greatest_{column}"), F.lit(False)
    )


def _ticket_match_keys(df: DataFrame) -> DataFrame:
    """Build match keys from ticket numbers, excluding all-zero placeholders."""
    return _build_match_keys(
        df.filter(F.col("ticket_number").rlike("[^0]")), "ticket", "ticket_number"
    )


def _build_edges(match_keys: DataFrame) -> DataFrame:
    """Link nodes that share a match key. Seat keys require multiple source systems and no conflicting passenger types."""
    is_valid_match = (F.col("kind") != "seat") | _has_multiple_values(
        "source_system"
    ) & ~_has_multiple_values("passenger_type")
    aggregates = _min_max_aggregates("node", "source_system", "passenger_type")
    with_anchor = with_sparse_key_aggregates(
        match_keys, ["clue", "kind"], aggregates, F.col("node")
    )
    edges = with_anchor.filter(is_valid_match & (F.col("node") != F.col("least_node")))
    return edges.select("node", "least_node").toDF("a", "b").distinct()


def _with_components(nodes: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_size``. A node without edges forms a singleton component."""
    joined = nodes.join(connected_components(_build_edges(match_keys)), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node")).fillna(
        {"component_size": 1}
    )


def booking_clusters(standardized: DataFrame) -> DataFrame:
    """Assign each booking to a cluster of all bookings reachable through shared tickets or shared seats.

    Two systems share a seat when they list the same name on the same departure.
    """
    segments = materialize(
        standardized.dropna(subset="booking_id")
        .select(*SEGMENT_KEY_COLUMNS, "ticket_number")
        .distinct()
    )
    segments = segments.withColumns(
        {"node": booking_key(), "passenger_type": F.lit(None).cast("string")}
    )
    seat_keys = _build_match_keys(
        named_passengers(segments.dropna(subset=list(SEGMENT_KEY_COLUMNS))),
        "seat",
        *DEPARTURE_KEY_COLUMNS,
        "name",
    )
    return _with_components(
        segments.select(*BOOKING_KEY_COLUMNS, "node").distinct(),
        _ticket_match_keys(segments).union(seat_keys),
    ).select(
        "source_system",
        "booking_id",
        F.col("component").alias("cluster_key"),
        F.col("component_size").alias("cluster_size"),
    )


def _correct_misspelt_seats(seats: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Return fuzzy-matched seats with the name replaced by the other system's spelling.

    Two similar names are treated as different people, such as siblings, if either system lists both.
    """
    listed_names = seats.select(*DEPARTURE_KEY_COLUMNS, "source_system", "name")
    fuzzy_pairs = name_pairs.filter(F.col("distance") > 0)
    for system_side, name_side in (("a", "b"), ("b", "a")):
        swapped = fuzzy_pairs.withColumns(
            {
                "source_system": F.col(system_side)["source_system"],
                "name": F.col(name_side)["name"],
            }
        )
        fuzzy_pairs = swapped.join(listed_names, listed_names.columns, "left_anti")
    corrections = fuzzy_pairs.select(
        *DEPARTURE_KEY_COLUMNS,
        "b.source_system",
        "b.name",
        F.col("a.name").alias("other_spelling"),
    )
    return seats.join(corrections, listed_names.columns).withColumn(
        "name", F.col("other_spelling")
    )


def _filter_unambiguous_records(
    records: DataFrame, passenger_flights: DataFrame
) -> DataFrame:
    """Keep the records that can be matched by name without conflicts in the flight data.

    A name with multiple frequent-flyer numbers or passenger types is ambiguous. Records with the same name
    and departure date but different tickets and origins cannot be the same person, so they are dropped too.
    """
    is_ambiguous = _has_multiple_values("frequent_flyer_number") | _has_multiple_values(
        "passenger_type"
    )
    ambiguous_names = (
        passenger_flights.groupBy("name")
        .agg(
            *alias_columns(
                _min_max_aggregates("frequent_flyer_number", "passenger_type")
            )
        )
        .filter(is_ambiguous)
    )
    aggregates = _min_max_aggregates("ticket_number", "origin", "node")
    with_daily_stats = with_sparse_key_aggregates(
        passenger_flights, ["name", "departure_date"], aggregates, F.col("node")
    )
    conflicts = with_daily_stats.filter(
        _has_multiple_values("ticket_number")
        & _has_multiple_values("origin")
        & _has_multiple_values("node")
    )
    conflicts = materialize(conflicts.select("node"))
    return records.join(conflicts, "node", "left_anti").join(
        ambiguous_names, "name", "left_anti"
    )


def _expected_name_collisions(records: DataFrame) -> DataFrame:
    """Estimate how many other people would share each ``name`` if the words of all other names were combined at random."""
    tokenized = records.groupBy("name").agg(
        F.split(F.min(without_title(F.col("passenger_name"))), "[ /]").alias("words")
    )
    names = materialize(tokenized)
    name_count = names.count()
    words = names.select("name", F.explode("words").alias("word")).withColumn(
        "word", name_key(F.col("word"))
    )
    word_frequencies = with_key_aggregates(
        words, ["word"], {"share": (F.count("*") - 1) / name_count}, F.col("name")
    )
    return word_frequencies.groupBy("name").agg(
        (name_count * F.product("share")).alias("namesakes")
    )


def _rare_name_match_keys(
    records: DataFrame, passenger_flights: DataFrame
) -> DataFrame:
    """Build match keys from names that are selective enough alone, with the trip's origin, or with a companion's name."""
    departures = F.transform(
        "flights",
        lambda flight: F.struct(
            *(flight[name].alias(name) for name in _TRIP_START_COLUMNS)
        ),
    )
    parties = records.groupBy(*BOOKING_KEY_COLUMNS).agg(
        F.min("name").alias("first"), F.max("name").alias("last")
    )
    companion = F.coalesce(
        F.nullif(F.col("first"), F.col("name")), F.nullif(F.col("last"), F.col("name"))
    )
    with_home = records.withColumn("home", F.array_min(departures)["origin"])
    with_companion = with_home.join(
        parties.filter("first != last"), list(BOOKING_KEY_COLUMNS), "left"
    ).select(
        "source_system",
        "passenger_type",
        "name",
        "node",
        "home",
        companion.alias("companion"),
    )
    candidates = materialize(
        _filter_unambiguous_records(with_companion, passenger_flights).join(
            _expected_name_collisions(records), "name"
        )
    )
    home_shares = materialize(
        candidates.groupBy("home").agg(
            (F.count("*") / candidates.count()).alias("home_share")
        )
    )
    # A rare name already links all its records, so additional match keys would be redundant.
    is_rare = F.coalesce(
        F.col("namesakes") < _MAX_EXPECTED_NAME_COLLISIONS, F.lit(False)
    )
    common_names = candidates.filter(~is_rare)
    rare_at_home = common_names.join(home_shares, "home").filter(
        F.col("namesakes") * F.col("home_share") < _MAX_EXPECTED_NAME_COLLISIONS
    )
    return union_all(
        [
            _build_match_keys(candidates.filter(is_rare), "name", "name"),
            _build_match_keys(rare_at_home, "home", "name", "home"),
            _build_match_keys(common_names, "party", "name", "companion"),
        ]
    )


def traveller_identity(standardized: DataFrame, max_edits: int = 2) -> DataFrame:
    """Resolve each passenger record to a ``traveller_id``.

    Every record starts as a separate traveller. Records are linked if they share a ticket or a
    frequent-flyer number, or if two systems list nearly the same name on one departure. Equal names, ignoring
    title, accents and spacing, link records only if there is no conflict and a chance match is unlikely:
    the name is rare, or rare at its home airport, or appears with the same companion. The larger the
    population, the fewer names are rare. Records with placeholder names get a null id.
    """
    ticket = F.when(F.col("ticket_number").rlike("[^0]"), F.col("ticket_number")).alias(
        "ticket_number"
    )
    flights = F.collect_set(
        F.struct(*DEPARTURE_KEY_COLUMNS, "origin", ticket, "frequent_flyer_number")
    ).alias("flights")
    records = (
        standardized.dropna(subset=["booking_id", "passenger_name"])
        .groupBy(*PASSENGER_RECORD_KEY_COLUMNS)
        .agg(flights)
    )
    # Numeric node ids are much cheaper to shuffle than digests. Materialize to keep the generated ids stable.
    keys = {
        "name": name_key(without_title(F.col("passenger_name"))),
        "node": F.monotonically_increasing_id(),
    }
    records = materialize(records.withColumns(keys))
    is_person = ~F.col("name").isin("", PLACEHOLDER_NAME)
    passenger_flights = records.filter(is_person).select(
        *PASSENGER_RECORD_KEY_COLUMNS, *keys, F.inline("flights")
    )
    seats = filter_to_shared_departures(
        passenger_flights.select(
            *DEPARTURE_KEY_COLUMNS, "source_system", "name", "passenger_type", "node"
        )
    )
    name_pairs = find_similar_names(seats, max_edits)
    seats = filter_to_paired_names(seats, name_pairs)
    seats = seats.unionByName(
        materialize(_correct_misspelt_seats(seats, name_pairs)).select(*seats.columns)
    )
    match_keys = union_all(
        [
            _ticket_match_keys(passenger_flights),
            _build_match_keys(passenger_flights, "member", "frequent_flyer_number"),
            _build_match_keys(seats, "seat", *DEPARTURE_KEY_COLUMNS, "name"),
            _build_match_keys(
                seats, "seat", *DEPARTURE_KEY_COLUMNS, "name", "passenger_type"
            ),
            _rare_name_match_keys(records.filter(is_person), passenger_flights),
        ]
    )
    nodes = records.select(
        *PASSENGER_RECORD_KEY_COLUMNS, "node", is_person.alias("is_person")
    )
    clustered = materialize(
        _with_components(nodes, match_keys).drop("node", "component_size")
    )
    min_digest = {
        "digest": F.min(
            F.unhex(F.md5(F.to_json(F.array(*PASSENGER_RECORD_KEY_COLUMNS))))
        )
    }
    resolved = with_sparse_key_aggregates(
        clustered, ["component"], min_digest, F.struct(*PASSENGER_RECORD_KEY_COLUMNS)
    )
    traveller_id = F.when(F.col("is_person"), F.lower(F.hex("digest")))
    return resolved.select(
        *PASSENGER_RECORD_KEY_COLUMNS, traveller_id.alias("traveller_id")
    )


def route_travellers(segments: DataFrame, identities: DataFrame) -> DataFrame:
    """Count the seats, unnamed seats, distinct names and distinct travellers on each route's live segments."""
    record_key = F.struct(*PASSENGER_RECORD_KEY_COLUMNS).alias("record")
    return (
        segments.filter("is_live")
        .select(*ROUTE_KEY_COLUMNS, "passenger_name", record_key)
        .join(identities.select(record_key, "traveller_id"), "record")
        .groupBy(*ROUTE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("seats"),
            F.count_if(F.col("traveller_id").isNull()).alias("unnamed_seats"),
            F.count_distinct("passenger_name").alias("names"),
            F.count_distinct("traveller_id").alias("travellers"),
        )
    )
