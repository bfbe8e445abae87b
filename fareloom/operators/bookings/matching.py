"""Fuzzy-match passengers across source systems without comparing every pair of names on a flight.

If a name is split into ``max_edits + 1`` segments, any name within that edit distance contains one of
them unchanged, at nearly the same position. Joining on segment signatures therefore misses no pair and
compares only names that share a signature (Pass-Join; Li, Deng, Wang and Feng, 2011).

Skewed signatures, such as a common first name, are split further by deletion variant: similar names
also become equal after deleting at most ``max_edits`` characters from each, so they share a variant.

Each name produces over a dozen index and probe signatures. They are generated within the departure's
partition and shuffled only when the departure is too large for one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.text import without_title
from fareloom.operators.grouping import repartition_without_coalescing, spread_join
from fareloom.session import default_settings
from fareloom.sources.scratch import materialize

DEPARTURE_KEY_COLUMNS = ("flight_number", "departure_date")

# Group bookings hold seats under this name until the passengers are known.
PLACEHOLDER_NAME = "TBA"

# A signature is skewed when its name count exceeds this multiple of the estimated deletion variants per name.
CROWD_FACTOR = 8

# Approximate number of names whose signatures one task holds in memory.
NAMES_PER_TASK = 50_000

# Lets Spark join without a shuffle when both sides are partitioned by the same subset of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def named_passengers(segments: DataFrame) -> DataFrame:
    """Add a ``name`` column with the title stripped, and filter out placeholder passengers."""
    normalized = segments.withColumn("name", without_title(F.col("passenger_name")))
    return normalized.filter(F.col("name") != PLACEHOLDER_NAME)


def _probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the positions to probe for an unchanged segment of a name ``length_diff`` characters longer.

    At least one unchanged segment has no more edits than segments before it, and likewise after it,
    which bounds its shift.
    """
    return [
        (length_diff, segment_index, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(shift + length_diff) <= max_edits - segment_index
    ]


def _build_signatures(
    names: DataFrame, probes: list[tuple[int, int, int]], num_segments: int, side: str
) -> DataFrame:
    length_diff, segment_index, shift = (
        F.col("probe")[position] for position in range(3)
    )
    length = F.length("name") + length_diff

    def segment_start(index: Column) -> Column:
        return F.floor(index * length / num_segments).cast("int")

    text = F.substr(
        F.col("name"),
        segment_start(segment_index) + shift + 1,
        segment_start(segment_index + 1) - segment_start(segment_index),
    )
    return names.withColumn(
        "probe", F.explode(F.lit([list(probe) for probe in probes]))
    ).select(
        F.xxhash64(*DEPARTURE_KEY_COLUMNS, length, segment_index, text).alias(
            "signature"
        ),
        *DEPARTURE_KEY_COLUMNS,
        F.struct("source_system", "name").alias(side),
    )


def _deletion_variants(names: Column) -> Column:
    """Return the names and all their single-character deletion variants, deduplicated."""

    def build_variants(name: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(name) + 1)
        return F.transform(
            positions, lambda position: F.overlay(name, F.lit(""), position, 1)
        )

    return F.array_distinct(F.flatten(F.transform(names, build_variants)))


def _split_skewed_signatures(
    signatures: DataFrame, side: str, skewed_keys: DataFrame, max_edits: int
) -> DataFrame:
    variants = F.array(F.col(side)["name"])
    for _ in range(max_edits):
        variants = _deletion_variants(variants)
    return (
        signatures.join(skewed_keys, "signature", "left")
        .withColumn("variant", F.explode_outer(F.when(F.col("is_crowded"), variants)))
        .select(
            F.xxhash64("signature", "variant").alias("signature"),
            *DEPARTURE_KEY_COLUMNS,
            side,
        )
    )


def _is_skewed(name: str, max_edits: int) -> Column:
    return F.count("*") > CROWD_FACTOR * F.pow(F.max(F.length(name)), max_edits)


def _probes_by_side(max_edits: int) -> dict[str, list[tuple[int, int, int]]]:
    return {
        "longer": [(0, segment_index, 0) for segment_index in range(max_edits + 1)],
        "shorter": _probe_positions(max_edits),
    }


def _build_join_sides(names: DataFrame, max_edits: int) -> list[DataFrame]:
    """Build each name's signatures for the longer and shorter join sides. Similar names share a signature."""
    num_segments = max_edits + 1
    sides = _probes_by_side(max_edits)
    by_signature = _build_signatures(
        names, sides["longer"], num_segments, "longer"
    ).groupBy("signature")
    skewed_keys = materialize(
        by_signature.agg(
            _is_skewed("longer.name", max_edits).alias("is_crowded")
        ).filter("is_crowded")
    )
    if skewed_keys.isEmpty():
        return [
            _build_signatures(names, probes, num_segments, side)
            for side, probes in sides.items()
        ]

    # Variants expand each name about 100x, so Spark must not coalesce partitions based on their current size.
    repartitioned = repartition_without_coalescing(
        names, *DEPARTURE_KEY_COLUMNS, "name"
    )
    return [
        _split_skewed_signatures(
            _build_signatures(repartitioned, probes, num_segments, side),
            side,
            skewed_keys,
            max_edits,
        )
        for side, probes in sides.items()
    ]


def filter_to_shared_departures(entries: DataFrame) -> DataFrame:
    """Filter to departures listed by more than one source system and materialize the result.

    ``entries`` should be deduplicated and materialized, since it is read twice.
    """
    is_shared = F.min("source_system") != F.max("source_system")
    systems = entries.select(*DEPARTURE_KEY_COLUMNS, "source_system").distinct()
    shared = (
        systems.groupBy(*DEPARTURE_KEY_COLUMNS)
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    # Materializing both sides lets Spark split a skewed departure across tasks.
    shared = materialize(shared.select(*DEPARTURE_KEY_COLUMNS))
    return materialize(
        entries.join(shared, list(DEPARTURE_KEY_COLUMNS), "left_semi").select(
            *entries.columns
        )
    )


def _join_similar_pairs(
    longer: DataFrame, shorter: DataFrame, max_edits: int, join_strategy: str
) -> DataFrame:
    distance = F.levenshtein("shorter.name", "longer.name", max_edits)
    # Hint the join strategy: Spark estimates size from the input names, but both sides are many times larger.
    return (
        shorter.join(longer.hint(join_strategy), ["signature", *DEPARTURE_KEY_COLUMNS])
        .filter(
            (F.col("shorter.source_system") != F.col("longer.source_system"))
            & (distance >= 0)
        )
        .select(
            *DEPARTURE_KEY_COLUMNS,
            F.least("shorter", "longer").alias("a"),
            F.greatest("shorter", "longer").alias("b"),
            distance.alias("distance"),
        )
        .distinct()
    )


def _pairs_by_departure(names: DataFrame, max_names: int, max_edits: int) -> DataFrame:
    """Materialize the similar pairs among at most ``max_names`` names, shuffling names once and no signatures."""
    spark = names.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, max_names // NAMES_PER_TASK
    )
    repartitioned = names.repartition(num_partitions, *DEPARTURE_KEY_COLUMNS).distinct()
    sides = [
        _build_signatures(repartitioned, probes, max_edits + 1, side)
        for side, probes in _probes_by_side(max_edits).items()
    ]
    with default_settings(spark, _COPARTITIONED_JOIN_CONF):
        return materialize(_join_similar_pairs(*sides, max_edits, "shuffle_hash"))


def find_similar_names(entries: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs of similar names from different sources on the same departure.

    The materialized result has structs ``a`` and ``b`` of source and name, plus their edit distance.
    ``entries`` should be materialized, since it is read repeatedly.
    """
    names = entries.select(*DEPARTURE_KEY_COLUMNS, "source_system", "name")
    is_skewed = _is_skewed("name", max_edits) | (F.count("*") > NAMES_PER_TASK)
    skewed_keys = materialize(
        names.groupBy(*DEPARTURE_KEY_COLUMNS)
        .agg(is_skewed.alias("is_busy"))
        .filter("is_busy")
    )
    if skewed_keys.isEmpty():
        return _pairs_by_departure(names, names.count(), max_edits)
    regular_names, skewed_names = (
        names.join(skewed_keys, list(DEPARTURE_KEY_COLUMNS), how)
        for how in ("left_anti", "left_semi")
    )
    skewed_pairs = materialize(
        _join_similar_pairs(
            *_build_join_sides(skewed_names.distinct(), max_edits), max_edits, "merge"
        )
    )
    return _pairs_by_departure(regular_names, names.count(), max_edits).union(
        skewed_pairs
    )


def filter_to_paired_names(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Materialize the entries, from any source system, whose name appears in a pair on the same departure."""
    paired_names = pairs.select(
        *DEPARTURE_KEY_COLUMNS, F.explode(F.array("a.name", "b.name")).alias("name")
    )
    matched = entries.join(
        materialize(paired_names.distinct()), paired_names.columns, "left_semi"
    )
    return materialize(matched.select(*entries.columns))


def cross_source_matches(segments: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all pairs of bookings from different sources with similar passenger names on the same departure."""
    passengers = named_passengers(segments).select(
        *DEPARTURE_KEY_COLUMNS, "source_system", "booking_id", "name"
    )
    entries = filter_to_shared_departures(materialize(passengers.distinct()))
    matches = find_similar_names(entries, max_edits)
    entries = filter_to_paired_names(entries, matches)
    output_columns = []
    for side in "ab":
        source = f"source_{side}"
        booking = f"booking_id_{side}"
        name = f"name_{side}"
        matches = matches.withColumns(
            {source: F.col(side)["source_system"], name: F.col(side)["name"]}
        )
        booking_lookup = entries.toDF(*DEPARTURE_KEY_COLUMNS, source, booking, name)
        matches = spread_join(
            materialize(matches), booking_lookup, [*DEPARTURE_KEY_COLUMNS, source, name]
        )
        output_columns += [source, booking, name]
    return matches.select(*DEPARTURE_KEY_COLUMNS, *output_columns, "distance")
