"""Parse the two CSV feeds and the nested JSON feed into typed rows, and union them under a common schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.documents import (
    allow_duplicate_json_keys,
    parse_json_variant,
    quote_fractions,
)
from fareloom.functions.expressions import built_once, evaluate_once, alias_columns
from fareloom.functions.parsing import (
    is_unparseable,
    parse_date,
    parse_double,
    parse_iso_time,
    parse_local_time,
)
from fareloom.functions.text import clean_text
from fareloom.operators.frames import union_all
from fareloom.operators.screening import RecordValidator, accepted

SOURCE_SYSTEMS = ("Amadeus", "Sabre", "Vueling")

# CSV fields in record order. In both feeds, the second is a timestamp and the eighth is a date.
AMADEUS_FIELDS = (
    "record_locator",
    "creation_date",
    "pax_type",
    "pax_name",
    "dep_stn",
    "arr_stn",
    "flight_num",
    "dep_date",
    "booking_sts",
    "fare_basis",
    "tkt_number",
)
SABRE_FIELDS = (
    "pnr",
    "create_date_utc",
    "passenger_name",
    "frequent_flyer_number",
    "origin",
    "destination",
    "flight_number",
    "departuredate",
    "status",
    "class",
    "ticketnumber",
)

# Read every leaf field as a string, so an invalid value rejects only the affected rows, not the whole file.
VUELING_SCHEMA = """array<struct<
    booking_reference: string,
    created_at: string,
    passengers: array<struct<name: string, type: string>>,
    flights: array<struct<origin: string, destination: string, flight_number: string, departure_date: string>>,
    price: struct<currency: string, total: string>>>"""

# Column names and types of the common schema.
BOOKING_TYPES = {
    "row_id": "bigint",
    "booking_id": "string",
    "booking_created_at": "timestamp_ntz",
    "passenger_name": "string",
    "passenger_type": "string",
    "origin": "string",
    "destination": "string",
    "flight_number": "string",
    "departure_date": "date",
    "status": "string",
    "fare_basis": "string",
    "ticket_number": "string",
    "class": "string",
    "currency": "string",
    "price_total": "double",
    "source_system": "string",
}
BOOKING_COLUMNS = tuple(BOOKING_TYPES)

# Maps common column names to their feed-specific aliases.
_COLUMN_ALIASES = {
    "booking_id": ("record_locator", "pnr", "booking_reference"),
    "booking_created_at": ("creation_date", "create_date_utc"),
    "passenger_name": ("pax_name",),
    "passenger_type": ("pax_type",),
    "origin": ("dep_stn",),
    "destination": ("arr_stn",),
    "flight_number": ("flight_num",),
    "departure_date": ("dep_date", "departuredate"),
    "status": ("booking_sts",),
    "ticket_number": ("tkt_number", "ticketnumber"),
}

PASSENGER_TYPES = {"A": "ADULT", "C": "CHILD", "I": "INFANT"}

# String columns in the segment key. Nearly every report filters and groups on all of them.
_KEY_TEXT_COLUMNS = (
    "booking_id",
    "passenger_name",
    "origin",
    "destination",
    "flight_number",
)


@built_once
def _csv_validator(fields: tuple[str, ...]) -> RecordValidator:
    """Build a validator that splits on every comma and requires both dates to parse.

    Missing fields default to empty strings and extra fields are ignored.
    """
    created_field = fields[1]
    departure_field = fields[7]
    raw_values = {
        name: F.coalesce(F.get("_fields", position), F.lit(""))
        for position, name in enumerate(fields)
    }
    return RecordValidator(
        "c1",
        steps=[
            {"_fields": F.split("c1", ",", len(fields) + 1)},
            {
                created_field: parse_local_time(raw_values[created_field]),
                departure_field: parse_date(raw_values[departure_field]),
            },
        ],
        values=raw_values
        | {
            created_field: F.col(created_field),
            departure_field: F.col(departure_field),
        },
        bad_json=F.lit(False),
        bad_values=[F.isnull(created_field), F.isnull(departure_field)],
    )


def screen_amadeus(lines: DataFrame) -> DataFrame:
    """Validate Amadeus records."""
    return _csv_validator(AMADEUS_FIELDS).apply(lines)


def flatten_amadeus(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid Amadeus record, leaving string values unchanged."""
    return accepted(screen_amadeus(lines))


def screen_sabre(lines: DataFrame) -> DataFrame:
    """Validate Sabre records."""
    return _csv_validator(SABRE_FIELDS).apply(lines)


def flatten_sabre(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid Sabre record, leaving string values unchanged."""
    return accepted(screen_sabre(lines))


def _has_bad_header(booking: Column) -> Column:
    created = booking["created_at"]
    total = booking["price"]["total"]
    return is_unparseable(created, parse_iso_time(created)) | is_unparseable(
        total, parse_double(total)
    )


def _has_bad_date(flight: Column) -> Column:
    return is_unparseable(
        flight["departure_date"], parse_date(flight["departure_date"])
    )


def _has_rejected_rows(booking: Column) -> Column:
    has_rows = (F.size(booking["passengers"]) > 0) & (F.size(booking["flights"]) > 0)
    return has_rows & (
        _has_bad_header(booking) | F.exists(booking["flights"], _has_bad_date)
    )


@built_once
def _vueling_validator() -> RecordValidator:
    payload = F.col("payload")
    document = parse_json_variant(payload, quote_fractions(payload, unless_key="total"))
    return RecordValidator(
        "payload",
        steps=[{"bookings": F.try_variant_get(document, "$", VUELING_SCHEMA)}],
        values={"bookings": F.col("bookings")},
        bad_json=F.isnull("bookings"),
        bad_values=[F.exists("bookings", _has_rejected_rows)],
    )


def screen_vueling(documents: DataFrame) -> DataFrame:
    """Validate Vueling files. A file with an invalid value is flagged but keeps its ``bookings``.

    Files are parsed as variants, so a schema mismatch drops only the affected part.
    """
    allow_duplicate_json_keys(documents.sparkSession)
    return _vueling_validator().apply(documents)


@built_once
def _nested_levels() -> list[tuple[Column, Column, list[Column]]]:
    """Return the explode expression, validity filter and typed columns for bookings, then for flights."""
    booking = F.col("booking")
    flight = F.col("flight")
    header = {
        "creation_date": parse_iso_time(booking["created_at"]),
        "price_total": parse_double(booking["price"]["total"]),
    }
    departure = {"dep_date": parse_date(flight["departure_date"])}
    return [
        (
            F.explode("bookings").alias("booking"),
            ~_has_bad_header(booking),
            alias_columns(header),
        ),
        (
            F.explode("booking.flights").alias("flight"),
            ~_has_bad_date(flight),
            alias_columns(departure),
        ),
    ]


def vueling_rows(screened: DataFrame) -> DataFrame:
    """Explode validated files to one row per booking, passenger and flight, dropping rows with invalid values."""
    rows = screened
    for explode_expr, is_valid, typed_columns in _nested_levels():
        rows = (
            rows.select("*", explode_expr).filter(is_valid).select("*", *typed_columns)
        )
    return rows.select(
        "*", F.explode("booking.passengers").alias("passenger")
    ).selectExpr(
        *(
            name
            for name in screened.columns
            if name not in ("bookings", "reason", "record")
        ),
        "booking.booking_reference",
        "creation_date",
        "passenger.name AS pax_name",
        "passenger.type AS pax_type",
        "flight.origin AS dep_stn",
        "flight.destination AS arr_stn",
        "flight.flight_number AS flight_num",
        "dep_date",
        "booking.price.currency",
        "price_total",
    )


def flatten_vueling(documents: DataFrame) -> DataFrame:
    """Return one row per booking, passenger and flight. The booking's total price repeats on each row."""
    return vueling_rows(screen_vueling(documents))


def booking_records(flat: DataFrame, source_system: str) -> DataFrame:
    """Map a flattened feed to the common schema, plus ``landed_at`` and ``frequent_flyer_number``."""
    types = BOOKING_TYPES | {
        "landed_at": "timestamp_ntz",
        "frequent_flyer_number": "string",
    }
    with_source = flat.withColumn("source_system", F.lit(source_system))

    def resolve_column(target: str) -> str:
        candidates = (
            name
            for name in (target, *_COLUMN_ALIASES.get(target, ()))
            if name in with_source.columns
        )
        return next(candidates, f"CAST(NULL AS {types[target]})")

    return with_source.selectExpr(
        *(f"{resolve_column(target)} AS {target}" for target in types)
    )


def unify_bookings(
    amadeus: DataFrame,
    sabre: DataFrame,
    vueling: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Union the flattened feeds and add the load timestamp, without cleaning or deduplicating."""
    records = union_all(map(booking_records, (amadeus, sabre, vueling), SOURCE_SYSTEMS))
    return records.select(
        *BOOKING_COLUMNS,
        (F.lit(loaded_at) if loaded_at else F.now()).alias("loaded_at"),
    )


@built_once
def _clean_text_columns(texts: tuple[str, ...]) -> list[Column]:
    """Build the text cleanup expressions. Non-key columns stay plain expressions so Spark can prune unused ones."""
    cleaned = {name: clean_text(F.col(name)) for name in texts}
    key_columns = {name: cleaned.pop(name) for name in _KEY_TEXT_COLUMNS}
    return [evaluate_once(key_columns), *alias_columns(cleaned)]


def standardize_bookings(bookings: DataFrame) -> DataFrame:
    """Normalize text formatting, nulls and passenger types. This operation is idempotent."""
    text_columns = tuple(
        name
        for name, data_type in bookings.dtypes
        if data_type == "string" and name != "source_system"
    )
    cleaned = bookings.select(
        *(name for name in bookings.columns if name not in text_columns),
        *_clean_text_columns(text_columns),
    )
    return cleaned.replace(PASSENGER_TYPES, subset=["passenger_type"]).select(
        *bookings.columns
    )
