"""Parse and validate the three JSON Lines feeds into typed rows: tenants, exchange rates and renewal events."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.documents import (
    extract_envelope_body,
    parse_json_envelope,
    string_fields_schema,
)
from fareloom.functions.expressions import built_once
from fareloom.functions.parsing import (
    is_unparseable,
    parse_date,
    parse_decimal,
    parse_log_time,
)
from fareloom.operators.grouping import first_per_key
from fareloom.operators.screening import RecordValidator, accepted

# Staged column names, in output order, mapped to their source JSON keys.
CLIENT_KEYS = {
    "client_code": "clientCode",
    "client_name": "client_name",
    "reporting_timezone": "reporting_timezone",
    "reporting_currency": "reporting_currency",
}
RATE_KEYS = {
    "rate_date": "date",
    "currency": "currency",
    "eur_per_unit": "eur_per_unit",
}
EVENT_KEYS = {
    "event_id": "eventId",
    "event_name": "event",
    "is_success": "success",
    "client_code": "clientCode",
    "subscription_id": "subscriptionId",
    "invoice_id": "invoiceId",
    "currency_native": "currency",
    "amount_native": "amount",
    "event_ts_utc": "eventDateTime",
    "invoice_date": "invoiceDate",
    "paid_from_date": "paidFromDate",
    "quota_from_date": "quotaFromDate",
    "quota_to_date": "quotaToDate",
    "billing_period_hint": "billingPeriod",
    "base_product": "baseProduct",
    "phase": "phase",
    "hub": "hub",
}

CLIENT_COLUMNS = tuple(CLIENT_KEYS)
RATE_COLUMNS = ("row_id", *RATE_KEYS)
EVENT_COLUMNS = ("row_id", *EVENT_KEYS)

_ColumnTransforms = dict[str, Callable[[Column], Column]]


def _json_validator(
    json_keys: dict[str, str],
    parsers: _ColumnTransforms,
    normalizers: _ColumnTransforms,
) -> RecordValidator:
    """Build a validator that reads each JSON field as a string. Parse failures reject the record; normalizers cannot fail."""
    raw_values = {column: F.col(f"_object.{key}") for column, key in json_keys.items()}
    parsed_values = {column: F.col(column) for column in parsers}
    return RecordValidator(
        "payload",
        steps=[
            {
                "_envelope": parse_json_envelope(
                    F.col("payload"), string_fields_schema(*json_keys.values())
                )
            },
            {"_object": extract_envelope_body(F.col("_envelope"), F.col("payload"))},
            {column: parse(raw_values[column]) for column, parse in parsers.items()},
        ],
        values=raw_values
        | parsed_values
        | {
            column: normalize(raw_values[column])
            for column, normalize in normalizers.items()
        },
        bad_json=F.isnull("_object"),
        bad_values=[
            is_unparseable(raw_values[column], parsed_values[column])
            for column in parsers
        ],
    )


@built_once
def _client_validator() -> RecordValidator:
    return _json_validator(CLIENT_KEYS, {}, {})


@built_once
def _rate_validator() -> RecordValidator:
    return _json_validator(
        RATE_KEYS,
        {"rate_date": parse_date, "eur_per_unit": lambda text: parse_decimal(text, 6)},
        {},
    )


@built_once
def _event_validator(amount_scale: int, apply_offset: bool) -> RecordValidator:
    parsers = {
        "amount_native": lambda text: parse_decimal(text, amount_scale),
        "event_ts_utc": lambda text: parse_log_time(text, apply_offset),
        **dict.fromkeys(
            ("invoice_date", "paid_from_date", "quota_from_date", "quota_to_date"),
            parse_date,
        ),
    }
    normalizers = {
        "is_success": lambda text: F.lower(text) == "true",
        "billing_period_hint": lambda text: F.coalesce(F.upper(text), F.lit("")),
    }
    return _json_validator(EVENT_KEYS, parsers, normalizers)


def screen_clients(lines: DataFrame) -> DataFrame:
    """Validate tenant records. Any well-formed JSON object passes."""
    return _client_validator().apply(lines)


def stage_clients(lines: DataFrame) -> DataFrame:
    """Return each tenant's reporting settings unchanged. Duplicate tenants are retained."""
    return accepted(screen_clients(lines)).select(*CLIENT_COLUMNS)


def screen_fx_rates(lines: DataFrame) -> DataFrame:
    """Validate exchange rate records, flagging those with an unparseable date or rate."""
    return _rate_validator().apply(lines)


def dated_rates(screened: DataFrame) -> DataFrame:
    """Return valid quotes with a non-null ``rate_date``."""
    return accepted(screened).filter(F.col("rate_date").isNotNull())


def stage_fx_rates(lines: DataFrame) -> DataFrame:
    """Return daily quotes in euros per unit. Null, zero, duplicate and conflicting quotes are retained."""
    return dated_rates(screen_fx_rates(lines))


def screen_events(
    lines: DataFrame, amount_scale: int = 2, apply_offset: bool = True
) -> DataFrame:
    """Validate renewal records, flagging those with an unparseable amount, timestamp or date.

    ``amount_scale`` is the number of decimal places kept. If ``apply_offset`` is false, the event time is
    taken as written instead of being converted to UTC.
    """
    return _event_validator(amount_scale, apply_offset).apply(lines)


def stage_events(
    lines: DataFrame, amount_scale: int = 2, apply_offset: bool = True
) -> DataFrame:
    """Return one typed row per valid payment event. Redelivered events are retained."""
    return accepted(screen_events(lines, amount_scale, apply_offset))


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest row for each event ID, with its delivery count in ``deliveries``.

    Rows with a null ID cannot be identified as duplicates, so all are retained. Pass the ``columns``
    needed besides the IDs and timestamp to prune the rest before the shuffle.
    """
    if columns:
        events = events.select("row_id", "event_id", "event_ts_utc", *columns)
    keyed_events = events.withColumn(
        "_anonymous_row", F.when(F.col("event_id").isNull(), F.col("row_id"))
    )
    sort_key = F.struct(F.col("event_ts_utc").isNull(), "event_ts_utc", "row_id")
    deduplicated = first_per_key(
        keyed_events, ["event_id", "_anonymous_row"], sort_key, deliveries=F.count("*")
    )
    return deduplicated.drop("_anonymous_row")
