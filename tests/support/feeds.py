"""Builders for feed records. All names, tickets and tenants in the tests are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from fareloom.operators.bookings.staging import BOOKING_TYPES
from fareloom.sources.feeds import (
    ALL_FEEDS,
    POLLS_SCHEMA,
    POLLS_TABLE,
    SCHEDULE_SCHEMA,
    SCHEDULE_TABLE,
)

LANDED_AT = datetime(2025, 8, 1)

# Sentinel value that omits a key from a JSON record.
MISSING = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def values(df, *columns):
    """Collect rows as tuples (scalars for a single column), ordered by ``row_id`` if present, then by ``columns``."""
    sorted_df = df.orderBy("row_id" if "row_id" in df.columns else columns[0], *columns)
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in sorted_df.select(*columns).collect()
    ]


def _apply_overrides(defaults, overrides):
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not MISSING
    }


def make_event(**overrides):
    defaults = {
        "eventId": "e1",
        "event": "SubscriptionRenewedEvent",
        "success": "true",
        "clientCode": "AA",
        "subscriptionId": "s1",
        "invoiceId": "i1",
        "currency": "USD",
        "amount": "100.00",
        "eventDateTime": "09/Jul/2025:12:00:00 +0000",
        "quotaFromDate": "2025-07-01",
        "quotaToDate": "2025-07-31",
    }
    return json.dumps(_apply_overrides(defaults, overrides))


def make_tenant(
    code="AA", timezone="Europe/Madrid", currency="EUR", name="Made-up Air"
):
    return json.dumps(
        {
            "clientCode": code,
            "client_name": name,
            "reporting_timezone": timezone,
            "reporting_currency": currency,
        }
    )


def make_fx_quote(currency, rate, day="2025-07-31"):
    return json.dumps({"date": day, "currency": currency, "eur_per_unit": rate})


def amadeus(
    locator="AAA001",
    name="PAX ONE",
    route="JED,DOH",
    day="2025-01-20",
    status="HK",
    ticket="1000000000001",
):
    return f"{locator},2025-01-10 08:00:00,A,{name},{route},ZZ101,{day},{status},FB1,{ticket}"


def sabre(
    locator="SSS001",
    name="PAX ONE",
    route="JED,DOH",
    day="2025-01-20",
    status="OK",
    ticket="",
    member="",
):
    return f"{locator},2025-01-02 08:00:00,{name},{member},{route},ZZ101,{day},{status},ECONOMY,{ticket}"


def make_vueling_booking(
    locator="VVV001",
    names=("Pax One",),
    routes=("BCN,SVQ",),
    day="2025-01-20",
    total=45.99,
    **overrides,
):
    flights = [
        dict(zip(("origin", "destination"), route.split(","))) for route in routes
    ]
    defaults = {
        "booking_reference": locator,
        "created_at": "2025-01-05T10:00:00Z",
        "passengers": [{"name": name, "type": "adult", "seat": "1A"} for name in names],
        "flights": [
            flight | {"flight_number": "ZZ101", "departure_date": day}
            for flight in flights
        ],
        "price": {"currency": "EUR", "total": total},
    }
    return _apply_overrides(defaults, overrides)


def make_plan(name, *prices, period="MONTHLY", **overrides):
    phase = _apply_overrides(
        {"type": "EVERGREEN", "recurringPrice": {"prices": list(prices)}},
        {"billingPeriod": period},
    )
    return _apply_overrides(
        {
            "name": name,
            "visible": True,
            "product": "P1",
            "phases": [phase],
            "quota": {"limit": 10},
        },
        overrides,
    )


def catalog(*plans, effective="2025-07-01T00:00:00.000Z", **overrides):
    return json.dumps(
        _apply_overrides(
            {"type": "PASSES", "effectiveDate": effective, "items": list(plans)},
            overrides,
        ),
        indent=1,
    )


def _make_landed_rows(feed, records):
    """Yield rows with ``row_id`` starting at 1. A dict overrides columns; any other value sets the text column."""
    for row_id, record in enumerate(records, start=1):
        defaults = {
            "row_id": row_id,
            "file_path": f"{feed.folder}/{row_id}.txt",
            "landed_at": LANDED_AT,
            "hub": "H1",
        }
        yield defaults | (
            record if isinstance(record, dict) else {feed.text_column: record}
        )


def make_landed_df(spark, feed, *records):
    """Create a DataFrame of landed records for a feed."""
    return make_df(spark, feed.schema, _make_landed_rows(feed, records))


def make_bookings_df(spark, *rows):
    """Create a DataFrame of standardized bookings. Each row is a dict of overrides for the default booking."""
    column_types = BOOKING_TYPES | {
        "landed_at": "timestamp_ntz",
        "frequent_flyer_number": "string",
    }
    defaults = {
        "source_system": "Amadeus",
        "booking_id": "B1",
        "passenger_name": "PAX ONE",
        "origin": "AAA",
        "destination": "BBB",
        "flight_number": "ZZ1",
        "departure_date": LANDED_AT.date(),
        "landed_at": LANDED_AT,
    }
    schema = ",".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return make_df(
        spark,
        schema,
        [
            defaults | {"row_id": row_id} | row
            for row_id, row in enumerate(rows, start=1)
        ],
    )


def write_store(root, **tables):
    """Write a landing store, creating empty tables for any that are not provided."""
    for feed in ALL_FEEDS:
        pq.write_table(
            _to_arrow_table(
                _make_landed_rows(feed, tables.get(feed.name, [])), feed.schema
            ),
            root / f"{feed.name}.parquet",
        )
    for name, schema in (
        (POLLS_TABLE, POLLS_SCHEMA),
        (SCHEDULE_TABLE, SCHEDULE_SCHEMA),
    ):
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), root / f"{name}.parquet"
        )
    return str(root)


def write_file(root, path, text):
    """Write a file atomically via a rename, so a running stream never reads a partial file."""
    target_path = root / path
    target_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target_path.with_name(".unfinished")
    temp_path.write_bytes(text.encode())
    temp_path.rename(target_path)
