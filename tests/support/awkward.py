"""Test data for a small landing store in which nearly every record is an edge case.

All records are synthetic, and many are deliberately malformed. Values are sampled from small pools,
so ties, duplicate keys and nulls occur together far more often than in real feeds.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.feeds import (
    MISSING,
    amadeus,
    catalog,
    make_event,
    make_plan,
    make_fx_quote,
    sabre,
    make_tenant,
    make_vueling_booking,
)

_MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "[]",
    "{}",
    "7",
    '{"cut": "of',
    "<html>",
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
]
_NAMES = [
    "ANA LIMA",
    "ana  lima MRS",
    " ANNA LIMA",
    "ANA LIMÁ MS",
    "AN LIM",
    "BO",
    "B",
    "TBA",
    "TBA MR",
    "null",
    "",
    "ИРА",
]
_ROUTES = [
    "AAA,BBB",
    "BBB,AAA",
    "BBB,CCC",
    "ccc ,DDD",
    "DDD,EEE",
    "AAA,CCC",
    "AAA,AAA",
    ",BBB",
    "AAA,NULL",
    'A"\\,BBB',
]
_DAYS = [
    "2024-01-20",
    "2024-12-31",
    "2025-01-20",
    "2025-01-20",
    "2025-01-21",
    "2025-10-02",
    "2025-02-30",
    "",
]
_LOCATORS = [*(f"L{number}" for number in range(25)), "l1 ", "", "Null"]
_CURRENCIES = ["USD", "USD", "EUR", "GBP", "JPY", "usd", None]


def _random_landed_at(rng):
    return datetime(
        2025, rng.choice([3, 6, 7, 7, 9, 11]), rng.choice([1, 9]), rng.choice([0, 2])
    )


def _random_landed_record(rng, column, text, **extra):
    return {
        column: rng.choice(_MALFORMED_PAYLOADS) if rng.random() < 0.06 else text,
        "landed_at": _random_landed_at(rng),
        **extra,
    }


def _random_csv_record(rng, build_record, **kwargs):
    status = rng.choice(["HK", "OK", "HL", "XX", "xx", "", "TK"])
    ticket = rng.choice(["", "0000000000000", "null", f"{rng.randrange(150):013d}"])
    fields = [rng.choice(pool) for pool in (_LOCATORS, _NAMES, _ROUTES, _DAYS)]
    record = build_record(*fields, status, ticket, **kwargs)
    return _random_landed_record(
        rng,
        "c1",
        rng.choice([record] * 8 + [record + ",extra", record.rsplit(",", 3)[0]]),
    )


def _random_vueling_booking(rng):
    booking = make_vueling_booking(
        rng.choice([*_LOCATORS, None, 17]),
        rng.sample([*_NAMES, None], rng.randrange(4)),
        rng.sample(_ROUTES, rng.randrange(4)),
        rng.choice([*_DAYS, None]),
        rng.choice([1.005, 80, "12.50", 0, -3.335, None, "n/a"]),
        created_at=rng.choice(
            [
                "2025-03-09T02:30:00Z",
                "2025-01-31T23:30:00.5-05:00",
                "2025-07-04T08:00:00Z",
                None,
                "",
            ]
        ),
    )
    duplicates = [
        passenger | {"type": rng.choice(["child", None])}
        for passenger in booking["passengers"][:1]
    ]
    overrides = [
        {},
        {},
        {"passengers": booking["passengers"] + duplicates},
        {"passengers": "two"},
        {"price": 5},
    ]
    return booking | rng.choice([*overrides, {"flights": [None, 3]}])


def _random_event(rng):
    start = date(2024, 1, 1) + timedelta(
        days=rng.choice([0, 29, 30, 31, 60]) + 91 * rng.randrange(8)
    )
    end = start + timedelta(
        days=rng.choice([29, 29, 30, 0, -5, 79, 80, 100, 101, 360, 370, 371])
    )
    event_ts = datetime.combine(start, datetime.min.time()) + timedelta(
        days=rng.choice([0, 0, 1, 14, 15])
    )
    text = make_event(
        eventId=rng.choice([None, *(f"e{rng.randrange(400)}" for _ in range(9))]),
        event=rng.choice(
            [
                "SubscriptionRenewedEvent",
                "SubscriptionRenewalFailedEvent",
                "Other",
                None,
            ]
        ),
        success=rng.choice(
            ["true", "true", "TRUE", True, "false", False, "1", MISSING]
        ),
        clientCode=rng.choice(["AA", "AA", "BB", "CC", "DD", "ZZ", None]),
        subscriptionId=rng.choice(["s1", "s2", "s3", "s4", "", 5, None]),
        invoiceId=rng.choice(["i1", "i2", "i3", None]),
        currency=rng.choice(_CURRENCIES),
        amount=rng.choice(
            [
                "100.00",
                "100.00",
                "120",
                49.995,
                "0",
                "-0.05",
                "9999999999.99",
                "0.01",
                None,
                "1,5",
            ]
        ),
        eventDateTime=rng.choice(
            [f"{event_ts:%d/%b/%Y:%H:%M:%S} {zone}" for zone in ("+0000", "+0530")] * 5
            + [None]
        ),
        quotaFromDate=rng.choice([str(start)] * 4 + [MISSING]),
        quotaToDate=rng.choice([str(end)] * 20 + [None, "", "1/2/2025"]),
        paidFromDate=rng.choice([MISSING, MISSING, str(end)]),
        billingPeriod=rng.choice(
            [MISSING, MISSING, "annual", "QUARTERLY", " MONTHLY", "WEEKLY"]
        ),
        baseProduct=rng.choice(["A", "A", "B", None]),
        hub=rng.choice(["H1", "H1", "H 2+%", None]),
    )
    payload = text.replace(", ", ",\n") if rng.random() < 0.05 else text
    return _random_landed_record(
        rng, "payload", payload, sender=rng.choice(["AA", "BB", None])
    )


def _regular_renewal_events():
    """Yield a year of valid monthly renewals for one subscription, spanning the catalog's price changes."""
    for day in (date(2024, month, 5) for month in range(1, 13)):
        dates = {
            "quotaFromDate": str(day),
            "quotaToDate": MISSING,
            "eventDateTime": f"{day:%d/%b/%Y}:08:00:00 +0000",
        }
        yield make_event(
            eventId=f"loyal-{day}",
            subscriptionId="loyal",
            baseProduct="A",
            hub="H1",
            **dates,
        )


def _payment_outage_events():
    """Yield events for a tenant whose payments all succeed on one day and all fail on the next."""
    for index, (day, success) in enumerate([(1, "true")] * 40 + [(2, "false")] * 6):
        ids = dict.fromkeys(
            ("eventId", "subscriptionId", "invoiceId"), f"outage-{index}"
        )
        yield make_event(
            clientCode="EE",
            success=success,
            eventDateTime=f"0{day}/Jul/2025:09:00:00 +0000",
            **ids,
        )


def _random_fx_quote(rng):
    day = f"{rng.choice([2024, 2025])}-{rng.randint(1, 12):02d}-{rng.choice([27, 28, 28, 31])}"
    rate = rng.choice(
        [0.93, 0.93, 9.3, 1, 1.1234565, "0.051", 0.00001, 0, -1, None, "n/a", 1e13]
    )
    return _random_landed_record(
        rng,
        "payload",
        make_fx_quote(rng.choice(_CURRENCIES), rate, rng.choice([day] * 15 + [None])),
    )


def _random_catalog_document(rng):
    prices = [
        "USD 100.00",
        "USD 120",
        "USD 99.995",
        "EUR 100",
        "USD  5",
        "USD abc",
        "usd 1",
        "US$ 2",
        "GBP",
        None,
    ]
    plans = [
        make_plan(
            rng.choice(["A", "A", "B", "C", None]),
            *rng.sample(prices, rng.randrange(4)),
            period=rng.choice(["MONTHLY", "MONTHLY", "ANNUAL", MISSING]),
            quota=rng.choice(
                [{"limit": 10}, {"limit": 12}, {"limit": 1.5}, {}, None, MISSING]
            ),
            visible=rng.choice([True, False, "maybe", MISSING]),
            rules=rng.choice(
                [MISSING, MISSING, None, {"a.b": [[{"deep": {}}]]}, [1, 2], [2, 1]]
            ),
        )
        for _ in range(rng.randrange(4))
    ]
    if rng.random() < 0.8:
        plans.append(
            make_plan(
                "A",
                rng.choice(prices[:2]),
                "EUR 100",
                period=rng.choice(["MONTHLY"] * 4 + ["ANNUAL"]),
            )
        )
    times = [
        f"{day}T00:00:00.000Z"
        for day in (
            "2024-01-01",
            "2024-04-01",
            "2024-04-15",
            "2024-09-30",
            "2025-03-31",
        )
    ]
    products = [
        {"name": "P1", "category": category, "network": "É"}
        for category in rng.sample("xy", rng.randrange(3))
    ]
    effective = rng.choice(
        [*times, *times, "2031-01-01T05:00:00+02:00", MISSING, "soon"]
    )
    return catalog(
        *plans,
        *rng.choice([[], [], [None], ["text"]]),
        effective=effective,
        products=products,
    )


def _reserialize_json(rng, document):
    return json.dumps(
        json.loads(document),
        sort_keys=rng.random() < 0.5,
        ensure_ascii=rng.random() < 0.5,
    )


def _random_archive_file(rng, index, document):
    ts_partition = rng.choice(
        ["ts=2025-03-09T02:30:00Z/", "ts=2025-03-10T09%3A30%3A00Z/", "ts=latest/", ""]
    )
    hub = rng.choice(["H1", "H1", "H 2+%", f"H{index}"])
    day = ("x", "2025-06-30", "2025-07-01", "2025-01-01", "2025-02-30")[index % 5]
    path = f"catalog/hub={hub}/effective_date={day}/{ts_partition}snapshot é{index % 50}.json"
    return _random_landed_record(
        rng, "payload", _reserialize_json(rng, document), hub=hub, file_path=path
    )


def _random_poll(rng, poll_id, document):
    text = rng.choice(
        [_reserialize_json(rng, document)] * 9 + [rng.choice(_MALFORMED_PAYLOADS)]
    )
    return (
        poll_id,
        rng.choice(["H1", "H 2+%"]),
        _random_landed_at(rng) + timedelta(microseconds=rng.randrange(2)),
        text,
    )


def _random_schedule_period(rng, row_id):
    origin, destination = (*rng.choice(_ROUTES).split(","), None)[:2]
    dates = rng.choice([date(2024, 1, 1), date(2025, 3, 1), None]), rng.choice(
        [date(2025, 2, 1), date(2099, 12, 31)]
    )
    times = rng.choice([0, 600, 700, 1439, 1440, None]), rng.choice([90, 90, 1500, 0])
    return (
        row_id,
        _random_landed_at(rng),
        rng.choice(["ZZ101", "zz101 ", None]),
        origin,
        destination,
        *dates,
        *times,
    )


def tables(seed=7):
    """Generate the records for every table, keyed by table name."""
    rng = random.Random(seed)
    documents = [_random_catalog_document(rng) for _ in range(45)]
    polls = [
        _random_poll(rng, poll_id, rng.choice(documents[:5])) for poll_id in range(60)
    ]
    tenants = [
        make_tenant(),
        make_tenant(),
        make_tenant("BB", "Pacific/Auckland", "GBP"),
        make_tenant("BB", "America/Lima", "USD", None),
    ]
    return {
        "amadeus_lines": [_random_csv_record(rng, amadeus) for _ in range(250)],
        "sabre_lines": [
            _random_csv_record(
                rng, sabre, member=rng.choice(["M1", " m1", "M2", "null", ""])
            )
            for _ in range(250)
        ],
        "vueling_files": [
            _random_landed_record(
                rng,
                "payload",
                json.dumps(
                    [_random_vueling_booking(rng) for _ in range(rng.randrange(6))],
                    indent=1,
                ),
            )
            for _ in range(70)
        ],
        "renewal_lines": [
            *(_random_event(rng) for _ in range(700)),
            *_regular_renewal_events(),
            *_payment_outage_events(),
        ],
        "tenant_lines": [
            *tenants,
            make_tenant("CC", "Mars/Base", "usd"),
            make_tenant("DD", None, None),
            make_tenant(None),
            *_MALFORMED_PAYLOADS,
        ],
        "fx_lines": [_random_fx_quote(rng) for _ in range(500)],
        "catalog_files": [
            _random_archive_file(rng, index, rng.choice(documents))
            for index in range(60)
        ],
        "catalog_polls": polls + polls[::7],
        "flight_schedule": [
            _random_schedule_period(rng, row_id) for row_id in range(200)
        ],
    }
