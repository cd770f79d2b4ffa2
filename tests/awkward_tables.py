"""Generate a small synthetic dataset of edge cases for the tests.

Timestamps are coarse-grained, so many events tie and many fall exactly on the 30-second,
330-second, 30-minute, 24-hour and 48-hour boundaries. The data is skewed: one tenant has over a
third of all rows.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tallymill.functions.times import DAY, HOUR, MINUTE, first_of_month, utc
from tests.support import write_tables

HOT_TENANT = "hot"
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
KNOWN_TENANTS = [
    HOT_TENANT,
    "a",
    "a ",
    "A",
    "a:b",
    "a|x",
    "",
    "idle",
    "￮",
    "\U0001f600",
]
SENDING_TENANTS = (
    [HOT_TENANT] * 6 + [name for name in KNOWN_TENANTS if name != "idle"] + ["stranger"]
)
EVENT_TYPES = ["api"] * 4 + ["api ", "x|api", "b:api", " "]
RESOURCES = [None, "", "shared", "r" * 300, "￮", "\U0001f600", "main", "main"]
SMALL_QUANTITIES = [
    0.1,
    0.1,
    1.0,
    2.5,
    7.0,
    40.0,
    0.0,
    -3.0,
    0.30000000000000004,
    5e-10,
    4e-10,
]
EXTREME_QUANTITIES = [1e19, -1e19, 1.8e19, float("nan"), float("inf"), float("-inf")]
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
WINDOW_SIZES = {"1 minute": MINUTE, "1 hour": HOUR, "1 day": DAY}


def _make_tiered_config(*tiers):
    tier_configs = [
        tier and {"up_to": tier[0], "unit_price_cents": tier[1]} for tier in tiers
    ]
    return json.dumps({"type": "tiered", "tiers": tier_configs})


VALID_CONFIGS = [
    '{"type": "per_request", "unit_price_cents": 7}',
    '{"type": "per_request", "unit_price_cents": 3, "note": {"type": 5}}',
    '{"type": "per_request", "unit_price_cents": -2}',
    '{"type": "seat_based", "seat_price_cents": 500}',
    _make_tiered_config((1, 10), (2.5, 5), (40, 2), (None, 1)),
    _make_tiered_config((0.1, 9), (0.2, 4)),
    _make_tiered_config((7, 3), (0, 9), (5, 1)),
    _make_tiered_config((-5, 10), None, (None, 1)),
    _make_tiered_config(),
]
INVALID_CONFIGS = [
    '{"type": "seat_based", "seat_price_cents": 9223372036854775807}',
    '{"type": "per_request", "unit_price_cents": 9223372036854775808}',
    '{"type": "per_request", "unit_price_cents": 4.0}',
    '{"type": "per_request", "tiers": [3]}',
    '{"type": "flat"}',
    "null",
    "[]",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        submissions=_generate_submissions(rng),
        event_log=_generate_event_log(rng),
        log_positions=[(0, 0), (1, 301), (2, 10**6), (9, 5)],
        usage_events=_generate_usage_events(rng),
        usage_aggregates=_generate_aggregates(rng),
        window_updates=_generate_updates(rng),
        tenants=[
            (name, "name", rng.choice([0, 2, 3]), _random_signup_time(rng))
            for name in KNOWN_TENANTS
        ],
        pricing_plans=_generate_plans(rng),
        invoices=_generate_invoices(rng),
        invoice_requests=_generate_requests(rng),
        tenant_imports=_generate_tenant_imports(rng),
        plan_imports=_generate_plan_imports(rng),
    )


def _ids(rng, size):
    """Return unique random IDs that are uncorrelated with time and row order."""
    return rng.sample(range(-size, 5 * size), size)


def _random_signup_time(rng):
    return utc(2023, rng.randint(7, 12)) - rng.randint(0, 1) * MICROSECOND


def _quantity(rng):
    return rng.choice(EXTREME_QUANTITIES if rng.random() < 0.04 else SMALL_QUANTITIES)


def _random_arrival_time(rng, days):
    offset = rng.choice([0, 0, 0, 0, 30, 60, 720]) * MINUTE
    return rng.choice(days) + offset + rng.randint(-2, 11) * 30 * SECOND


def _random_event_time(rng, arrival):
    if rng.random() < 0.02:
        return rng.choice(
            [utc(1970, 1), utc(1969, 12, 31, 23) + 59 * MINUTE + MICROSECOND]
        )
    lag = rng.choice([0, 0, 0, 30, 60, 330, 360, 3600, 86400, -30, -330, -360])
    return arrival - lag * SECOND + rng.choice([0, 0, 0, 0, -1, 1]) * MICROSECOND


def _random_body(rng, arrival):
    event = {
        "event_id": rng.choice(["same"] * 20 + ["c", "b:c", *map(str, range(60))]),
        "tenant_id": rng.choice(SENDING_TENANTS),
        "type": rng.choice(EVENT_TYPES),
        "quantity": rng.choice([*SMALL_QUANTITIES, 1.8e19]),
        "resource_id": rng.choice(RESOURCES),
        "timestamp": _random_event_time(rng, arrival).isoformat(),
        "metadata": rng.choice(
            [None, {}, {"\U0001f600": "x", "￮": None}, {"": "", "k": "a,b="}]
        ),
    }
    if rng.random() < 0.15:
        event[rng.choice(list(event))] = rng.choice([None, "", 5, True, [], {"k": 1}])
    if rng.random() < 0.1:
        del event[rng.choice(list(event))]
    text = json.dumps(event, ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [text] * 40 + [None, "", "null", text[:-3], f"[{text}]", f" {text} and more"]
    )


def _generate_submissions(rng):
    days = [utc(2024, 1, 29) + n * DAY for n in range(6)]
    arrivals = [(seq, _random_arrival_time(rng, days)) for seq in _ids(rng, 500)]
    return [(seq, arrival, _random_body(rng, arrival)) for seq, arrival in arrivals]


def _random_log_record(rng, arrival):
    return rng.random() < 0.9, rng.choice([None, "k"]), _random_body(rng, arrival)


def _generate_event_log(rng):
    days = [utc(2024, 1, 20) + n * DAY for n in range(3)]
    arrivals = [(seq, _random_arrival_time(rng, days)) for seq in _ids(rng, 400)]
    return [
        (seq, rng.randrange(4), 2 * n, arrival, *_random_log_record(rng, arrival))
        for n, (seq, arrival) in enumerate(arrivals)
    ]


def _generate_usage_events(rng):
    days = [utc(2023, 12, day) for day in (1, 3, 4)]
    days += [utc(2024, 1, day) for day in (1, 15, 18, 20)]
    rows = []
    for n, row_id in enumerate(_ids(rng, 900)):
        arrival = _random_arrival_time(rng, days)
        tenant = rng.choice(SENDING_TENANTS)
        resource = rng.choice(RESOURCES)
        if resource and resource != "shared" and tenant not in (HOT_TENANT, "a"):
            resource = f"link{SENDING_TENANTS.index(tenant) // 3}"
        event = (tenant, str(n), rng.choice(EVENT_TYPES), _quantity(rng), resource)
        rows.append((row_id, *event, _random_event_time(rng, arrival), arrival))
    return rows


def _random_window(rng, first_day, num_days):
    duration = rng.choice(["1 day", "1 day", "1 day", "1 hour", "1 minute"])
    start = first_day + rng.randrange(num_days) * DAY
    if duration != "1 day":
        start = (
            utc(2024, 1, rng.choice([8, 15, 18, 20, 22]))
            + rng.randint(-2, 2) * WINDOW_SIZES[duration]
        )
    return (
        rng.choice(SENDING_TENANTS),
        rng.choice(EVENT_TYPES),
        duration,
        start,
        start + WINDOW_SIZES[duration],
    )


def _generate_aggregates(rng):
    windows = dict.fromkeys(
        _random_window(rng, utc(2023, 9, 28), 118) for _ in range(1800)
    )
    rows = [
        (*window, _quantity(rng), rng.randint(1, 3), utc(2024, 1, 21))
        for window in windows
    ]
    hours = [utc(2024, 1, 8) + n * HOUR for n in range(336)]
    gapless_series = [
        ("a", "refund", "1 hour", h, h + HOUR, -rng.randint(1, 9), 1, h) for h in hours
    ]
    return rows + gapless_series


def _generate_updates(rng):
    rows = []
    for seq in _ids(rng, 300):
        first_day = rng.choice([utc(2023, 12, 30), utc(2024, 1, 30)])
        tenant, event_type, *window = _random_window(rng, first_day, 4)
        series_key = rng.choice(
            [(tenant, event_type)] * 20 + [(None, event_type), (tenant, None)]
        )
        emitted_at = utc(2024, 1, 20, rng.randrange(3))
        rows.append(
            (seq, *series_key, *window, _quantity(rng), rng.randint(1, 9), emitted_at)
        )
    return rows + rng.sample(rows, 30)


def _random_effective_at(rng):
    days = [
        utc(2023, 10, 20),
        utc(2023, 12),
        utc(2024, 1, 15),
        utc(2024, 2),
        utc(2030, 1),
    ]
    day = rng.choice(days)
    return day + rng.choice([0 * MICROSECOND, MICROSECOND, -MICROSECOND, -HOUR])


def _generate_plans(rng):
    plans = {(HOT_TENANT, "api", utc(2023, 1)): VALID_CONFIGS[4]}
    for tenant in KNOWN_TENANTS:
        for event_type in ["api", "x|api", " "]:
            for effective_at in [
                utc(2023, 1),
                _random_effective_at(rng),
                _random_effective_at(rng),
            ]:
                if rng.random() < 0.7:
                    config = rng.choice(VALID_CONFIGS * 3 + INVALID_CONFIGS)
                    plans.setdefault((tenant, event_type, effective_at), config)
    return [
        (tenant, event_type, config, effective_at)
        for (tenant, event_type, effective_at), config in plans.items()
    ]


def _generate_invoices(rng):
    line = {
        "description": "api",
        "quantity": 1.5,
        "unit_price_cents": 50,
        "total_cents": 50,
    }
    max_charge = {**line, "total_cents": 2**63 - 1}
    max_credit = {**line, "total_cents": 1 - 2**63}
    payloads = [
        [],
        [line],
        [line, line],
        [max_charge, max_charge],
        [max_charge, max_charge, max_credit, max_credit],
        None,
        line,
    ]
    payloads += [[line, None], [{**line, "total_cents": 50.0}]]
    payloads += [[{**line, "description": 5}], [[line]]]
    rows = []
    for invoice_id in _ids(rng, 260):
        start = utc(2023, rng.choice([8, 9, 10, 11, 12, 12]))
        end = (
            first_of_month(start, 1)
            + rng.choice([0, 0, -12, -24, -24 * 40, 24 * 35]) * HOUR
        )
        start += rng.choice([0, 0, 0, 12, 240]) * HOUR
        status = rng.choice(["finalized"] * 3 + ["draft"] * 3 + ["void", "FINALIZED"])
        invoice = (
            start,
            end,
            rng.choice([0, 50, 100, -120]),
            json.dumps(rng.choice(payloads)),
        )
        rows.append(
            (
                invoice_id,
                rng.choice(SENDING_TENANTS),
                *invoice,
                status,
                utc(2024, 1, rng.choice([2, 22])),
            )
        )
    return rows


def _generate_requests(rng):
    days = [utc(2023, 12), utc(2023, 12, 31), utc(2024, 1), utc(2024, 1, 20)]
    rows = [
        (
            request_id,
            rng.choice([*SENDING_TENANTS, None, "idle"]),
            rng.choice(days) + rng.randint(-1, 1) * MICROSECOND,
        )
        for request_id in range(80)
    ]
    return rows + rows[:10]


def _generate_tenant_imports(rng):
    return [
        (
            seq,
            rng.choice(["new", "new", "new ", "newer", "a", "", None]),
            rng.choice(["name", "", None]),
            rng.choice([None, 0, 4]),
            rng.choice([None, utc(2024, 1)]),
            utc(2024, 1, rng.randint(24, 25)),
        )
        for seq in _ids(rng, 25)
    ]


def _generate_plan_imports(rng):
    malformed_configs = [None, "", "{} {}", "1] x", "[1,]", "NaN", "{'type': 'flat'}"]
    return [
        (
            seq,
            rng.choice([*SENDING_TENANTS, "new", None]),
            rng.choice([*EVENT_TYPES, None]),
            rng.choice(
                VALID_CONFIGS * 2
                + INVALID_CONFIGS
                + malformed_configs
                + [' "text" ', "5"]
            ),
            rng.choice([None, _random_effective_at(rng), utc(2023, 1), utc(2024, 2)]),
            utc(2024, 1, rng.randint(24, 25)),
        )
        for seq in _ids(rng, 150)
    ]
