"""Generate a small synthetic feed with deliberately injected data quality issues.

Timestamps use a coarse grid with up to 1 microsecond of jitter, so ties and boundary cases are common.
"""

import json
import math
import random
from datetime import timedelta, timezone

from tests.rows import at
from tickfold.schemas import DEFAULT_ASSETS

ASSETS = [*DEFAULT_ASSETS, "Bitcoin", "bitcoin ", "café/😀", "\uffee", ""]
WATCHLIST_ASSETS = [*ASSETS, "flat", "typo"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"null",
    b"{}",
    b'{"id": "bitcoin", "current_price": ',
    b'{"id": "bitcoin"} trailing',
    b'[{"id": "bitcoin"}]',
    b'{"id": "bit\xffcoin"}',
    b"{'id': 'bitcoin'}",
    b'{"id": "solana", "id": "bitcoin", "market_cap": 5, "market_cap": "5"}',
]
MALFORMED_BODIES = [
    None,
    "",
    " \n\t",
    "[]",
    "[ ]\n",
    "null",
    "7",
    "<html>",
    '[{"id": "bitcoin"}',
    '[{"id": "bitcoin"}] []',
    '[null, 1, "{\\"id\\": \\"bitcoin\\"}", [{"id": "bitcoin"}]]',
    '{"status": {"error_code": 429}}',
    '{"status": {"error_code": 500}}',
    '{"status": {"error_code": "429"}}',
    '{"status": "down"}',
]


def build_feed(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    history = _history(rng)
    messages = _generate_messages(rng)
    return {
        "market_snapshots": _generate_snapshots(rng),
        "watchlists": [
            (rng.randrange(4), rng.choice(WATCHLIST_ASSETS)) for _ in range(30)
        ],
        "quote_messages": messages,
        "consumer_offsets": _generate_commits(rng, messages),
        "tick_batches": _generate_ticks(rng),
        "batch_runs": [
            (
                batch_id,
                at(hours=2 * batch_id),
                "store is away\nretry" if rng.random() < 0.3 else None,
            )
            for batch_id in range(-2, 44)
            if rng.random() < 0.85
        ],
        "price_history": history,
        "latest_index": _index(rng, history),
    }


def _jitter(rng):
    return timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))


def _random_timestamp(rng, hours):
    return at(minutes=30 * rng.randrange(2 * hours)) + _jitter(rng)


def _maybe_corrupt(rng, value, replacements=EDGE_CASE_NUMBERS, chance=0.1):
    return rng.choice(replacements) if rng.random() < chance else value


def _history(rng):
    rows = [(None,) * 5] * 2 + [("once", at(days=-20_000), 3.0, 1.0, 1.0)]
    market_drift = 0.0
    for step in range(5 * 72):
        market_drift += rng.gauss(0, 0.01)
        for scale, asset in enumerate([*ASSETS, "flat"], 1):
            if 150 < step < 160 or rng.random() < (
                0.9 if asset in ASSETS[4:6] else 0.05
            ):
                continue
            drift = market_drift if scale % 2 else rng.gauss(0, 0.02)
            price = round(scale * math.exp(drift + rng.gauss(0, 0.004)), 2)
            if asset == "tether":
                price = rng.choice([1.0, 1.0, 0.99, 1.01, 0.97, 1.02])
            price = (
                4.0
                if asset == "flat"
                else _maybe_corrupt(rng, price, [price * 8], 0.002)
            )
            timestamp = at(minutes=20 * step) + _jitter(rng)
            row = (
                _maybe_corrupt(rng, asset, [None], 0.01),
                _maybe_corrupt(rng, timestamp, [None], 0.01),
                _maybe_corrupt(rng, price, chance=0.03),
                _maybe_corrupt(rng, float(rng.randrange(1, 4) * scale**2)),
                _maybe_corrupt(rng, float(100 * rng.randrange(1, 4))),
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
            if asset != "flat" and rng.random() < 0.05:
                rows.append(
                    (asset, timestamp, rng.choice([price, price + 0.01]), 9.0, None)
                )
    rng.shuffle(rows)
    return rows


def _index(rng, history):
    documents = [
        ("retired", at(days=1), 1.0, None, 300.0),
        ("undated", None, None, None, None),
    ]
    for n, asset in enumerate(ASSETS):
        timestamped_rows = [row for row in history if row[0] == asset and row[1]]
        _, timestamp, price, volume, market_cap = max(
            timestamped_rows, key=lambda row: row[1]
        )
        lag = timedelta(hours=[0, 0, 0, -1, 1, 30][n % 6])
        quoted_at = None if asset == "" else timestamp - lag
        documents.append(
            (
                asset,
                quoted_at,
                _maybe_corrupt(rng, price, chance=0.3),
                volume,
                market_cap,
            )
        )
    return documents


def _generate_quote(rng, asset):
    timestamp = _random_timestamp(rng, hours=12)
    timestamp_variants = [
        timestamp.astimezone(timezone(timedelta(hours=5.5))).isoformat(),
        int(timestamp.timestamp()),
    ]
    fields = {
        "id": _maybe_corrupt(rng, asset, [None, 42, True, "solana"]),
        "symbol": asset[:3],
        "name": f'{asset} "\\\t{{',
        "last_updated": _maybe_corrupt(
            rng, timestamp.isoformat(), [*timestamp_variants, None, "pending", 1.5], 0.3
        ),
        "venue": _maybe_corrupt(
            rng, {"id": "desk", "current_price": 0.5}, [[], None, False], 0.5
        ),
    }
    for name in ("current_price", "market_cap", "total_volume"):
        fields[name] = _maybe_corrupt(
            rng, rng.randrange(1, 9) / 2, [None, math.nan, "1.5", "NaN", 3]
        )
    selected_fields = rng.sample(sorted(fields), rng.choice([8, 8, 8, 6]))
    return {
        _maybe_corrupt(rng, name, [name.upper()], 0.02): fields[name]
        for name in selected_fields
    }


def _generate_messages(rng):
    rows, last_offsets = [], {}
    for timestamp in sorted(_random_timestamp(rng, hours=72) for _ in range(500)):
        asset = rng.choice(["bitcoin"] * 4 + ASSETS)
        topic_partition = (
            "crypto_" + asset,
            rng.randrange(3) if asset == "bitcoin" else 0,
        )
        last_offset = last_offsets.get(topic_partition, rng.choice([0, 2**33]))
        last_offsets[topic_partition] = last_offset + rng.choice([1, 1, 1, 2, 90])
        payload = json.dumps(
            _generate_quote(rng, asset), ensure_ascii=rng.random() < 0.5
        ).encode()
        rows.append(
            (
                *topic_partition,
                last_offsets[topic_partition],
                timestamp,
                _maybe_corrupt(rng, payload, MALFORMED_PAYLOADS),
            )
        )
    return rows


def _generate_commits(rng, messages):
    rows = [("history", "crypto_gone", 0, 5, at(days=1))]
    for topic, partition, offset, timestamp, _ in rng.sample(messages, 16):
        committed_offset = offset + rng.choice([0, 0, 0, -10_000, 10_000])
        rows += [
            (
                rng.choice(["history", "latest"]),
                topic,
                partition,
                committed_offset,
                timestamp,
            )
        ] * 2
    return [*rows, ("latest", *messages[-1][:4])]


def _generate_snapshots(rng):
    rows = []
    for snapshot_id in rng.sample(range(1000), 150):
        quotes = [_generate_quote(rng, asset) for asset in rng.choices(ASSETS, k=4)]
        body = json.dumps(
            [_maybe_corrupt(rng, quote, [None]) for quote in quotes],
            indent=rng.choice([None, 1]),
        )
        fetched_at = at(minutes=5 * rng.randrange(30)) + _jitter(rng)
        malformed_body = MALFORMED_BODIES[len(rows) // 4 % len(MALFORMED_BODIES)]
        rows.append(
            (
                snapshot_id,
                rng.randrange(5),
                fetched_at,
                body if len(rows) % 4 else malformed_body,
            )
        )
    # Simulate duplicate deliveries and stale cached responses.
    for n, (_, collector_id, fetched_at, body) in enumerate(rows[:5] + rows[:3]):
        rows.append(
            (-n - 1, collector_id, fetched_at + timedelta(minutes=10 * (n % 2)), body)
        )
    return rows


def _generate_ticks(rng):
    rows = []
    for n, tick_seq in enumerate(sorted(rng.sample(range(-100, 2**40), 600))):
        asset = rng.choice(["bitcoin"] * 4 + ASSETS + [None])
        batch_id = n // 16
        delay = timedelta(minutes=rng.choice([0, 0, 0, 10, 60, 70, 3000]))
        tick = (
            f"new-{batch_id}" if n % 50 == 0 else asset,
            _maybe_corrupt(rng, "sym", ["SYM", None]),
            _maybe_corrupt(rng, "name", ["name ", None]),
            _maybe_corrupt(rng, rng.choice([1.0, 1.0, 1.01, 1.05, 9.0])),
            _maybe_corrupt(
                rng, float(rng.randrange(1, 1000)), [*EDGE_CASE_NUMBERS, 1e30]
            ),
            _maybe_corrupt(rng, 5.0),
            _maybe_corrupt(
                rng, at(minutes=10 * (n // 2)) - delay + _jitter(rng), [None]
            ),
        )
        rows += [
            (tick_seq, batch_id, *((None,) * 7 if batch_id in (0, 9) else tick))
        ] * (2 if batch_id % 7 == 3 else 1)
    return rows
