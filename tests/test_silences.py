"""Alerts on vehicles that stopped sending, against a plain loop over the messages."""

import datetime as dt
import json
import random
from collections import Counter

import pytest

from tests.test_loads_and_alerts import START, _forget_last_commit, _land
from tributary.plans.silences import read_silences, silence_stream
from tributary.sources.topics import Topic, read_topic, stream_topic
from tributary.streaming import drain

HOUR = dt.timedelta(hours=1)


def _positions(n: int = 400) -> list[tuple]:
    """Made-up positions in arrival order, with silences of an hour, of a microsecond more, and of days."""
    draw = random.Random(3)
    out, at = [], START
    for i in range(n):
        at += draw.choice([dt.timedelta(0), dt.timedelta(minutes=7), dt.timedelta(minutes=20), HOUR, HOUR + dt.timedelta(microseconds=1)])
        bus = draw.choice(["1", "1", "1", "1", "2", "3" if i < n // 2 else "1", "", None])
        value = draw.choice([None, b"{", b'{"busId": 4}']) if i % 9 == 0 or i == n - 1 else json.dumps({"busId": bus}).encode()
        out.append((None, value, "busLine", 0, i, at, 0))
    return out


def _expected(rows):
    last, out = {}, set()
    for _, value, _, _, _, at, _ in rows:
        try:
            bus = json.loads(value or b"{").get("busId")
        except ValueError:
            continue
        if not isinstance(bus, str):
            continue
        if bus in last and at - last[bus] > HOUR:
            out.add((bus, last[bus], at))
        last[bus] = at
    return out | {(bus, at, None) for bus, at in last.items() if rows[-1][5] - at > HOUR}


@pytest.mark.parametrize("cuts", [[], [1, 150, 151, 300, 399]])
def test_silences_do_not_depend_on_batches(spark, scratch, cuts):
    rows = _positions()
    alerts = Topic("silences", path=f"{scratch}/alerts")
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        _land(spark, rows[a:b], f"{scratch}/topic")
        messages = stream_topic(spark, Topic("busLine", path=f"{scratch}/topic"))
        drain(silence_stream(messages, alerts, f"{scratch}/state", bounded=True, compact_every=2))
        if i == 3:
            _forget_last_commit(spark, f"{scratch}/state/checkpoints/silences")
        got = read_silences(spark, alerts).collect()
        utc = [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in got]
        assert Counter(utc) == Counter(_expected(rows[:b]))
    values = [r["value"] for r in read_topic(spark, alerts).collect()]
    assert len(values) == len(set(values)) > 20  # no alert twice
