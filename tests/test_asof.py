"""The as-of join against a plain loop over all events."""

import datetime as dt
import random

from qualimetry.operators.asof import before_and_after

START = dt.datetime(2024, 3, 30, 20)


def test_before_and_after_matches_a_loop(spark):
    rng = random.Random(5)
    moment = lambda hours: START + dt.timedelta(minutes=30 * rng.randrange(2 * hours))
    links = [(s, s % 4 if s < 20 else None, f"w{s % 3}" if s % 5 else None) for s in range(24)]
    # Half of all events hang on one step; many fall on the same half hour, also on that of a moment.
    events = [(i, 1 if i % 2 else rng.randrange(26), moment(60), rng.choice([None, 5, 7])) for i in range(900)]
    moments = [(i, rng.choice([0, 1, 2, 3, 9, None]), moment(80) if i % 9 else None) for i in range(120)] + [(500, 1, START - dt.timedelta(days=9))] * 2
    got = before_and_after(
        spark.createDataFrame(moments, "nc int, o int, at timestamp_ntz"),
        spark.createDataFrame(events, "id int, s int, ts timestamp_ntz, m int"),
        spark.createDataFrame(links, "s int, o int, w string"),
        "o", "s", "at", "ts", "id", "m",
    )
    got = {(r.o, r["at"]): (r.events_before, r.amount_before, r.events_after, r.amount_after, r.last and (r.last.id, r.last.s, r.last.w, r.last.m)) for r in got.collect()}
    step = {s: (o, w) for s, o, w in links}
    want = {}
    for _, order, at in moments:
        if order is None or at is None:
            continue
        own = [e for e in events if step.get(e[1], (None,))[0] == order]
        sides = [e for e in own if e[2] <= at], [e for e in own if e[2] > at]
        sums = [x for side in sides for x in (len(side), sum(e[3] or 0 for e in side) if any(e[3] for e in side) else None)]
        last = max(sides[0], key=lambda e: (e[2], e[0]), default=None)
        want[order, at] = (*sums, last and (last[0], last[1], step[last[1]][1], last[3]))
    assert got == want
