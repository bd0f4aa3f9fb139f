"""Buyers, paths, anomalies and stored periods on random made-up events, against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict
from itertools import permutations
from statistics import median

import pytest
from pyspark.sql import functions as F

from shopfunnel.operators.funnel import funnel
from shopfunnel.operators.lines import funnel_lines
from shopfunnel.plans import anomalies, buyers, paths, period_store
from shopfunnel.sources.schema import EVENT_SCHEMA

from . import fixtures

START = dt.datetime(2024, 1, 1)


def event(hours, name, user, order=None, items=(), session=None, channel=None, revenue=None):
    """``items`` are (id, category, sub-category, price)."""
    at = START + dt.timedelta(hours=hours)
    day = f"{at:%Y%m%d}"
    lines = [(i, f"name {i}", None, None, c, s, None, price, 1, 2.5) for i, c, s, price in items]
    params = [] if session is None else [("ga_session_id", (None, session, None, None))]
    return (day, at, name, params, user, None, lines, (order, revenue, None, None), ((channel, None, None, None),), None, None, day)


@pytest.fixture(scope="module")
def log():
    rng = random.Random(8)
    made = []
    for n in range(160):
        user, hours = rng.choice(["a", "b", "c", "d", "e", None]), rng.choice([rng.randrange(24 * 40), 24 * rng.randrange(9)])
        items = [(rng.choice(["1", "2", "3", "", None]), rng.choice(["X", " X", "Y", None]), rng.choice(["ß", "SS ", "t", "U", None]), rng.choice([1.0, 2.5, 4.0, None])) for _ in range(rng.randrange(4))]
        kind = rng.choice(["view_item", "purchase", "session_start"])
        order = rng.choice([f"T{n}", f"T{n - n % 3}", "(not set)", None]) if kind == "purchase" else None
        made.append(event(hours, kind, user, order, items, rng.randrange(30), rng.choice(["Email", "Search", "", None]), rng.choice([10.0, 7.0, None])))
    return made + made[:20]


@pytest.fixture(scope="module")
def events(spark, log):
    return spark.createDataFrame(log, EVENT_SCHEMA)


def orders_of(log, of_items):
    """(browser, order) -> (earliest time, labels)."""
    found = {}
    for _, at, name, _, user, _, items, ecommerce, *_ in log:
        if name == "purchase" and user and ecommerce[0] not in (None, "(not set)"):
            first, labels = found.get((user, ecommerce[0]), (at, set()))
            found[user, ecommerce[0]] = (min(first, at), labels | {x for i in items if (x := of_items(i))})
    return found


def test_waits_equal_a_plain_count(events, log):
    orders, last = orders_of(log, lambda i: (i[4] or "").strip() or "(not set)"), max(r[1] for r in log)
    waits = defaultdict(list)
    for (user, _), (at, labels) in orders.items():
        later = [t for (u, _), (t, _) in orders.items() if u == user and t > at]
        for c in labels:
            waits[c].append((((min(later) if later else last) - at).days, bool(later)))
    want = {}
    for c, all_waits in waits.items():
        share = 1.0
        for d in sorted({d for d, ended in all_waits if ended}):
            at_risk, ended = sum(w >= d for w, _ in all_waits), all_waits.count((d, True))
            share *= 1 - ended / at_risk
            want[c, d] = (at_risk, ended, pytest.approx(share))
    assert {(r.category, r.days): (r.at_risk, r.reordered, r.still_waiting) for r in buyers.time_to_next_order(events).collect()} == want


def test_patterns_equal_a_search_of_all_sequences(events, log):
    histories = defaultdict(lambda: defaultdict(set))
    for (user, _), (at, labels) in orders_of(log, lambda i: (i[5] or "").strip().upper()).items():
        histories[user][at] |= labels
    repeated = len([u for u in histories if sum(k[0] == u for k in orders_of(log, lambda i: None)) > 1])

    def follows(history, pattern):
        steps = iter(sorted(history.items()))
        return all(any(label in labels for _, labels in steps) for label in pattern)

    def browsers(pattern):
        return sum(follows(h, pattern) for h in histories.values())

    waiting, want = [(x,) for x in ("SS", "T", "U")], {}
    while waiting:
        pattern = waiting.pop()
        n = browsers(pattern)
        if n >= max(2, 0.4 * repeated):
            if len(pattern) > 1:
                want[pattern] = (n, pytest.approx(n / browsers(pattern[:-1])))
            waiting += [(*pattern, x) for x in ("SS", "T", "U")]
    found = buyers.next_purchases(events, least_share=0.4).collect()
    assert want and {tuple(r.pattern): (r.browsers, r.confidence) for r in found} == want and len(found) == len(want)


def test_prices_equal_a_look_back_over_all_views(events, log):
    views, want = [], {}
    for _, at, name, _, user, _, items, ecommerce, *_ in log:
        for i in items:
            if user and i[0]:
                if name == "view_item" and i[7] is not None:
                    views.append((user, i[0], at, i[7]))
                elif name == "purchase" and ecommerce[0] not in (None, "(not set)"):
                    first, price = want.get((user, ecommerce[0], i[0]), (at, None))
                    want[user, ecommerce[0], i[0]] = (min(first, at), min((p for p in (price, i[7]) if p is not None), default=None))
    for (user, order, item), (at, paid) in want.items():
        before = max(((t, -p) for u, i, t, p in views if (u, i) == (user, item) and t < at), default=(None, None))
        seen = None if before[1] is None else -before[1]
        want[user, order, item] = (at, paid, before[0], seen, None if None in (paid, seen) else paid - seen)
    found = buyers.price_at_order(events).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want)


def test_paths_of_three_browsers(spark):
    made = [
        event(1, "session_start", "a", session=1, channel="Email"), event(2, "session_start", "a", session=2, channel="Search"),
        event(24 * 70, "purchase", "a", "T1", channel="Direct", revenue=60.0),
        # A second order without a visit since, and a visit that leads nowhere.
        event(24 * 70 + 1, "purchase", "a", "T2", channel="Direct", revenue=40.0), event(24 * 90, "session_start", "a", session=3, channel="Email"),
        event(5, "session_start", "b", session=1, channel="Search"),
    ]
    found = {r.channel: tuple(r)[1:] for r in paths.path_attribution(spark.createDataFrame(made, EVENT_SCHEMA)).collect()}
    # Paths: Email-Search won, Direct won, Email lost, Search lost. From Email half go on to
    # Search, from where half are won: 1/4 Direct + 1/4 Search * 1/2 + 1/2 Email * 1/4 = 1/2.
    effects = {"Direct": 0.5, "Search": 0.5, "Email": 0.25}
    assert found == {c: pytest.approx((e, e / 1.25, e / 1.25 * 100)) for c, e in effects.items()}
    assert paths.path_attribution(spark.createDataFrame(made[:2], EVENT_SCHEMA)).count() == 0


def test_path_steps_equal_a_walk_along_each_browser(events, log):
    orders, visits = {}, {}
    for _, at, name, params, user, _, _, ecommerce, click, *_ in log:
        group = "Unassigned" if click[0][0] is None else click[0][0]
        if name == "purchase" and ecommerce[0] not in (None, "(not set)"):
            entry = (at, -(ecommerce[1] or 0.0), user is not None, user or "", group)
            orders[ecommerce[0]] = min(orders.get(ecommerce[0], entry), entry)
        elif name == "session_start" and user:
            key = f"{user}-{params[0][1][1]}"
            visits[key] = min(visits.get(key, (at, group, user)), (at, group, user))
    lines = defaultdict(list)
    for key, (at, group, user) in visits.items():
        lines[user].append((at, 0, key, group))
    for key, (at, _, known, user, group) in orders.items():
        lines[user if known else ("", key)].append((at, 1, key, group))
    want = Counter()
    for line in lines.values():
        path = []
        for _, bought, _, group in sorted(line):
            if bought:
                path = path or [group]
                want.update(zip([None, *path], [*path, "won"]))
                path = []
            else:
                path.append(group)
        if path:
            want.update(zip([None, *path], [*path, "lost"]))
    steps, _ = paths.path_steps(events)
    ends = {paths.WON: "won", paths.LOST: "lost"}
    assert {(r.s.a.channel, ends.get(r.s.b.kind, r.s.b.channel)): r.n for r in steps.collect()} == want


def test_anomalies_equal_a_full_calendar(spark):
    rng, made = random.Random(1), []
    for day in range(7 * 14):
        sessions = 0 if day == 80 else 30 if day == 71 else 6 + rng.randrange(3)
        made += [event(24 * day + 1, "view_item", f"u{k}", items=[("1", "X", None, None)], session=1) for k in range(sessions)]
    made += [event(24 * 75, "view_item", f"u{k}", items=[("1", "Rare", None, None)], session=1) for k in range(5)]
    first, last = (START + dt.timedelta(days=56)).date(), (START + dt.timedelta(days=97)).date()
    figures = Counter((r[0], r[6][0][4]) for r in made)
    want = {}
    for day in range(56, 98):
        for c in ("X", "Rare"):
            before = [figures[f"{START + dt.timedelta(days=day - 7 * k):%Y%m%d}", c] for k in range(1, 9)]
            value, usual = figures[f"{START + dt.timedelta(days=day):%Y%m%d}", c], median(before)
            spread = max(1, usual**0.5, 1.4826 * median(abs(x - usual) for x in before))
            if abs(value - usual) > 4 * spread:
                want[f"{START + dt.timedelta(days=day):%Y-%m-%d}", c] = (value, usual, pytest.approx((value - usual) / spread))
    found = anomalies.daily_anomalies(spark.createDataFrame(made, EVENT_SCHEMA), first, last).collect()
    assert {(r.day, r.category): tuple(r)[3:] for r in found} == want and len(want) == 2 and {r.measure for r in found} == {"sessions"}


def test_stored_periods_equal_the_funnel_over_events(spark, events):
    store = os.path.join(tempfile.mkdtemp(prefix="shopfunnel-test-"), "pieces")
    days = [dt.date(2024, 1, d) for d in (1, 3, 9, 20, 31)]
    periods = [(min(p), max(p)) for p in [*permutations(days, 2), *((d, d) for d in days), (dt.date(2020, 1, 1), dt.date(2020, 1, 9))]]
    asked = spark.createDataFrame(periods, "period_start date, period_end date")

    def check(log):
        lines = funnel_lines(log).withColumn("shard", F.to_date("table_suffix", "yyyyMMdd"))
        spans = F.broadcast(asked.distinct())
        want = funnel(lines.join(spans, F.col("shard").between(F.col("period_start"), F.col("period_end"))), ["period_start", "period_end", "category"])
        found = period_store.answer_periods(spark, store, asked)
        assert found.columns == want.columns and sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))

    both = events.unionByName(fixtures.events(spark))
    period_store.add_pieces(both, store)
    check(both)
    # Two shards come again: one with fewer events, one without any product line.
    again = both.where("table_suffix = '20240103' and event_name = 'view_item' or table_suffix = '20240109' and size(items) = 0")
    assert again.select("table_suffix").distinct().count() == 2
    period_store.add_pieces(again, store)
    check(both.where("table_suffix not in ('20240103', '20240109')").unionByName(again))
