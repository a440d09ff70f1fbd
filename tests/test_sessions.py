"""Next-post recommendations and their replay against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedrank.plans import sessions
from feedrank.schema import LABEL, POST, TIME, USER

DAYS = ["2023-01-28", "2023-01-29", "2023-03-01"]


@pytest.fixture(scope="module")
def rows():
    """Made-up impressions, a third of one user; gaps around half an hour, ties in time, hours without rows."""
    draw, made, clock = np.random.default_rng(7), {}, defaultdict(lambda: datetime(2023, 1, 26, 20))
    for k in range(4000):
        user = "busy" if k % 3 == 0 else f"u{draw.integers(25)}"
        clock[user] += timedelta(seconds=int(draw.choice([0, 60, 600, 1799, 1800, 1801, 5000])))
        made[f"p{draw.integers(30)}", user, clock[user]] = bool(draw.integers(4))
    return [(*key, opened) for key, opened in made.items()]


@pytest.fixture(scope="module")
def log(spark, rows):
    text = [(post, user, at.isoformat(sep=" "), opened) for post, user, at, opened in rows]
    return spark.createDataFrame(text, f"{POST} string, {USER} string, at string, {LABEL} boolean").select(POST, USER, F.to_timestamp("at").alias(TIME), LABEL).repartition(4)


@pytest.fixture(scope="module")
def taken(rows):
    """(post, next post, day), one for each step."""
    by_user, found = defaultdict(list), []
    for post, user, at, opened in rows:
        if opened:
            by_user[user].append((at, post))
    for opened in by_user.values():
        opened.sort()
        found += [(a, b, to.date()) for (at, a), (to, b) in zip(opened, opened[1:]) if a != b and to - at <= timedelta(minutes=30)]
    return found


def table(taken, day):
    counts = defaultdict(Counter)
    for a, b, on in taken:
        if on < day:
            counts[a][b] += 1
    return {a: [(b, n, n / sum(after.values())) for b, n in sorted(after.items(), key=lambda item: (-item[1], item[0]))[:10]] for a, after in counts.items()}


def test_steps_and_tables(log, taken):
    assert Counter(map(tuple, sessions.steps(log).collect())) == Counter(taken)
    found = defaultdict(lambda: defaultdict(list))
    for r in sessions.next_posts(sessions.steps(log), DAYS).orderBy("day", POST, "position").collect():
        found[r["day"]][r[POST]].append((r[sessions.NEXT_POST], r["steps"], r["share"]))
        assert r["position"] == len(found[r["day"]][r[POST]])
    assert found == {day: table(taken, day) for day in map(date.fromisoformat, DAYS)}


def test_replay(log, rows, taken):
    replay = {r["day"]: tuple(r)[1:] for r in sessions.backtest(log, DAYS).collect()}
    assert replay.pop(date(2023, 3, 1)) == (0, 0, 0, None, None)
    for day, found in replay.items():
        shown, cases = table(taken, day), [(a, b) for a, b, on in taken if on == day]
        opens = Counter(post for post, _, at, opened in rows if opened and at.date() == day - timedelta(days=1))
        popular = [post for post, _ in sorted(opens.items(), key=lambda item: (-item[1], item[0]))[:10]]
        places = [next((i for i, entry in enumerate(shown.get(a, []), start=1) if entry[0] == b), None) for a, b in cases]
        assert found == pytest.approx((len(cases), sum(a in shown for a, _ in cases), sum(p is not None for p in places), np.mean([1 / p if p else 0 for p in places]),
                                       np.mean([1 / (popular.index(b) + 1) if b in popular else 0 for _, b in cases])))
        assert found[2] > 0


def test_stored_recommendations_of_one_post(spark, sf01, tmp_path):
    stored = sessions.next_post_recommendations(spark, sf01, output_root=str(tmp_path)).collect()
    again = sessions.next_post_recommendations(spark, sf01, output_root=str(tmp_path)).collect()
    assert sorted(stored) == sorted(again) != []
    post = stored[0][POST]
    one = sessions.stored_next_posts(spark, f"{tmp_path}/next_posts", sessions.FEED_DAY, post)
    assert sorted(one.collect()) == sorted(r for r in stored if r[POST] == post)
