"""Column expressions checked against plain-Python versions on generated
input, including malformed text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.events import event_time, kept_condition, is_kept
from tidewater.functions.periods import period_is_valid

TODAY = dt.date(2024, 3, 25)


def py_time(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|\+00:00)", text):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def py_period(p):
    if p is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}(-[0-9]{2})?", p):
        return False
    year, month = int(p[:4]), int(p[5:7])
    if not (2010 <= year <= TODAY.year and 1 <= month <= 12):
        return False
    try:
        dt.date(year, month, int(p[8:10]) if len(p) == 10 else 1)
    except ValueError:
        return False
    return True


times = st.one_of(
    st.none(),
    st.builds(lambda d, h, m, s, z: f"{d.isoformat()}T{h:02d}:{m:02d}:{s:02d}{z}",
              st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31)),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
              st.sampled_from(["Z", "+00:00", "+01:00", "", "z", ".5Z", " Z"])),
    st.text(alphabet="0123456789-T:Z+ ", max_size=26),
)

periods = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, form: form.format(y=y, m=m, d=d),
              st.integers(2005, 2030), st.integers(0, 14), st.integers(0, 33),
              st.sampled_from(["{y:04d}-{m:02d}", "{y:04d}-{m:02d}-{d:02d}", "{y}-{m}-{d}",
                               " {y:04d}-{m:02d}", "{y:04d}/{m:02d}", "{y:04d}-{m:02d}-{d:02d}T00"])),
    st.text(alphabet="0123456789-/ ２０", max_size=12),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(times, min_size=1, max_size=40))
def test_event_time_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "created_at string")
    got = [r[0] for r in df.select(event_time("created_at")).collect()]
    assert got == [py_time(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(periods, min_size=1, max_size=40))
def test_period_validation_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "period string")
    got = [r[0] for r in df.select(period_is_valid("period", TODAY)).collect()]
    assert got == [py_period(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, "ForkEvent", "PullRequestEvent", "IssuesEvent",
                                           "PushEvent", "pullrequestevent"]),
                          st.sampled_from([None, "opened", "closed", "Opened", " opened"])),
                min_size=1, max_size=30))
def test_kept_flag_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "type string, action string")
    got = [tuple(r) for r in df.select(is_kept("type", "action"),
                                       F.coalesce(kept_condition("type", "action"),
                                                  F.lit(False))).collect()]
    want = [(t == "ForkEvent" or (t in ("PullRequestEvent", "IssuesEvent") and a == "opened"),) * 2
            for t, a in pairs]
    assert got == want


def test_future_periods_can_be_refused(spark):
    df = spark.createDataFrame([("2024-03",), ("2024-04",), ("2024-03-25",), ("2024-03-26",)],
                               "period string")
    loose = [r[0] for r in df.select(period_is_valid("period", TODAY)).collect()]
    strict = [r[0] for r in df.select(period_is_valid("period", TODAY, reject_future=True)).collect()]
    assert loose == [True, True, True, True]
    assert strict == [True, False, True, False]
