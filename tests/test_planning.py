"""Ranks, transcripts, forecasts and released records on hand-worked rows, made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from quadrel.plans import planning, progress
from quadrel.sources.tables import Tables
from tests.helpers import tables


def _taken(student, course, year, grade=None, semester="Fall"):
    return (student, course, "1", semester, year, grade)


def test_equal_averages_share_a_rank(spark):
    course = [("one", None, None, 1), ("three", None, None, 3), ("zero", None, None, 0)]
    takes = [
        _taken("a", "one", 2001, "B-"), _taken("a", "one", 2001, "B-"),
        _taken("b", "three", 2001, "B-"), _taken("b", "one", 2005, "B-"),
        _taken("c", "one", 2001, "A"), _taken("d", "one", 2001, "F"),
        _taken("e", "zero", 2001, "A"), _taken("f", "gone", 2001, "A"), _taken("g", "one", 2001),
        _taken("h", "one", 2002, "D"), _taken("i", "gone", 2003),
    ]
    t = tables(spark, course=course, takes=takes)
    found = {r[0]: tuple(r[1:]) for r in progress.class_ranks(t["takes"], t["course"]).collect()}
    assert found == {
        "a": (2001, 2.7, 2, 4), "b": (2001, 2.7, 2, 4), "c": (2001, 4.0, 1, 4), "d": (2001, 0.0, 4, 4),
        "e": (2001, None, None, 4), "f": (2001, None, None, 4), "g": (2001, None, None, 4),
        "h": (2002, 1.0, 1, 1), "i": (2003, None, None, 0),
    }


def test_a_transcript_lists_terms_and_courses_in_order(spark):
    course = [("10", "Physics", None, 4), ("9", "Art", None, None)]
    takes = [
        _taken("s", "10", 2002, "A", "Spring"), _taken("s", "10", 2001, "F"), _taken("s", "9", 2001, "B"),
        _taken("s", "10", 2001, "C", "Winter"), _taken("s", "10", 2001, "C", "Autumn"), _taken("s", "gone", 2001, None, "Summer"),
        _taken("s", "10", 2002, "A", "Spring"), _taken("stranger", "10", 2001, "A"),
    ]
    t = tables(spark, student=[("s", "Sam", None, 3), ("new", None, "Art", 0)], course=course, takes=takes)
    df = progress.issue_transcripts(t["student"], t["takes"], t["course"])
    found = {r.id: r for r in df.collect()}
    assert tuple(found["new"]) == ("new", None, "Art", [], 0) and set(found) == {"s", "new"}
    physics = lambda grade: ("10", "1", "Physics", 4, grade)
    assert [(*t[:3], [tuple(c) for c in t.courses]) for t in found["s"].terms] == [
        (2001, "Summer", 0, [("gone", "1", None, None, None)]),
        (2001, "Fall", 0, [physics("F"), ("9", "1", "Art", None, "B")]),
        (2001, "Autumn", 4, [physics("C")]),
        (2001, "Winter", 4, [physics("C")]),
        (2002, "Spring", 4, [physics("A")]),
    ]
    assert found["s"].total_earned == 12


def test_a_forecast_lies_between_last_year_and_the_mean(spark):
    sizes = {"steady": [5, 5, 5, 7], "growing": [1, 2, 3, 4], "new": [0, 0, 0, 2], "gone": [9, 0, 0, 0]}
    takes = [
        _taken(f"{i}", course, 2001 + y)
        for course, by_year in sizes.items() for y, size in enumerate(by_year) for i in range(size)
    ]
    course = [(c, None, None, None) for c in [*sizes, "never"]]
    t = tables(spark, course=course, takes=takes + takes[:3])
    found = {r[0]: tuple(r[1:]) for r in planning.forecast_enrollment(t["course"], t["takes"], 2004).collect()}
    assert {c: (p, a) for c, (p, _, a) in found.items()} == {
        "steady": (5, 7), "growing": (3, 4), "new": (0, 2), "gone": (0, 0), "never": (0, 0)
    }
    # 2003 was the only year whose last year (growing 2, gone 0) differed from the mean (1.5, 4.5):
    # (0.5 * 1.5 + 4.5 * 4.5) / (0.5 ** 2 + 4.5 ** 2) is over 1, so forecasts are last year's sizes.
    assert [found[c][1] for c in ("steady", "growing", "new", "gone", "never")] == [5, 3, 0, 0, 0]
    first = planning.forecast_enrollment(t["course"], t["takes"], 2001).collect()
    assert {(r.previous, r.forecast) for r in first} == {(0, 0.0)}
    nothing = planning.forecast_enrollment(t["course"], t["takes"].limit(0)).collect()
    assert {tuple(r[1:]) for r in nothing} == {(0, 0.0, None)} and len(nothing) == 5


def test_only_earlier_years_inform_a_forecast(spark, sf001):
    t = Tables(spark, sf001)
    found = planning.forecast_enrollment(t.course, t.takes).collect()
    blind = planning.forecast_enrollment(t.course, t.takes.where("year < 2010")).collect()
    assert {r.course_id: r.forecast for r in blind} == {r.course_id: r.forecast for r in found}
    assert {r.actual for r in blind} == {None}
    errors = [((r.forecast - r.actual) ** 2, (r.previous - r.actual) ** 2) for r in found]
    assert sum(e for e, _ in errors) < sum(e for _, e in errors)


@pytest.mark.parametrize("copies", [2, planning.COPIES])
def test_released_records_hide_what_singles_out(spark, monkeypatch, copies):
    monkeypatch.setattr(planning, "COPIES", copies)
    people = [
        # department, first year, last year, failed courses
        *[("Art", 2001, 2004, 0)] * 3, ("Art", 2001, 2004, 1), ("Art", 2001, 2004, 2), ("Art", 2001, 2004, 3),
        ("Art", 2002, 2003, 0), ("Art", 2002, 2004, 0), ("Art", 2002, 2005, 0),
        ("Art", 2003, 2004, 0), ("Art", 2004, 2004, 0), ("Art", 2005, 2005, 0),
        *[(None, 2001, 2001, 0)] * 3, ("art", 2001, 2004, 0), ("art", 2001, 2004, 0),
    ]
    student = [(str(i), None, person[0], None) for i, person in enumerate(people)]
    takes = [
        _taken(str(i), f"c{n}", year, "F" if n < failed else "A")
        for i, (_, first, last, failed) in enumerate(people) for n in range(4) for year in ([first, last] if n == 3 else [first])
    ]
    t = tables(spark, student=[*student, ("idle", None, "Art", None)], takes=takes + takes[:5])
    found = Counter(tuple(r) for r in planning.release_student_records(t["student"], t["takes"], 3).collect())
    assert found == {
        ("Art", 2001, 2004, 0): 3, ("Art", 2001, 2004, None): 3, ("Art", 2002, None, None): 3,
        ("Art", None, None, None): 3, (None, 2001, 2001, 0): 3,
    }
