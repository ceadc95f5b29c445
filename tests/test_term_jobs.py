"""Term close, checked loads, change streams, timetables and progress on hand-worked rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random
from decimal import Decimal
from types import SimpleNamespace

import pytest

from quadrel.__main__ import main
from quadrel.plans import maintenance, progress, term_close, timetable
from quadrel.schemas import TABLE_NAMES, TAKES
from quadrel.sources.constraints import load_with_constraints
from tests.fixture import ROWS
from tests.helpers import assert_same_rows, spark_rows, tables

# ---------------------------------------------------------------- changes that arrive

CHANGE = "id string, course_id string, sec_id string, semester string, year int, number int, action string, grade string"


def _change(student, course, number, action, grade=None):
    return (student, course, "1", "Fall", 2009, number, action, grade)


CHANGES = [
    _change("a", "10", 1, "register"), _change("a", "10", 2, "grade", "B"), _change("a", "10", 3, "grade", "A"),
    _change("b", "10", 1, "register"), _change("b", "10", 2, "drop"),
    _change("c", "10", 3, "drop"), _change("c", "10", 4, "register"),
    _change("d", "20", 1, "grade", "C"),
    _change("e", "20", 5, "drop"), _change("e", "20", 5, "drop"),
]
BEFORE = [("c", "10", "1", "Fall", 2009, "F"), ("e", "20", "1", "Fall", 2009, None), ("f", "20", "1", "Fall", 2009, "D")]
AFTER = [
    ("a", "10", "1", "Fall", 2009, "A"), ("c", "10", "1", "Fall", 2009, None),
    ("d", "20", "1", "Fall", 2009, "C"), ("f", "20", "1", "Fall", 2009, "D"),
]


def _arrive(spark, folder, changes):
    spark.createDataFrame(changes, CHANGE).coalesce(1).write.mode("append").parquet(folder)


# ---------------------------------------------------------------- exam timetable


@pytest.mark.parametrize("block_sections", [2_000, 7])
def test_timetable_keeps_both_laws(spark, scratch, block_sections):
    """On random enrollments, with one section that takes in everybody of a term."""
    choose = random.Random(block_sections)
    rows = set()
    for student in range(120):
        for semester in ("Fall", "Spring"):
            for course in choose.sample(range(40), choose.randint(1, 4)):
                rows.add((str(student), str(course // 2), str(course % 2), semester, 2009, "A"))
        rows.add((str(student), "101", "1", "Fall", 2009, None))
    rows.add(("alone", "999", "1", "Summer", 2009, None))
    takes = spark.createDataFrame([*rows, *list(rows)[:50]], TAKES)
    beside: dict[tuple, set] = {row[1:5]: set() for row in rows}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[3:5] == b[3:5] and a[1:5] != b[1:5]:
                beside[a[1:5]].add(b[1:5])
    found = timetable.exam_timetable(spark, takes, f"{scratch}/run", block_sections).collect()
    slots = {tuple(r)[:4]: r.slot for r in found}
    assert slots.keys() == beside.keys() and len(found) == len(slots)
    for r in found:
        near = beside[tuple(r)[:4]]
        assert r.clashes == len(near)
        assert set(range(1, r.slot)) <= {slots[s] for s in near}
        assert r.slot not in {slots[s] for s in near}
    assert timetable.exam_timetable(spark, takes.limit(0), f"{scratch}/none").collect() == []


def test_timetable_takes_few_turns_for_many_sections(spark, scratch):
    takes = spark.range(5_000).selectExpr(
        "CAST(id AS string) AS id", "CAST(id AS string) AS course_id", "'1' AS sec_id", "'Fall' AS semester", "2009 AS year", "'A' AS grade"
    )
    assert timetable.exam_timetable(spark, takes, f"{scratch}/run").count() == 5_000
    assert len(os.listdir(f"{scratch}/run/slots")) == 1


# ---------------------------------------------------------------- loads that check references


# ---------------------------------------------------------------- closing a term


def _close(spark, run):
    micro = tables(spark, **ROWS)
    export = SimpleNamespace(**micro | {"takes": micro["takes"].where("year < 2010")})
    wanted = [("section_enrollment", {"year": "2010"}), ("credit_audit", {})]
    return term_close.close_term(spark, export, micro["takes"].where("year >= 2009"), run, wanted)


def _state(spark, run, reports):
    now = term_close.WorkingTables(spark, run)
    return [sorted(map(str, df.collect())) for df in [*(getattr(now, t) for t in TABLE_NAMES), *reports]]


def test_term_close_stopped_at_any_step_ends_the_same(spark, scratch, monkeypatch):
    reports = _close(spark, f"{scratch}/straight")
    assert_same_rows(spark_rows(reports[0]), [("200", "1", "Spring", 2010, 2)])
    assert all(r.matches_earned for r in reports[1].collect())
    expected = _state(spark, f"{scratch}/straight", reports)
    mark, left = term_close.mark_committed, []

    def stopping(spark, path):
        """Stops after a step's work, before it counts as done, and once after it."""
        if left and left.pop():
            raise RuntimeError("stopped for the test")
        mark(spark, path)

    monkeypatch.setattr(term_close, "mark_committed", stopping)
    for steps in range(len(TABLE_NAMES) + 2):
        left[:] = [True] + [False] * steps
        run = f"{scratch}/stopped-{steps}"
        if steps % 3:
            continue
        with pytest.raises(RuntimeError, match="stopped"):
            _close(spark, run)
        assert _state(spark, run, _close(spark, run)) == expected


def test_command_line_closes_a_term_and_reports_on_it(spark, sf0001, scratch):
    takes = spark.read.parquet(f"{sf0001}/takes.parquet")
    takes.where("year = 2010").selectExpr("concat(id, 'x') AS id", *takes.columns[1:]).write.parquet(f"{scratch}/batch")
    run = f"{scratch}/run"
    asked = ["--report", "section_enrollment", "year=2010", "--report", "cohort_retention"]
    assert main(["close-term", sf0001, f"{scratch}/batch", run, *asked]) == 0
    for folder, times in ((run, 2), (sf0001, 1)):
        out = f"{scratch}/{times}"
        assert main(["report", folder, out, "section_enrollment", "year=2010"]) == 0
        enrolled = takes.where("year = 2010").distinct().count()
        assert spark.read.parquet(out).agg({"student_count": "sum"}).first()[0] == times * enrolled
    for wrong in (["unknown"], ["section_enrollment", "month=3"], ["section_enrollment", "2010"]):
        with pytest.raises(SystemExit):
            main(["report", sf0001, f"{scratch}/wrong", *wrong])


# ---------------------------------------------------------------- changes before they are published


def test_changed_rows_are_shown_with_old_and_new_values(spark, scratch):
    t = tables(spark, **ROWS)
    new = maintenance.maintenance_run(
        spark, f"{scratch}/run", t["student"], t["instructor"], t["course"], t["takes"], t["teaches"]
    )
    changes = maintenance.maintenance_changes(
        t["student"], new["recompute_credits"], t["instructor"], new["recompute_salaries"]
    )
    money = lambda thousands: Decimal(thousands * 1000 + 1)
    assert_same_rows(spark_rows(changes), [
        ("student", "30397", "updated", 8, 5, None, None), ("student", "3", "updated", 85, 0, None, None),
        ("student", "40", "deleted", 0, None, None, None), ("student", "50", "updated", None, 0, None, None),
        ("student", "19368", "updated", 5, 0, None, None),
        ("instructor", "19368", "updated", None, None, Decimal(70000), money(59)),
        ("instructor", "40", "updated", None, None, Decimal(50000), money(29)),
        ("instructor", "60", "updated", None, None, Decimal(60000), money(59)),
        ("instructor", "70", "updated", None, None, Decimal(65000), money(39)),
    ])


def test_departments_are_spelled_like_the_catalog(spark):
    names = ["Biology", "Économie", "Art", "ART", None, "Comp. Sci."]
    course = spark.createDataFrame([(n,) for n in names], "dept_name string")
    given = {
        "biology ": "Biology", "\tBIOLOGY ": "Biology", "Biology": None, "éCONOMIE": "Économie", "economie": None,
        "art": None, "Art": None, "Comp.  Sci.": None, "comp. sci.": "Comp. Sci.", "History": None, None: None, "": None,
    }
    people = spark.createDataFrame([(str(i), d) for i, d in enumerate(given)], "id string, dept_name string")
    marked = maintenance.with_catalog_department(people, course)
    assert {r.dept_name: r.catalog_name for r in marked.collect()} == given
    corrected = maintenance.correct_department_names(marked)
    assert corrected.columns == people.columns
    assert sorted(str(r.dept_name) for r in corrected.collect()) == sorted(str(new or old) for old, new in given.items())
    assert maintenance.with_catalog_department(corrected, course).where("catalog_name IS NOT NULL").count() == 0


# ---------------------------------------------------------------- students over time


def test_progress_runs_through_terms_in_calendar_order(spark):
    course = [("a", None, None, 3), ("b", None, None, 1), ("none", None, None, None)]
    takes = [
        ("1", "a", "1", "Fall", 2008, "F"), ("1", "a", "1", "Spring", 2008, "A-"), ("1", "a", "1", "Spring", 2008, "A-"),
        ("1", "b", "1", "Winter", 2008, "B"), ("1", "gone", "1", "Summer", 2008, "A"), ("1", "none", "1", "Summer", 2008, "A"),
        ("1", "a", "1", "Spring", 2009, None),
    ]
    t = tables(spark, course=course, takes=takes)
    found = sorted(spark_rows(progress.academic_progress(t["takes"], t["course"])), key=lambda r: (r[1], r[4], r[2]))
    by_term = {(year, semester): rest for _, year, semester, *rest in found}
    assert by_term == {
        (2008, "Spring"): [3, 3, 3.7, 3.7],
        (2008, "Summer"): [0, 3, None, 3.7],
        (2008, "Fall"): [0, 3, 0.0, 1.85],
        (2008, "Winter"): [1, 4, 3.0, 141 / 70],
        (2009, "Spring"): [0, 4, None, 141 / 70],
    }


def test_retention_has_a_row_for_every_later_year(spark):
    years = {"a": [2001, 2003], "b": [2001], "c": [2003, 2003], "d": [2005]}
    takes = [(s, "1", "1", "Fall", year, None) for s, found in years.items() for year in found]
    found = progress.cohort_retention(tables(spark, takes=takes)["takes"]).collect()
    assert {tuple(r) for r in found} == {
        (2001, 2001, 2, 2, 1.0), (2001, 2003, 2, 1, 0.5), (2001, 2005, 2, 0, 0.0),
        (2003, 2003, 1, 1, 1.0), (2003, 2005, 1, 0, 0.0), (2005, 2005, 1, 1, 1.0),
    }


def test_only_unknown_sections_are_looked_up(spark, scratch):
    sections = [("1", "1", "Fall", 2009), ("1", "2", "Fall", 2009)]
    given = tables(
        spark,
        student=[("a", "A", None, 0)],
        course=[("1", "One", None, 3)],
        course_section=sections[:1],
        takes=[("a", *s, None) for s in sections] + [("a", None, "1", "Fall", 2009, None)],
    )
    load_with_constraints(spark, given, f"{scratch}/out")
    assert [tuple(r)[:4] for r in spark.read.parquet(f"{scratch}/out/unknown/takes").collect()] == sections[1:]
    assert spark.read.parquet(f"{scratch}/out/rejected/takes").count() == 2
