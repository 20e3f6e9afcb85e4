"""Tests for metric, history and validation queries on small tables with hand-computed expected results.

The first row is duplicated in every table that allows duplicates, and the tables include ties and nulls.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from citelake.queries import (
    changes,
    dashboard,
    harvest,
    landing,
    marts,
    measures,
    network,
)
from tests.building import (
    NOON,
    to_json_bytes,
    authorship,
    landed,
    work,
    write_input_tables,
)
from tests.comparing import assert_same_rows

CATALOG = [
    {"id": key, "display_name": name}
    for key, name in (("c1", "One"), ("c2", "Two"), ("c3", None))
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables. A flat row's work_pos defaults to its list index."""

    def run_query(query, flat=(), corpus=(), copies=(), **extra_tables):
        indexed_rows = [{"work_pos": index} | row for index, row in enumerate(flat)]
        tables = {
            "works_flat": indexed_rows,
            "work_corpus": corpus,
            "landed_works": copies,
        }
        with_duplicates = {name: [*rows, *rows[:1]] for name, rows in tables.items()}
        return query(
            spark,
            write_input_tables(
                tmp_path,
                **with_duplicates | {"concept_catalog": CATALOG} | extra_tables,
            ),
        )

    return run_query


def make_flat_row(work_id, citations=1, year=2024, **overrides):
    defaults = {
        "title": "T",
        "topic": "ML",
        "field": "CS",
        "domain": "Physical",
        "batch_name": "b",
        "auth_pos": 0,
    }
    return (
        defaults
        | {"work_id": work_id, "cited_by_count": citations, "publication_year": year}
        | overrides
    )


def timestamp_for_day(day_offset):
    return NOON + timedelta(days=day_offset)


def make_file_row(name, content=b"[]", at=NOON):
    return {"file_name": name, "landed_at": at, "content": content}


def test_citation_overcount(answer):
    flat = [
        make_flat_row("w1", 10),
        make_flat_row("w1", 10, work_pos=0, auth_pos=1),
        make_flat_row("w1", 12, batch_name="c"),
        make_flat_row("w2", -2),
    ]
    flat += [
        make_flat_row(None, 99),
        make_flat_row("w3", 5, topic=None),
        make_flat_row("w4", 0, topic="Art"),
    ]
    expected = [("ML", 2, 40, 20, 8, 5.0), ("Art", 1, 0, 0, 0, None)]
    assert_same_rows(answer(measures.citation_overcount, flat), expected)


def test_normalized_citation_impact(answer):
    flat = [
        make_flat_row("w1", 6),
        make_flat_row("w2", 6),
        make_flat_row("w3", -3),
        make_flat_row("w1", 100),
        make_flat_row("w4", field=None),
        make_flat_row("w5", year=0),
    ]
    flat += [
        make_flat_row("w6", 0, 2020),
        make_flat_row("star", 10, field="Law"),
        *(make_flat_row(f"l{n}", 0, field="Law") for n in range(9)),
    ]
    expected = [
        ("w1", "CS", 2024, 6, 1.5, 1 / 3, False),
        ("w2", "CS", 2024, 6, 1.5, 1 / 3, False),
        ("w3", "CS", 2024, 0, 0.0, 0.0, False),
        ("w6", "CS", 2020, 0, None, 0.0, False),
        ("star", "Law", 2024, 10, 10.0, 0.9, True),
        *((f"l{n}", "Law", 2024, 0, 0.0, 0.0, False) for n in range(9)),
    ]
    assert_same_rows(answer(measures.normalized_citation_impact, flat), expected)


def test_citation_concentration(answer):
    flat = [
        make_flat_row("w1", 4),
        make_flat_row("w2", 4),
        make_flat_row("w3", -1),
        make_flat_row("w4", 8),
        make_flat_row("w5", 0, topic="Art"),
        make_flat_row("w6", topic=None),
    ]
    expected = [("ML", 4, 16, 4.0, 0.5, 24 / 64), ("Art", 1, 0, 0.0, None, None)]
    assert_same_rows(answer(measures.citation_concentration, flat), expected)


def test_hierarchy_rollup(answer):
    flat = [
        make_flat_row("w1", 5, author_id="a1"),
        make_flat_row("w1", 50, topic="Art", author_id="a2"),
    ]
    flat += [
        make_flat_row("w2", 3, topic=None, author_id="a1"),
        make_flat_row(None, author_id="a9"),
    ]
    expected = [
        ("topic", "Physical", "CS", "ML", 1, 5, 2),
        ("topic", "Physical", "CS", None, 1, 3, 1),
        ("field", "Physical", "CS", None, 2, 8, 2),
        ("domain", "Physical", None, None, 2, 8, 2),
        ("all", None, None, None, 2, 8, 2),
    ]
    assert_same_rows(answer(measures.hierarchy_rollup, flat), expected)


def test_topic_growth(answer):
    topic_years = [
        ("ML", 2020),
        ("ML", 2021),
        ("ML", 2021),
        ("Art", 2021),
        ("Art", 2021),
        ("Law", 2021),
        ("ML", 2023),
    ]
    flat = [
        make_flat_row(f"w{n}", 1, year, topic=name)
        for n, (name, year) in enumerate([*topic_years, (None, 2021), ("ML", 0)])
    ]
    expected = [
        ("ML", 2020, 1, 0, None, 1, 1.0, 1),
        ("ML", 2021, 2, 1, 1.0, 3, 0.4, 1),
        ("Art", 2021, 2, 0, None, 2, 0.4, 1),
        ("Law", 2021, 1, 0, None, 1, 0.2, 3),
        ("ML", 2023, 1, 0, None, 4, 1.0, 1),
    ]
    assert_same_rows(answer(measures.topic_growth, flat), expected)


def test_topic_trend_forecast(answer):
    topic_years = [
        ("ML", 2024),
        ("ML", 2025),
        ("ML", 2025),
        ("ML", 2026),
        ("Art", 2021),
        ("Law", 2020),
        (None, 2022),
    ]
    flat = [
        make_flat_row(f"w{n}", 1, year, topic=name)
        for n, (name, year) in enumerate(topic_years)
    ]
    assert_same_rows(
        answer(measures.topic_trend_forecast, flat),
        [("ML", 3, 0.5, 2.1), ("Art", 1, -0.2, 0.0)],
    )


def test_concept_overlap(answer):
    corpus = [
        work("w1", 1, "c2", "c1", "c1"),
        work("w2", 1, "c1", None, "unknown"),
        work("w3", 1, "c1", "c2", "c3"),
    ]
    corpus.append(work("undated", 1, "c2", "c3", publication_date=None))
    expected = [
        ("c1", "c2", 3, 2, 2, 2 / 3),
        ("c1", "c3", 3, 1, 1, 1 / 3),
        ("c2", "c3", 2, 1, 1, 0.5),
    ]
    assert_same_rows(answer(measures.concept_overlap, corpus=corpus), expected)


def test_harvest_coverage_uses_flat_table_and_reports_top_missing_work(answer):
    corpus = [
        work("flat", 2, "c1", "c2"),
        work("only landed", 3, "c1"),
        work("tied", 3, "c1"),
        work("low", -1, "c3"),
    ]
    result_df = answer(
        measures.harvest_coverage,
        [make_flat_row("flat"), make_flat_row(None)],
        corpus,
        [landed(work("only landed"))],
    )
    expected = [
        ("c1", "One", 3, 1, 1 / 3, 0.25, "only landed", 3),
        ("c2", "Two", 1, 1, 1.0, 1.0, None, None),
        ("c3", None, 1, 0, 0.0, None, "low", 0),
    ]
    assert_same_rows(result_df, expected)


def test_author_impact(answer):
    flat = [
        make_flat_row("w1", 5, 2020, author_id="a1", author_name="Bo"),
        make_flat_row("w2", 2, 2022, author_id="a1", author_name="Al"),
    ]
    flat += [
        make_flat_row("w3", -4, 0, author_id="a2"),
        make_flat_row("w3", 50, author_id="a1"),
        make_flat_row(None, 99, author_id="a1"),
    ]
    expected = [("a1", "Al", 3, 7, 2, 2020, 2022), ("a2", None, 1, 0, 0, None, None)]
    assert_same_rows(answer(measures.author_impact, flat), expected)


def test_author_namesakes(answer):
    authorships = [
        ("w1", 5, "Al", "a1"),
        (None, 3, "Al", "a2"),
        ("w2", 1, "al", "a2"),
        ("w3", 1, "Cy", "a3"),
    ]
    flat = [
        make_flat_row(work_id, citations, author_name=name, author_id=author_id)
        for work_id, citations, name, author_id in authorships
    ]
    expected = [
        ("Al", "a1", 2, 1, 1, 10),
        ("Al", "a2", 2, 2, 0, 3),
        ("al", "a2", 1, 2, 1, 1),
    ]
    assert_same_rows(
        answer(measures.author_namesakes, [*flat, make_flat_row("w4", author_id="a3")]),
        expected,
    )


def test_author_moves(answer):
    affiliations = [
        (2018, "Y"),
        (2018, "X"),
        (2021, "Y"),
        (2022, None),
        (2023, "X"),
        (2024, "X"),
        (0, "Z"),
    ]
    flat = [
        make_flat_row(f"w{n}", 1, year, author_id="a1", institution=name)
        for n, (year, name) in enumerate(affiliations)
    ]
    expected = [("a1", 2021, 2018, "X", "Y"), ("a1", 2023, 2021, "Y", "X")]
    assert_same_rows(answer(measures.author_moves, flat), expected)


def test_institution_fractional_credit(answer):
    authorships = [
        authorship("a1", "Al", "X", "Y", "X"),
        None,
        authorship("a2", "Bo", None, "Y"),
    ]
    corpus = [
        work("w1", "12.9", authorships=authorships),
        work("w2", -5, authorships=[authorship("a3", "Cy", "Y")]),
    ]
    expected = [("X", 1, 1, 1 / 6, 2.0), ("Y", 2, 1, 1.5, 6.0)]
    assert_same_rows(
        answer(measures.institution_fractional_credit, corpus=corpus), expected
    )


def test_institution_specialization(answer):
    publications = [
        ("w1", "X", "CS"),
        ("w2", "X", "Art"),
        ("w1", "Y", "CS"),
        ("w3", "Y", "CS"),
        ("w4", None, "CS"),
    ]
    flat = [
        make_flat_row(work_id, institution=name, field=field)
        for work_id, name, field in publications
    ]
    expected = [
        ("X", "Art", 1, 0.5, 2.0, True),
        ("X", "CS", 1, 0.5, 2 / 3, False),
        ("Y", "CS", 2, 1.0, 4 / 3, True),
    ]
    assert_same_rows(answer(measures.institution_specialization, flat), expected)


def test_work_change_history(answer):
    snapshots = [(0, 0, "5"), (1, 0, "5.0"), (2, 0, "9"), (2, 1, "7"), (3, 0, "5")]
    copies = [
        landed(
            work("w1", citations, title=None),
            f"b{day}",
            position,
            timestamp_for_day(day),
        )
        for day, position, citations in snapshots
    ]
    expected = [
        ("w1", 1, None, 2024, 5, "ML", timestamp_for_day(0), timestamp_for_day(2)),
        ("w1", 2, None, 2024, 7, "ML", timestamp_for_day(2), timestamp_for_day(3)),
        ("w1", 3, None, 2024, 5, "ML", timestamp_for_day(3), None),
    ]
    assert_same_rows(
        answer(changes.work_change_history, copies=[*copies, landed(work(None), "b9")]),
        expected,
    )


def test_corpus_snapshot_diff(answer):
    works = [
        work("same", authorships=None),
        work("stale", 10),
        work("stale", 3, title=None),
        work("gone"),
        work(None),
    ]
    corpus = [
        work("same", "1.0", authorships=[]),
        work("stale", 10, authorships=[None]),
        work("new"),
    ]
    copies = [
        landed(document, position=position) for position, document in enumerate(works)
    ]
    expected = [
        ("same", "same", [], 0),
        ("stale", "changed", ["title", "cited_by_count", "authors"], 7),
        ("gone", "withdrawn", [], None),
        ("new", "not_harvested", [], None),
    ]
    assert_same_rows(
        answer(changes.corpus_snapshot_diff, corpus=corpus, copies=copies), expected
    )


def test_month_end_totals(answer):
    copies = [
        landed(work("w1", 4)),
        landed(work("w1", 5), position=1),
        landed(work("w2", 2, primary_topic=None), "b2"),
    ]
    copies += [
        landed(
            work("w1", citations),
            f"late{day}",
            0,
            timestamp_for_day(day),
            landed_at=timestamp_for_day(70),
        )
        for day, citations in ((1, 9), (-1, 7))
    ]
    expected = [
        (date(2026, month, 1), "Physical", 1, citations)
        for month, citations in ((3, 5), (4, 5), (5, 9))
    ]
    expected += [(date(2026, month, 1), None, 1, 2) for month in (3, 4, 5)]
    assert_same_rows(
        answer(
            changes.month_end_totals,
            copies=[*copies, landed(work(None), "b3", at=timestamp_for_day(40))],
        ),
        expected,
    )


def test_citation_velocity(answer):
    snapshots = [
        (0, 0, 10),
        (2, 0, 99),
        (2, 1, 14),
        (3, 0, "n/a"),
        (4, 0, None),
        (6, 0, 12),
    ]
    copies = [
        landed(work("w1", citations), f"b{day}", position, timestamp_for_day(day))
        for day, position, citations in snapshots
    ]
    expected = [
        ("w1", timestamp_for_day(2).date(), 14, timestamp_for_day(0).date(), 4, 2.0),
        ("w1", timestamp_for_day(6).date(), 12, timestamp_for_day(2).date(), -2, -0.5),
    ]
    assert_same_rows(answer(changes.citation_velocity, copies=copies), expected)


def test_harvest_rank_moves(answer):
    rankings = {"b1": ["a", "b", "c", "d", "a"], "b2": ["b", "a", "c", "e", None]}
    copies = [
        landed(work(work_id), batch, position)
        for batch in rankings
        for position, work_id in enumerate(rankings[batch])
    ]
    rank_changes = [
        ("a", 0, 1, "down"),
        ("b", 1, 0, "up"),
        ("c", 2, 2, "same"),
        ("d", 3, None, "left"),
    ]
    expected = [
        ("Physics", "b2", *change)
        for change in [*rank_changes, ("e", None, 3, "entered")]
    ]
    assert_same_rows(answer(changes.harvest_rank_moves, copies=copies), expected)


def test_recover_missing_work_ids(answer):
    def make_authored_work(work_id, title, *author_ids):
        return work(
            work_id, title=title, authorships=[None, *map(authorship, author_ids)]
        )

    corpus = [
        make_authored_work("w1", "On  Éclairs", "a1", "a2"),
        make_authored_work("w2", "Note", "a1"),
        make_authored_work("w3", "NOTE", "a1", "a2"),
    ]
    corpus += [
        make_authored_work("w4", "note", "a1"),
        make_authored_work("w5", " ", "a1"),
    ]
    match_keys = [
        (0, " on\téclairs\n", "a1"),
        (0, "On Éclairs", "a2"),
        (1, "Note", "a1"),
        (1, "Note", "a2"),
    ]
    match_keys += [(2, "Note", "a2"), (3, "", "a1"), (4, "Note", None)]
    flat = [
        make_flat_row(None, work_pos=position, title=title, author_id=author_id)
        for position, title, author_id in match_keys
    ]
    outcomes = [
        (1, "recovered", "w1"),
        (3, "ambiguous", None),
        (1, "recovered", "w3"),
        *[(0, "unmatched", None)] * 2,
    ]
    expected = [("b", position, *outcome) for position, outcome in enumerate(outcomes)]
    assert_same_rows(
        answer(
            changes.recover_missing_work_ids, [*flat, make_flat_row("known")], corpus
        ),
        expected,
    )


def test_resolve_concepts(answer):
    names = {"c2": "Physics", "c1": "PHYSICS", "c0": "Geophysics", "c4": None}
    result_df = answer(
        harvest.resolve_concepts,
        corpus=[
            work("w1", 1, "c1", "c1"),
            work("w2", 1, "c1", publication_date=None),
            work("w3", 1, "c2"),
        ],
        concept_catalog=[
            {"id": key, "display_name": name} for key, name in names.items()
        ],
        harvest_requests=[
            {"request_id": n, "concept_name": text}
            for n, text in enumerate(["physics", None, "%", ""])
        ],
    )
    assert_same_rows(
        result_df,
        [(0, 3, "c1", "PHYSICS", 2, 1), *((n, 0, None, None, 0, 0) for n in (1, 2, 3))],
    )


def test_concept_membership(answer):
    start_date = date(2023, 1, 1)
    corpus = [
        work(
            "w1",
            " 1e1",
            "c1",
            "c3",
            "c1",
            None,
            "unknown",
            publication_date=start_date,
            title=None,
        )
    ]
    corpus += [
        work(f"before {pub_date}", 1, "c1", publication_date=pub_date)
        for pub_date in (date(2022, 12, 31), None)
    ]
    expected = [("c1", "w1", "One", start_date, 10), ("c3", "w1", None, start_date, 10)]
    assert_same_rows(answer(harvest.concept_membership, corpus=corpus), expected)


def test_landing_run_counts(answer):
    works = [work("w1", title="", authorships=[None, None])] * 2 + [
        None,
        work("w2", title=None),
        {"id": "w3"},
    ]
    files = [
        make_file_row("a.json", to_json_bytes(works)),
        make_file_row("b.json", None),
        make_file_row("c.json", b"", timestamp_for_day(1)),
    ]
    files.append(make_file_row("d.tmp", at=timestamp_for_day(2)))
    expected = [
        (timestamp_for_day(0).date(), 2, 1, 4, 1, 5, 4),
        (timestamp_for_day(1).date(), 1, 1, 0, 0, 0, 0),
    ]
    assert_same_rows(answer(landing.landing_run_counts, landing_files=files), expected)


def test_landing_batch_inventory(answer):
    earlier = datetime(2026, 3, 1, 11, 59)
    later = datetime(2026, 3, 1, 12, 0, 5)
    expected = [
        (
            "works_Deep_sea_20260301_115900_ffffffff.json",
            "Deep sea",
            earlier,
            60,
            False,
        ),
        ("works_Deep_sea_20260301_120005_0000000a.json", "Deep sea", later, -5, False),
        ("works_Deep_sea_20260301_120005_0000000b.json", "Deep sea", later, -5, True),
        ("works_Deep_sea_20260230_120000_0000000c.json", None, None, None, False),
        ("by hand.json", None, None, None, False),
    ]
    files = [
        make_file_row(name, None, NOON + timedelta(milliseconds=900))
        for name, *_ in expected
    ]
    assert_same_rows(
        answer(landing.landing_batch_inventory, landing_files=files), expected
    )


def test_number_coercion_audit(answer):
    raw_values = [("-3.7", "2024"), ("1,000", None), ("-3", " 2023 "), ("0", "")]
    copies = [
        landed(work("w", citations, publication_year=year), position=n)
        for n, (citations, year) in enumerate(raw_values)
    ]
    expected = [
        ("cited_by_count", "-3.7", -3, "converted", 2),
        ("cited_by_count", "1,000", 0, "unreadable", 1),
        ("publication_year", None, 0, "missing", 1),
        ("publication_year", " 2023 ", 2023, "converted", 1),
        ("publication_year", "", 0, "unreadable", 1),
    ]
    assert_same_rows(answer(landing.number_coercion_audit, copies=copies), expected)


def test_flat_table_validation(answer):
    flat = [
        make_flat_row(None, -1, 0, field=None),
        make_flat_row("w1", author_name=""),
        make_flat_row("", 0, batch_name="c", institution=""),
    ]
    expected = [("b", 3, 1, 2, 2, 2, 2, 2, 3), ("c", 1, 0, 0, 0, 0, 0, 1, 0)]
    assert_same_rows(answer(marts.flat_table_validation, flat), expected)


def test_topic_hierarchy_conflicts(answer):
    flat = [
        make_flat_row("w1"),
        make_flat_row("w2", domain="Life", field="Zoo"),
        make_flat_row(None, field="Art"),
        make_flat_row("w3", topic="Law"),
    ]
    expected = [
        ("ML", "Physical", "CS", 3, 1, False),
        ("ML", "Life", "Zoo", 3, 1, True),
    ]
    expected.append(("ML", "Physical", "Art", 3, 0, False))
    assert_same_rows(
        answer(
            marts.topic_hierarchy_conflicts,
            [*flat, make_flat_row("w4", topic="Law", field=None)],
        ),
        expected,
    )


def test_headline_cube(answer):
    flat = [
        make_flat_row("w1", 5, 2020),
        make_flat_row("w1", 7, 2021, topic="Art", field="Arts and Humanities"),
    ]
    flat += [
        make_flat_row(None, 1, 0, domain=None),
        make_flat_row(None, 100, topic=None),
    ]
    expected = [
        (None, None, 2, 6, 0, 2020),
        (None, "ML", 2, 6, 0, 2020),
        (None, "Art", 1, 7, 2021, 2021),
        ("Physical", None, 2, 105, 2020, 2024),
        ("Physical", "ML", 1, 5, 2020, 2020),
        ("Humanities", None, 1, 7, 2021, 2021),
        ("Humanities", "Art", 1, 7, 2021, 2021),
    ]
    assert_same_rows(answer(dashboard.headline_cube, flat), expected)


def test_coauthor_pairs(answer):
    teams = {
        "w1": ["b", "a", "c", "a"],
        "w2": ["a", "b", None],
        "alone": ["d"],
        None: ["a", "d"],
    }
    flat = [
        make_flat_row(work_id, author_id=author_id)
        for work_id, team in teams.items()
        for author_id in team
    ]
    assert_same_rows(
        answer(network.coauthor_pairs, flat),
        [("a", "b", 2, 1.5), ("a", "c", 1, 0.5), ("b", "c", 1, 0.5)],
    )
