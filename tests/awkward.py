"""Small synthetic input tables covering the edge cases that their schemas allow.

Nulls, ties and duplicate rows are common, and numbers and files are deliberately malformed. Keys are skewed:
one work, author, institution, topic and concept each account for about a third of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from random import Random

from tests.building import to_json_bytes, authorship, topic

NUMBER_STRINGS = (
    None,
    "",
    " 7 ",
    "12.9",
    "-3.7",
    "1e3",
    "1,000",
    "NaN",
    "007",
    "5d",
    "1e30",
    "+4",
    ".5",
    "3",
    "3",
    "40",
)
YEARS = (
    None,
    "n/a",
    " 2023 ",
    "2023-24",
    "2019",
    "2021",
    "2022",
    "2023",
    "2024",
    "2024",
    "2025",
    "-1",
)
TITLES = (
    None,
    "",
    " padded ",
    "Line\nbreak",
    'Quote " and \\ slash',
    "Same",
    "Same",
    "𝔅old ｗide",
    "x" * 3000,
)
TOPICS = ("Hot", None, "", "hot", "All", "Zeta", "Ünï")
FIELDS = ("Computing", None, "", "Arts and Humanities", "arts and humanities", "Law")
DOMAINS = ("Physical", None, "", "All", "Social", "Humanities")
INSTITUTIONS = (
    "Hub",
    None,
    "",
    "hub",
    "Hub ",
    "𝔅 Institute",
    "ｚ College",
    "n" * 50,
    "n" * 51,
    *"ABCDEFGHIJ",
)
NAMES = ("Ada Lee", None, "", "A. Lee", "Lee, Ada", "Bo Öz", "Bo Oz", "Cy")
CONCEPTS = {
    "c1": "Physics",
    "c2": "Astrophysics",
    "c3": "physics",
    "c4": "Biology",
    "c5": None,
    "c6": "100% C++/_",
}

INVALID_FILE_CONTENTS = (
    None,
    b"",
    b"[{",
    b"\xff\xfe[]",
    b"\xef\xbb\xbf[]",
    b"['a']",
    b"[] x",
    b"[][]",
    b"{}",
    b"7",
    b"[1]",
)

# Falls in the daylight saving time gap of the test session's time zone.
START_TIME = datetime(2026, 3, 8, 2, 30)


class _RandomDataGenerator(Random):
    def skewed(self, values: Sequence):
        return values[0] if self.random() < 0.3 else self.choice(values)

    def or_none(self, value):
        return None if self.random() < 0.08 else value

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[3]] * 12
        return self.sample(rows, len(rows))

    def work_id(self) -> str | None:
        return self.or_none(f"w{self.skewed(range(70))}")

    def author_id(self) -> str | None:
        return self.or_none(f"a{self.skewed(range(90))}")

    def byline_entry(self) -> dict | None:
        institutions = (self.skewed(INSTITUTIONS) for _ in range(self.randrange(4)))
        entry = authorship(self.author_id(), self.skewed(NAMES), *institutions)
        entry["institutions"] = [
            self.or_none(institution) for institution in entry["institutions"]
        ]
        return self.or_none({key: self.or_none(value) for key, value in entry.items()})

    def work(self, work_id: str | None) -> dict:
        concepts = [
            self.or_none({"id": self.skewed([*CONCEPTS, "unknown", None])})
            for _ in range(self.randrange(5))
        ]
        return {
            "id": work_id,
            "title": self.choice(TITLES),
            "publication_year": self.choice(YEARS),
            "cited_by_count": self.choice(NUMBER_STRINGS),
            "primary_topic": self.or_none(
                topic(self.skewed(TOPICS), self.skewed(FIELDS), self.skewed(DOMAINS))
            ),
            "authorships": self.or_none(
                [self.byline_entry() for _ in range(self.randrange(5))]
            ),
            "publication_date": self.or_none(
                date(2023, 1, 1) + timedelta(self.randrange(-2, 9))
            ),
            "concepts": self.or_none(concepts),
        }

    def document(self) -> dict | None:
        extra_fields = {
            "doi": self.choice([None, "10.0/x", 1.5, True, [1], {"a": "]"}]),
            "": "12",
        }
        if self.random() < 0.5:
            extra_fields["cited_by_count"] = self.choice([5, 12.9, -3, 1e3])
        full_document = self.work(self.work_id()) | extra_fields
        return self.or_none(
            {key: value for key, value in full_document.items() if self.random() < 0.95}
        )

    def flat_rows(self) -> list[dict]:
        rows = []
        for position in range(150):
            copy_keys = {
                "batch_name": self.skewed(["b", "B", "𝔅", "ｂ"]),
                "work_pos": position,
                "work_id": self.work_id(),
            }
            for auth_pos in range(self.randrange(1, 5)):
                values = {
                    "title": self.choice(TITLES[1:]),
                    "publication_year": self.choice([0, -1, 2019, *range(2021, 2027)]),
                    "cited_by_count": self.choice([-2, 0, 0, 1, 3, 3, 50]),
                    "topic": self.skewed(TOPICS),
                    "field": self.skewed(FIELDS),
                    "domain": self.skewed(DOMAINS),
                    "author_name": self.skewed(NAMES),
                    "author_id": self.author_id(),
                    "institution": self.skewed(INSTITUTIONS),
                }
                rows.append(copy_keys | values | {"auth_pos": auth_pos})
        return self.with_repeats(rows)

    def landed_rows(self, corpus: list[dict]) -> list[dict]:
        rows = []
        documents_by_id = {document["id"]: document for document in corpus}
        for batch_index in range(40):
            batch_start = START_TIME + timedelta(
                hours=12 * self.randrange(60), days=self.choice([0, 0, 0, 90])
            )
            for position in range(self.randrange(1, 9)):
                harvested_at = batch_start + timedelta(hours=self.choice([0, 0, 0, 36]))
                work_id = self.work_id()
                metadata = {
                    "batch_name": f"batch{batch_index}",
                    "work_pos": position,
                    "concept_name": self.skewed(["Physics", "physics", ""]),
                    "harvested_at": harvested_at,
                    "landed_at": harvested_at
                    + timedelta(
                        self.choice([0, 1, 30]), microseconds=self.randrange(2)
                    ),
                }
                is_unchanged = work_id in documents_by_id and self.random() < 0.6
                rows.append(
                    metadata
                    | (documents_by_id[work_id] if is_unchanged else self.work(work_id))
                )
        return self.with_repeats(rows)

    def files(self) -> list[dict]:
        valid_contents = [
            to_json_bytes([self.document() for _ in range(self.randrange(7))])
            for _ in range(20)
        ]
        nonstandard_names = [
            "by hand é+%20.json",
            "upload.json.tmp",
            "UPPER.JSON",
            "works_X_20260230_000000_00000000.json",
        ]
        rows = []
        for index, content in enumerate(
            [*valid_contents, b" [ null ]\n", *INVALID_FILE_CONTENTS]
        ):
            harvested_at = START_TIME + timedelta(days=index % 3)
            standard_name = f"works_{self.skewed(['Physics', 'Deep_sea', '_'])}_{harvested_at:%Y%m%d_%H%M%S}_{index:08x}.json"
            landed_at = harvested_at + timedelta(
                seconds=self.choice([-0.5, 0.5, 90_000])
            )
            file_name = nonstandard_names.pop() if nonstandard_names else standard_name
            rows.append(
                {"file_name": file_name, "landed_at": landed_at, "content": content}
            )
        return rows

    def pages(self) -> list[dict]:
        rows = []
        for fetch_id in range(14):
            for page_no in self.sample(range(1, 9), 4):
                results = [
                    self.document()
                    for _ in range(self.choice([0, 2, 2, 3, 3, 110, 110]))
                ]
                valid_body = to_json_bytes(
                    {"meta": {"next_cursor": None}, "results": results}
                ).decode()
                body = self.choice(
                    [
                        *[valid_body] * 16,
                        None,
                        valid_body[:-9],
                        valid_body + "x",
                        "[]",
                        '{"results": {}}',
                        "{}",
                    ]
                )
                response = {
                    "status": self.choice([*[200] * 9, 429]),
                    "body": body,
                    "fetched_at": START_TIME,
                }
                request = {
                    "fetch_id": fetch_id,
                    "page_no": page_no,
                    "concept_name": self.choice(["../x", "A b"]),
                }
                rows.append(request | response)
        return self.with_repeats(rows)


def _make_requests() -> list[dict]:
    requests = [
        ("PHYSICS", 3),
        ("PHYSICS", 3),
        ("physics", None),
        ("o", 1500),
        ("bio", 0),
        ("bio", -1),
        ("% c++/_", 2),
    ]
    requests += [(None, 5), ("", 5), (" physics", 5), ("phys_cs", 5), ("unknown", 5)]
    return [
        {"request_id": index, "concept_name": name, "max_works": limit}
        for index, (name, limit) in enumerate(requests)
    ]


def _make_selections() -> list[dict]:
    filters = [
        {},
        {"domain": "All", "topic": "All", "institutions": []},
        {"domain": "Humanities"},
        {"domain": "Physical", "year_from": 2022},
        {"domain": "", "topic": ""},
        {"topic": "Hot", "year_to": 2023},
        {"year_from": 0, "year_to": 0},
        {"year_from": 2025, "year_to": 2021},
        {"institutions": ["Hub", "Hub", None, ""]},
        {"institutions": [None]},
        {"domain": "unknown"},
    ]
    return [
        {"selection_id": index, **selection} for index, selection in enumerate(filters)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    corpus = [generator.work(f"w{index}") for index in range(90) if index % 9 != 1]
    return {
        "work_corpus": generator.with_repeats(corpus),
        "concept_catalog": [
            {"id": concept_id, "display_name": name}
            for concept_id, name in CONCEPTS.items()
        ],
        "harvest_requests": _make_requests(),
        "api_pages": generator.pages(),
        "landing_files": generator.files(),
        "landed_works": generator.landed_rows(corpus),
        "works_flat": generator.flat_rows(),
        "saved_selections": _make_selections(),
    }
