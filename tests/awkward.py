"""Small test tables dense in edge cases: ties, nulls, overlaps, duplicates and malformed text.

All names, statements and corrupted documents here are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import Record, write_tables

TEXTS = [
    None,
    "",
    " ",
    "Ana",
    "ana",
    " Ana ",
    "a|b",
    "1:a",
    "-",
    'say "hi"\n\t\\',
    "é",
    "é",
    "Ｚ",
    "😀",
    " x",
]
EDGE_CASE_KEYS = [None, None, "", " ", "K1", " k1 ", "\tk1", "É", "é", "Ｚ", "😀"]
HASHES = ["a", "a", "a", "b", "b", "c", "", None]
SCORES = [None, 0.0, 0.25, 0.5, 0.75, 0.9, 1.0, -0.5, 7.5, float("nan"), float("inf")]
RATINGS = [
    None,
    "",
    "12",
    " -3.5 ",
    "12,5",
    "1e2",
    "NaN",
    "5.",
    ".5",
    "+1",
    "7\n",
    "٣",
    "007",
]
DIGESTS = [
    "INSERT",
    "UPDATE",
    "UPDATE",
    " update ",
    "DELETE",
    "Delete",
    "MERGE",
    "",
    None,
]
MALFORMED_JSON = ["", " ", "{", '{"a": 1} x', "[1]]", "{'a': 1}", '{"a": 01}', "1, 2"]
OTHER_JSON = [None, "null", "7", '"text"', "[]", "{}", '"[1]"']
EXTRAS = [
    '{"visible": true, "office": {"town": "M\\u00e9re \\"A\\"", "floor": -3}, "tags": ["x", 1]}',
    ' {"visible": "true", "office": {"town": 5, "floor": 2.0}, "tags": [1, "x"]}\n',
    '{"visible": 1, "office": {"floor": 1e2}, "tags": {"0": "x"}}',
    '{"Visible": true, "office": [{"town": "x"}], "tags": "x"}',
    '{"visible": false, "office": {"town": "", "floor": 9223372036854775807}, "tags": [null]}',
    '{"visible": null, "office": {"town": null, "floor": 9223372036854775808}, "tags": [[]]}',
    '{"office": {"floor": "4"}, "tags": []}',
    '[{"visible": true}]',
]
STATEMENTS = [
    "MERGE INTO mart.A x",
    "\nmerge\tinto \r\n mart.a",
    "INTO b",
    "insert  Into  b(c) into d",
    "pinto e into É",
    "SELECT 1 INTO ",
    "into f",
    "SELECT 1",
    None,
]


def write_edge_case_tables(directory: Path, seed: int) -> str:
    return write_tables(directory, **EdgeCaseTableGenerator(seed).all())


class EdgeCaseTableGenerator:
    """Generates rows from small value pools so that duplicates, ties and key collisions are frequent."""

    def __init__(self, seed: int, keys: int = 120):
        self._random = Random(seed)
        self._pick = self._random.choice
        self._keys = [f"k{i}" for i in range(keys)] + ["k0"] * 8 + EDGE_CASE_KEYS

    def all(self) -> dict[str, list[Record]]:
        pick = self._pick
        persons = [
            {**self.person(), **self.version(), "person_id": 2 * i} for i in range(260)
        ]
        for person in persons:
            history = [
                pick([self.person(), self.person(), None])
                for _ in range(pick([0, 1, 4]))
            ]
            person.update(viewable=self.flag(), history=pick([None, history]))
        facts = [
            {
                **self.contact(),
                **self.version(),
                "person_contact_id": 3 * i,
                "viewable_contact": self.flag(),
            }
            for i in range(300)
        ]
        contact_updates = [
            {**self.contact(), **{name: fact[name] for name in _NATURAL_KEY}}
            for fact in facts[:60] * 2
        ]
        archived = [
            {**pick(persons), **pick([{}, self.person()]), "valid_to": None}
            for _ in range(150)
        ]
        return {
            "person_feed": self.delivered([self.person() for _ in range(700)]),
            "contact_feed": self.delivered(
                [self.contact() for _ in range(250)] + contact_updates
            ),
            "crm_feed": self.delivered([self.member() for _ in range(200)]),
            "dim_person": persons,
            "hist_person": archived + archived[:20],
            "fact_contact": facts,
            "ref_platform": [self.platform() for _ in range(16)],
            "ref_organization": [
                dict(
                    organization_id=pick([None, 1, 2, 3, 9]),
                    organization_name=self.text(),
                    short_name=self.text(),
                )
                for _ in range(16)
            ],
            "ctrl_target": [{**self.target(), "target_id": i} for i in range(50)],
            "ctrl_source": [
                {
                    **self.source(),
                    "source_id": i,
                    "target_id": self._random.randrange(55),
                }
                for i in range(90)
            ],
            "ctrl_request": [{**self.request(), "request_id": i} for i in range(200)],
            "ctrl_log": [{**self.event(), "event_id": i} for i in range(300)],
        }

    def delivered(self, rows: list[Record]) -> list[Record]:
        """Assign feed IDs, add 20% duplicates to simulate redelivery, and return the rows in random order."""
        with_ids = [{**row, "feed_id": i} for i, row in enumerate(rows)]
        with_duplicates = with_ids + self._random.choices(
            with_ids, k=len(with_ids) // 5
        )
        return self._random.sample(with_duplicates, len(with_duplicates))

    def text(self) -> str | None:
        return self._pick(TEXTS)

    def flag(self) -> bool | None:
        return self._pick([True, True, False, None])

    def small_id(self) -> int | None:
        return self._pick([None, 1, 1, 2, 3, 4])

    def time(self) -> datetime | None:
        typical = datetime(
            2022, 7, self._random.randint(1, 10), self._pick([0, 1, 2, 13, 23])
        )
        # 02:30 on 13 March falls in the test time zone's DST gap (02:00 to 03:00).
        edge_cases = [
            None,
            datetime(2022, 3, 13, 2, 30),
            typical - timedelta(microseconds=1),
        ]
        return self._pick([typical] * 17 + edge_cases)

    def day(self) -> date | None:
        boundary_dates = [
            date(1969, 12, 30),
            date(2022, 1, 1),
            date(2022, 3, 31),
            date(2022, 12, 31),
            date(2023, 1, 1),
        ]
        return self._pick(
            [
                None,
                None,
                *boundary_dates,
                *(date(2022, 6, 28) + timedelta(days=days) for days in range(13)),
            ]
        )

    def change(self) -> Record:
        return dict(
            data_key=self._pick(self._keys),
            data_hash=self._pick(HASHES),
            load_time=self.time(),
        )

    def version(self) -> Record:
        valid_to = self._pick([None, self.day(), self.day()])
        return dict(
            created_at=self.time(),
            updated_at=self.time(),
            valid_from=self.day(),
            valid_to=valid_to,
        )

    def person(self) -> Record:
        names = {
            name: self._pick([None, "", "a", "a|", "|a"])
            for name in ("full_name", "first_name", "last_name")
        }
        return dict(
            **names,
            title=self.text(),
            photo_url=self.text(),
            score=self._pick(SCORES),
            platform_id=self.small_id(),
            organization_id=self.small_id(),
            **self.change(),
        )

    def contact(self) -> Record:
        ids = [None, 7, 999, *range(0, 80, 2), *[2] * 8]
        return dict(
            person_id=self._pick(ids),
            contact_id=self._pick([*ids, *range(0, 520, 8)]),
            internal_contact=self.flag(),
            relationship_score=self._pick(SCORES),
            last_activity_time=self._pick(
                [self.time(), self.time(), datetime(1970, 1, 1)]
            ),
            business_run_date=self.day(),
            platform_id=self.small_id(),
            **self.change(),
        )

    def member(self) -> Record:
        text_columns = (
            "given_name",
            "family_name",
            "job_title",
            "avatar",
            "platform_name",
            "employer_name",
        )
        return dict(
            **{name: self.text() for name in text_columns},
            digest=self._pick(DIGESTS),
            member_ref=self._pick(self._keys),
            fingerprint=self._pick(HASHES),
            rating=self._pick(RATINGS),
            linked_refs=self._pick(
                [
                    None,
                    None,
                    None,
                    [],
                    self._random.choices(self._keys, k=self._pick([1, 3])) * 2,
                ]
            ),
            extra_json=self._pick(EXTRAS * 2 + MALFORMED_JSON + OTHER_JSON),
            changed_at=self.time(),
        )

    def platform(self) -> Record:
        platform_id = self._pick([None, 1, 2, 3])
        text_fields = dict(platform_name=self.text(), platform_type=self.text())
        return dict(platform_id=platform_id, **text_fields, in_service=self.flag())

    def target(self) -> Record:
        control = {
            "DATA_KEY_FIELD": self._pick(["k", "", 5, None]),
            "data_hash_field": "h",
            "VALID_TO_FIELD": "until",
        }
        return dict(
            target_label=self.text(),
            target_type=self._pick([None, "dim", "A", "A"]),
            target_data=self.table_name(),
            history_data=self._pick([None, "", "archive"]),
            process_priority=self._pick([None, "1", "2", "10", "high", "Ｚ", "😀"]),
            scd_type=self._pick([None, 0, 1, 2, 3, 4, 5, 6, 7]),
            ctrl_field=self.document(control),
            data_field=self.document(
                [self.field() for _ in range(self._pick([1, 3, 6]))]
            ),
            meta_field=self.document([self.field()]),
        )

    def source(self) -> Record:
        return dict(
            source_label=self.text(),
            source_data=self.table_name(),
            source_enabled=self.flag(),
            field_map=self.document(
                {
                    self._pick(["code", "CODE", "a.b", "é"]): self.field()
                    for _ in range(2)
                }
            ),
            transformation=self._pick([None, "", " ", "SELECT 1"]),
        )

    def request(self) -> Record:
        null_overrides = self._pick(
            [{}] * 8 + [{"target_data": None}, {"source_data": None}]
        )
        kind = self._pick(["TARGET", "SOURCE"] * 4 + ["target", None])
        return {
            **self.target(),
            **self.source(),
            **null_overrides,
            "request_kind": kind,
        }

    def event(self) -> Record:
        return dict(
            event_time=self.time(),
            event_status=self._pick(
                ["FAILED", "FAILED", "FAILED", "SUCCEEDED", "OK", "failed", None]
            ),
            event_message=self.text(),
            event_query=self._pick(STATEMENTS),
        )

    def table_name(self) -> str:
        return f"{self._pick(['team', 'team', 'team', 'TEAM'])}.t{self._random.randrange(30)}"

    def field(self) -> object:
        attributes = {
            "FIELD_NAME": self._pick(["code", "code", "CODE", "a.b", "é", "É", "", 5]),
            "FIELD_TRANS": self._pick(
                ["", "", "?", "f(?, ?)", " ", "Identity", "autoincrement", None, 5]
            ),
            "FIELD_FOR_KEY": self._pick([True, False, "true", 1]),
            "FIELD_FOR_HASH": self.flag(),
        }
        sampled_attributes = {
            name: value
            for name, value in attributes.items()
            if self._random.random() < 0.9
        }
        return self._pick(
            [sampled_attributes] * 10 + [None, "code", [sampled_attributes]]
        )

    def document(self, value: object) -> str | None:
        return self._pick(
            [json.dumps(value)] * 4 + [self._pick(MALFORMED_JSON + OTHER_JSON)]
        )


_NATURAL_KEY = ("person_id", "contact_id", "platform_id")
