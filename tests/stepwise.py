"""Row-by-row reference implementation of the load steps, used to verify the Spark operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from copy import deepcopy
from datetime import date, datetime, timedelta

from tests.support import Record


def latest(feed: Iterable[Record], time: str) -> list[Record]:
    """Return the latest row for each key. Rows with a null key are deduplicated by ``feed_id``."""
    sorted_rows = sorted(
        feed, key=lambda row: (row[time] or datetime.min, row["feed_id"])
    )
    return list(
        {
            row["feed_id"] if row["data_key"] is None else row["data_key"]: row
            for row in sorted_rows
        }.values()
    )


class ReferenceTable:
    """In-memory target table and its archive. The first column is the surrogate key, left null on insert."""

    def __init__(
        self, rows: Iterable[Record], columns: Sequence[str], time: str = "load_time"
    ):
        self.rows: list[Record] = []
        self.archived: list[Record] = []
        self._columns, self._time = columns, time
        self._by_key = defaultdict(list)
        self._just_closed = {}
        for row in deepcopy(list(rows)):
            self._add(row)

    def load(
        self, steps: Sequence[str], feed: Iterable[Record], defaults: Record
    ) -> None:
        """Apply ``steps``, loading every ``feed`` column except ``feed_id`` and the optional ``is_deleted`` flag."""
        batch = latest(feed, self._time)
        for step in steps:
            for row in batch:
                if not row.get("is_deleted"):
                    source_row = {
                        name: value
                        for name, value in row.items()
                        if name not in ("feed_id", "is_deleted")
                    }
                    getattr(self, f"_{step}")(source_row, defaults)
        for row in batch:
            for target_row in self._open(row) if row.get("is_deleted") else []:
                target_row["valid_to"] = self._last_day(row)

    def _upsert(self, source_row: Record, defaults: Record) -> None:
        matches = self._open(source_row)
        for target_row in matches:
            if _is_changed(target_row, source_row):
                target_row.update(source_row)
        if not matches:
            self._add({**defaults, **source_row})

    def _close(self, source_row: Record, defaults: Record) -> None:
        self._just_closed[source_row["data_key"]] = self._aged(source_row)
        for target_row in self._aged(source_row):
            target_row["valid_to"] = self._last_day(source_row)

    def _archive(self, source_row: Record, defaults: Record) -> None:
        self.archived += deepcopy(self._aged(source_row))

    def _embed(self, source_row: Record, defaults: Record) -> None:
        self._append(self._matches(source_row), source_row, defaults, inherited=[])

    def _extend(self, source_row: Record, defaults: Record) -> None:
        predecessor = max(
            self._just_closed[source_row["data_key"]],
            key=lambda row: row[self._columns[0]],
            default={},
        )
        self._append(
            self._open(source_row),
            source_row,
            defaults,
            inherited=predecessor.get("history") or [],
        )

    def _append(
        self,
        matches: list[Record],
        source_row: Record,
        defaults: Record,
        inherited: list[Record],
    ) -> None:
        for target_row in matches:
            if _is_changed(target_row, source_row):
                target_row.update(
                    source_row, history=[*(target_row["history"] or []), source_row]
                )
        if not matches:
            self._add({**defaults, **source_row, "history": [*inherited, source_row]})

    def _add(self, values: Record) -> None:
        row = {name: values.get(name) for name in self._columns}
        self.rows.append(row)
        self._by_key[row["data_key"]].append(row)

    def _matches(self, source_row: Record) -> list[Record]:
        return (
            []
            if source_row["data_key"] is None
            else list(self._by_key[source_row["data_key"]])
        )

    def _open(self, source_row: Record) -> list[Record]:
        return [
            target_row
            for target_row in self._matches(source_row)
            if target_row["valid_to"] is None
        ]

    def _aged(self, source_row: Record) -> list[Record]:
        changed_rows = [
            target_row
            for target_row in self._open(source_row)
            if _is_changed(target_row, source_row)
        ]
        end_date = self._last_day(source_row) or date.min
        return [
            target_row
            for target_row in changed_rows
            if (target_row["valid_from"] or date.max) < end_date
        ]

    def _last_day(self, source_row: Record) -> date | None:
        return source_row[self._time] and source_row[self._time].date() - timedelta(
            days=1
        )


def _is_changed(target: Record, source: Record) -> bool:
    return (
        None not in (target["data_hash"], source["data_hash"])
        and target["data_hash"] != source["data_hash"]
    )
