"""Definitions of the six slowly changing dimension (SCD) types.

Each type is a sequence of steps, each applied to the output of the previous one:

* ``upsert``: update changed open rows from the batch, and insert batch rows that match no open row.
* ``close``: end-date changed, aged open rows on the day before the batch row's timestamp.
* ``archive``: copy changed, aged open rows, unmodified, to a history table.
* ``embed``: update changed rows, open or closed, and append the new fields to their history
  array; insert unmatched batch rows with a single history entry.
* ``extend``: like ``upsert``, but also append the fields to the history array. An inserted row
  inherits the history of the row just closed, or of the one with the highest id if there are several.

A stored row is *open* if it has no end date. It is *changed* if its key matches a batch row and
both hashes are non-null and differ. It is *aged* if its start date precedes the end date it would get.
Null keys never match.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered merge steps for each SCD type.
SCD_STEPS = {
    1: ("upsert",),
    2: ("close", "upsert"),
    3: ("embed",),
    4: ("archive", "upsert"),
    5: ("archive", "upsert"),
    6: ("embed", "close", "upsert"),
}
# Type 6 overwrites before its close step, so it never closes a row. These steps also preserve versions.
VERSIONED_STEPS = ("close", "extend")

# Batch metadata columns: the row's source delivery and an optional deletion flag.
DELIVERY, DELETED = "_delivery", "_deleted"
# Merge metadata columns: the action applied ('insert', 'update', 'close' or null) and the previous hash.
ACTION, OLD_HASH = "_action", "_old_hash"
# Summary of the stored rows matching a classified batch row's key; null if there are none.
MATCHES = "_matches"
# The types of change a load can make to a target row.
CHANGE_TYPES = ("inserted", "overwritten", "closed", "archived")


@dataclass(frozen=True)
class ControlColumns:
    """Names of the columns that control a merge, with their defaults.

    Attributes:
        history: the array column in which SCD types 3 and 6 embed the applied rows.
        deleted: a boolean data field that marks a source row as a deletion. It is not stored.
    """

    key: str = "DATA_KEY"
    hash: str = "DATA_HASH"
    time: str = "DATA_TIME"
    valid_from: str = "VALID_FROM"
    valid_to: str = "VALID_TO"
    history: str = "HISTORY"
    deleted: str | None = None
