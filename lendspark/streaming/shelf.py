"""Keyed state of the desk stream: who used an id first, and what happened to a copy.

Both processors take calls in any order and answer as if all calls so far had
come in order of ``seq``.  A late call can change what an earlier one was told;
then the earlier one's new outcome is sent on as well.  State lives in Spark's
state store.  Reading and writing it costs far more than answering a call, so
ids and copies are dealt to groups, and a group's state is read and written once
for all of its new calls.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import MapState, StatefulProcessor, StatefulProcessorHandle

REPEATED_ID = "rejected:duplicate_key"
JUDGED = ("seq bigint, kind string, request_id string, isbn string, rejection string, revised boolean, call string")
OUTCOMES = "seq bigint, kind string, request_id string, isbn string, outcome string, call string"


class FirstUse(StatefulProcessor):
    """Finds the lowest ``seq`` per id; every other call with that id is rejected.

    A group holds many ids.  Settled calls need no state and pass through.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "ids string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        lowest: dict[str, Row] = {}
        for row in rows:
            if row.settled:
                yield self._judge(row, row.final or row.later)
                continue
            used = f"{row.kind}:{row.request_id}"
            other = lowest.get(used)
            if other is None or row.seq < other.seq:
                lowest[used], row = row, other
            if row is not None:
                yield self._judge(row, row.final or REPEATED_ID)
        if not lowest:
            return
        held = self.first.get()
        first = json.loads(held[0]) if held is not None else {}
        for used, row in lowest.items():
            before = first.get(used)
            if before is not None and before[0] < row.seq:
                yield self._judge(row, row.final or REPEATED_ID)
                continue
            yield self._judge(row, row.final or row.later)
            if before is not None and not before[2]:
                yield Row(seq=before[0], kind=row.kind, request_id=row.request_id, isbn=before[1],
                          rejection=REPEATED_ID, revised=True, call=None)
            first[used] = (row.seq, row.isbn, row.final is not None)
        self.first.update((json.dumps(first),))

    @staticmethod
    def _judge(row: Row, rejection: str | None) -> Row:
        return Row(seq=row.seq, kind=row.kind, request_id=row.request_id, isbn=row.isbn,
                   rejection=rejection, revised=False, call=row.call)


class Shelves(StatefulProcessor):
    """Lends each copy to the first valid checkout after a return, or after the start if it was available.

    A group holds many copies.  Valid calls are numbers, ``2 * seq`` and one more
    for a return.  Those of copies with at most ``few`` of them are kept together;
    a copy that is asked for more often gets a ``Shelf`` of its own.
    """

    def __init__(self, few: int = 256):
        self.few = few

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.copies = handle.getValueState("copies", "calls string")
        self.indexes = handle.getMapState("indexes", "isbn string", "pieces binary")
        self.pieces = handle.getMapState("pieces", "isbn string, number int", "calls binary")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new: dict[str, tuple[array, array, bool]] = {}
        for row in rows:
            returned, outcome = row.kind == "return", row.rejection
            if not row.settled:
                added, removed, _ = new.setdefault(row.isbn, (array("q"), array("q"), row.available))
                (removed if row.revised else added).append(2 * row.seq + returned)
            if outcome is None and (returned or row.settled):
                outcome = "returned" if returned else "unavailable"
            isbn = None if returned and row.rejection else row.isbn
            yield Row(seq=row.seq, kind=row.kind, request_id=row.request_id, isbn=isbn, outcome=outcome, call=row.call)
        if not new:
            return
        held = self.copies.get()
        copies = json.loads(held[0]) if held is not None else {}
        for isbn, (added, removed, available) in new.items():
            for seq, outcome in self._answer(copies, isbn, added, removed, available):
                yield Row(seq=seq, kind="issue", request_id=None, isbn=isbn, outcome=outcome, call=None)
        self.copies.update((json.dumps(copies),))

    def _answer(self, copies: dict[str, list[int] | None], isbn: str, added: array, removed: array,
                available: bool) -> Iterator[tuple[int, str]]:
        """Each checkout of a copy whose outcome is new or has changed; None in ``copies`` marks a copy with its own shelf."""
        old = copies.get(isbn, [])
        if old is None or len(old) + len(added) > self.few:
            shelf = Shelf()
            shelf.index, shelf.pieces = _Part(self.indexes, isbn), _Part(self.pieces, isbn)
            none = np.zeros(0, np.int64)
            if old:
                for _ in shelf._place(np.array(old, np.int64), none, available):
                    pass  # answered before
            copies[isbn] = None
            yield from shelf._place(np.array(added, np.int64), np.array(removed, np.int64), available)
            return
        gone = set(removed)
        calls = sorted({*old, *added} - gone)
        lent = _lent_of_few(calls, available)
        for call in ((lent ^ _lent_of_few(old, available)) | {c for c in added if not c & 1}) - gone:
            yield call >> 1, "issued" if call in lent else "unavailable"
        if calls:
            copies[isbn] = calls
        else:
            copies.pop(isbn, None)


class _Part:
    """The entries of one copy in a map state, as a value or a map of its own."""

    def __init__(self, entries: MapState, isbn: str):
        self.entries, self.key = entries, (isbn,)

    def get(self) -> tuple | None:
        return self.entries.getValue(self.key)

    def update(self, value: tuple) -> None:
        self.entries.updateValue(self.key, value)

    def clear(self) -> None:
        self.entries.removeKey(self.key)

    def getValue(self, key: tuple) -> tuple | None:
        return self.entries.getValue(self.key + key)

    def updateValue(self, key: tuple, value: tuple) -> None:
        self.entries.updateValue(self.key + key, value)

    def removeKey(self, key: tuple) -> None:
        self.entries.removeKey(self.key + key)


class Shelf:
    """The calls of one copy that is asked for often.

    They are kept as sorted numbers in pieces of at most ``piece`` calls.  An
    index holds the number, first and last call of every piece, so new calls only
    touch the pieces they fall into, however often the copy was asked for.
    """

    def __init__(self, piece: int = 4096):
        self.piece = piece

    def _place(self, added: np.ndarray, removed: np.ndarray, available: bool) -> Iterator[tuple[int, str]]:
        """Put calls in and take calls out; gives each checkout whose outcome is new or has changed."""
        held = self.index.get()
        index = np.frombuffer(held[0], np.int64).reshape(-1, 3) if held is not None else np.zeros((0, 3), np.int64)
        to, out = (np.maximum(np.searchsorted(index[:, 1], calls, "right") - 1, 0) for calls in (added, removed))
        parts, after, last = [], 0, available  # ``last``: whether the copy is in when the next piece begins
        unused = int(index[:, 0].max()) + 1 if len(index) else 1
        for at in np.union1d(to, out):
            number = int(index[at, 0]) if len(index) else 0
            if at > after:
                last = bool(index[at - 1, 2] & 1)
            was_in = bool(index[at - 1, 2] & 1) if at else available
            old = np.frombuffer(self.pieces.getValue((number,))[0], np.int64) if len(index) else np.zeros(0, np.int64)
            new = np.setdiff1d(np.union1d(old, added[to == at]), removed[out == at])
            following = index[at + 1 : at + 2, 1]
            lent = _lent(np.append(new, following), last)
            changed = np.setxor1d(lent, _lent(np.append(old, following), was_in))
            fresh = added[to == at]
            for call in np.setdiff1d(np.union1d(changed, fresh[fresh & 1 == 0]), removed):
                yield int(call) >> 1, "issued" if call in lent else "unavailable"
            parts.append(index[after:at])
            cuts = np.array_split(new, -(-2 * len(new) // self.piece)) if len(new) > self.piece else [new] if len(new) else []
            for i, calls in enumerate(cuts):
                mine = number if i == 0 else unused
                unused += i > 0
                self.pieces.updateValue((mine,), (calls.tobytes(),))
                parts.append(np.array([[mine, calls[0], calls[-1]]], np.int64))
            if not cuts and len(index):
                self.pieces.removeKey((number,))
            last = bool(new[-1] & 1) if len(new) else last
            after = at + 1
        index = np.concatenate([*parts, index[after:]])
        if len(index):
            self.index.update((index.tobytes(),))
        else:
            self.index.clear()


def _lent(calls: np.ndarray, available: bool) -> np.ndarray:
    """The checkouts that get the copy: those right after a return, or first while it is available."""
    back = (calls & 1).astype(bool)
    return calls[~back & np.append(available, back[:-1])[: len(calls)].astype(bool)]


def _lent_of_few(calls: list[int], available: bool) -> set[int]:
    """As ``_lent``, for a few calls."""
    lent = set()
    for call in calls:
        if available and not call & 1:
            lent.add(call)
        available = bool(call & 1)
    return lent
