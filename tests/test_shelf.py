"""A copy's calls in small pieces, put in and taken out in any order, against a plain pass over all of them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Row

from lendspark.streaming.shelf import FirstUse, Shelf, Shelves


class Value:
    def __init__(self):
        self.value = None
        self.reads = 0

    def get(self):
        self.reads += 1
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


class Map(dict):
    getValue, updateValue, removeKey = dict.__getitem__, dict.__setitem__, dict.__delitem__


class States(Map):
    getValue = dict.get


def plain(calls: set[int], available: bool) -> dict[int, str]:
    out = {}
    for call in sorted(calls):
        if call % 2 == 0:
            out[call // 2] = "issued" if available else "unavailable"
        available = call % 2 == 1
    return out


@pytest.mark.parametrize("seed", range(40))
def test_pieces_equal_a_plain_pass(seed):
    rng = random.Random(seed)
    shelf = Shelf(piece=rng.choice([2, 4, 16]))
    shelf.index, shelf.pieces = Value(), Map()
    available, calls, told = rng.random() < 0.5, set(), {}
    unseen = [2 * seq + rng.randrange(2) for seq in range(-20, 180)]
    rng.shuffle(unseen)
    while unseen or calls:
        added = [unseen.pop() for _ in range(min(len(unseen), rng.randrange(30)))]
        removed = rng.sample(sorted(calls), min(len(calls), rng.randrange(8 if unseen else 60)))
        calls = (calls | set(added)) - set(removed)
        for seq, outcome in shelf._place(np.array(added, np.int64), np.array(removed, np.int64), available):
            told[seq] = outcome
        told = {seq: outcome for seq, outcome in told.items() if 2 * seq in calls}
        assert told == plain(calls, available)
        assert all(len(piece[0]) <= 8 * shelf.piece for piece in shelf.pieces.values())
    assert not shelf.pieces and shelf.index.get() is None


def test_a_group_of_copies_reads_its_state_once():
    """Made-up calls for 300 copies, one of them asked for often, in three deliveries against a plain pass."""
    rng = random.Random(7)
    group = Shelves(few=8)
    group.copies, group.indexes, group.pieces = Value(), States(), States()
    isbns = ["often" if rng.random() < 0.2 else f"copy {rng.randrange(300)}" for _ in range(3000)]
    calls = [Row(seq=seq, kind=rng.choice(["issue", "return"]), request_id=str(seq), isbn=isbn, rejection=None, revised=False,
                 call="{}", available=len(isbn) % 2 == 0, settled=False) for seq, isbn in enumerate(isbns)]
    rng.shuffle(calls)
    told = {}
    for start in range(0, 3000, 1000):
        for row in group.handleInputRows((0,), iter(calls[start:start + 1000]), None):
            if row.kind == "issue" and row.outcome:
                told[row.seq] = row.outcome
    want = {}
    for isbn in set(isbns):
        want |= plain({2 * c.seq + (c.kind == "return") for c in calls if c.isbn == isbn}, len(isbn) % 2 == 0)
    assert told == want
    assert group.copies.reads == 3
    assert ("often",) in group.indexes and len(group.indexes) < 150


def test_a_group_of_ids_reads_its_state_once():
    """Made-up calls that use 100 ids several times: the lowest call of an id counts, whenever it comes."""
    rng = random.Random(8)
    group = FirstUse()
    group.first = Value()
    calls = [Row(seq=seq, kind="issue", request_id=str(rng.randrange(100)), isbn="a", final=None, later=None, call="{}", settled=False)
             for seq in range(400)]
    lowest = {}
    for call in calls:
        lowest.setdefault(call.request_id, call.seq)
    rng.shuffle(calls)
    told = {}
    for start in (0, 200):
        for row in group.handleInputRows((0,), iter(calls[start:start + 200]), None):
            told[row.seq] = row.rejection
    assert {seq for seq, rejection in told.items() if rejection is None} == set(lowest.values()) and len(told) == 400
    assert group.first.reads == 2
