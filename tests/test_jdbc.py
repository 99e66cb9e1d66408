"""Key-range splitting for parallel database reads (no database needed)."""

from __future__ import annotations

import re

from cohortflow.sources.jdbc import column_types, range_predicates
from cohortflow.sources.tables import SCHEMAS


def covering(predicates, value):
    hits = 0
    for clause in predicates:
        for part in clause.split(" OR "):
            conds = part.split(" AND ")
            ok = True
            for cond in conds:
                if cond == "1 = 1":
                    continue
                if cond.endswith("IS NULL"):
                    ok = ok and value is None
                    continue
                col, op, num = re.match(r"(\w+) (<|>=) (-?\d+)", cond).groups()
                if value is None:
                    ok = False
                elif op == "<":
                    ok = ok and value < int(num)
                else:
                    ok = ok and value >= int(num)
            if ok:
                hits += 1
                break
    return hits


def test_every_key_falls_in_exactly_one_range():
    preds = range_predicates("id", 1, 1001, 7)
    assert len(preds) == 7
    for value in [None, -10**12, 0, 1, 143, 144, 999, 1000, 1001, 10**15]:
        assert covering(preds, value) == 1, value


def test_single_partition_reads_everything():
    assert range_predicates("id", 5, 5, 4) == ["1 = 1"]
    assert range_predicates("id", 1, 100, 1) == ["1 = 1"]


def test_only_keys_get_declared_lengths():
    assert column_types(SCHEMAS["patients"], ["patient_id"]) == "patient_id VARCHAR(255)"
