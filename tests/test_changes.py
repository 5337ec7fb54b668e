"""Changes between exports: applied to one export, they give the next. All records are made up."""

from __future__ import annotations

import random
from collections import Counter

from hirelens.operators.changes import export_changes
from hirelens.schema import FIELDS

SCHEMA = "file_name string, " + ", ".join(f"`{f}` string" for f in FIELDS)


def changes_of(spark, exports):
    rows = [(name, *record) for name, records in exports.items() for record in records]
    names = spark.createDataFrame([(name,) for name in exports], "file_name string")
    found = export_changes(spark.createDataFrame(rows, SCHEMA), names)
    assert found.columns == ["file_name", *FIELDS, "copies_before", "copies"]
    return found.collect()


def test_changes_lead_from_each_export_to_the_next(spark):
    rng = random.Random(2)
    record = lambda: (rng.choice(["Analyst", "analyst ", None]), rng.choice(["Acme", None]), *["x"] * 5, rng.choice(["SQL", ""]))
    exports = {f"day-{n:02d}.csv": [record() for _ in range(rng.choice([0, 5, 30]))] for n in range(8)}
    exports["day-03.csv"] = []
    exports["day-05.csv"] = list(reversed(exports["day-04.csv"]))
    found, state = changes_of(spark, exports), Counter()
    for name in sorted(exports):
        changed = [r for r in found if r.file_name == name]
        assert all(r.copies_before == state[tuple(r[1:9])] != r.copies for r in changed)
        state.update({tuple(r[1:9]): r.copies - r.copies_before for r in changed})
        assert +state == Counter(exports[name])
    assert not [r for r in found if r.file_name == "day-05.csv"]


def test_no_exports(spark):
    assert changes_of(spark, {}) == []
