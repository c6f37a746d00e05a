"""The change log applied one entry at a time to rows held in Python: the plain
version of the journal and of the store that it leaves."""

from __future__ import annotations

import datetime as dt

from retail_spark.operators.changes import CHILDREN
from retail_spark.sources.schema import TABLES, TARGET_TABLES

ISSUED = ("customer", "employee", "orders", "promotion", "supplier")
DATES = {"customer": ["registration_date"], "employee": ["hire_date"], "orders": ["order_date"],
         "inventory": ["received_date"], "promotion": ["start_date", "end_date"]}


def _units(text: str) -> int:
    return len(text.rstrip(" ").encode("utf-16-le")) // 2


def _faults(spec, values: dict, as_of) -> str | None:
    if any(c in values and values[c] is None for c in spec.required if c not in spec.key):
        return "NULL_VALUE"
    if any(isinstance(values.get(c), str) and _units(values[c]) > n for c, n in spec.text_limits().items()):
        return "TOO_LONG"
    return None


class Store:
    """Rows per table, and the highest key that each table ever held."""

    def __init__(self, tables: dict[str, list[dict]], as_of: dt.date) -> None:
        self.rows, self.as_of = tables, as_of
        self.last = {t: max([r[TABLES[TARGET_TABLES[t]].key[0]] for r in tables[TARGET_TABLES[t]]], default=0)
                     for t in ISSUED}

    def clamp(self, day):
        return None if day is None else min(day, self.as_of)

    def insert(self, target: str, sets: dict) -> tuple:
        spec = TABLES[TARGET_TABLES[target]]
        row = {c: self.clamp(sets.get(c)) if c in DATES.get(target, ()) else sets.get(c) for c in spec.columns}
        reason = _faults(spec, row, self.as_of)
        if not reason and any(row[c] is not None and row[c] not in {r[k] for r in self.rows[parent]}
                              for c, parent, k in spec.parents):
            reason = "ORPHAN"
        gender = row.get("gender")
        if not reason and gender is not None and gender.rstrip(" ").lower() not in ("male", "female"):
            reason = "NOT_ALLOWED"
        if not reason and target == "promotion" and row["start_date"] and row["end_date"] \
                and row["end_date"] < row["start_date"]:
            reason = "END_BEFORE_START"
        if reason:
            return 0, None, reason
        self.last[target] += 1
        row[spec.key[0]] = self.last[target]
        self.rows[spec.name].append(row)
        return 1, self.last[target], None

    def delete(self, target: str, hit: list[dict], key) -> tuple:
        held = {r[c] for child, c in CHILDREN.get(target, ()) for r in self.rows[child]}
        if key is not None and key in held:
            return 0, None, "REFERENCED"
        name = TARGET_TABLES[target]
        self.rows[name] = [r for r in self.rows[name] if not any(r is h for h in hit)]
        return len(hit), None, None

    def update(self, target: str, hit: list[dict], sets: dict) -> tuple:
        spec, before = TABLES[TARGET_TABLES[target]], [dict(r) for r in hit]
        if not hit:
            return 0, None, None
        if target == "promotion":
            old = [hit[0][c] for c in DATES[target]]
            new = [sets.get(c, o) for c, o in zip(DATES[target], old, strict=True)]
            if any(a is not None and b is not None and a != b for a, b in zip(new, old, strict=True)):
                new = [self.clamp(d) for d in new]
                if None not in new and new[1] < new[0]:
                    return 0, None, "END_BEFORE_START"
                hit[0].update(zip(DATES[target], new, strict=True))
        elif target in DATES:
            column = DATES[target][0]
            for row in hit:
                if None not in (sets.get(column), row[column]) and sets[column] != row[column]:
                    row[column] = self.clamp(sets[column])
        else:
            if reason := _faults(spec, sets, self.as_of):
                return 0, None, reason
            for row in hit:
                row.update({c: v for c, v in sets.items() if c in spec.columns and c not in spec.key})
        return sum(a != b for a, b in zip(before, hit, strict=True)), None, None


def apply_log(entries, tables: dict[str, list[dict]], as_of) -> tuple[dict[int, tuple], dict[str, list[dict]]]:
    """{change_id: (rows, new_id, reason)} and the tables afterwards."""
    store, journal = Store(tables, as_of), {}
    for e in sorted({e.change_id: e for e in entries}.values(), key=lambda e: e.change_id):
        spec = TABLES[TARGET_TABLES[e.target_table]]
        sets = {c: e.after[c] for c in e.set_columns}
        hit = [r for r in store.rows[spec.name]
               if all(k is not None and r[c] == k for c, k in zip(spec.key, (e.key_1, e.key_2)))]
        if e.op == "update":
            journal[e.change_id] = store.update(e.target_table, hit, sets)
        elif e.op == "delete":
            journal[e.change_id] = store.delete(e.target_table, hit, e.key_1)
        elif e.target_table in ISSUED:
            journal[e.change_id] = store.insert(e.target_table, sets)
    return journal, store.rows
