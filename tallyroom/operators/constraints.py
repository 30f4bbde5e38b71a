"""Constraint checks the dimension tables enforce, found inside each parsed document.

Per snapshot: duplicate keys and duplicate area names are errors (the snapshot's rows of that
table must not replace the stored table); text longer than the column allows is a warning (the
text is kept whole). A document holds all rows that can break a rule together, so the checks
work on its arrays and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroom.config import TEXT_LIMITS
from tallyroom.functions.values import fold_code

VIOLATION_COLUMNS = ["path", "election", "table_name", "rule", "column_name", "key_text",
                     "n", "severity"]

# Key columns of each dimension.
TABLE_KEYS = {
    "areas": ["area_id"],
    "booths": ["area_id", "booth_id"],
    "candidates": ["area_id", "ballot_position"],
    "parties": ["code"],
}

_VIOLATION = ("array<struct<table_name: string, rule: string, column_name: string, key_text: string, "
              "n: bigint, severity: string>>")


def _violation(table: str, rule: str, column_name: Column, key_text: Column, n: Column, severity: str) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), column_name.alias("column_name"),
                    key_text.alias("key_text"), n.alias("n"), F.lit(severity).alias("severity"))


def _key_text(row: Column, table: str) -> Column:
    return F.concat_ws("|", *[row[c].cast("string") for c in TABLE_KEYS[table]])


def _repeated(keys: Column) -> Column:
    """(key, n) for every string that occurs n > 1 times in the array `keys`.

    One pass over the sorted keys, which closes a run of equal ones when the next key differs.
    """
    runs = "array<struct<key: string, n: bigint>>"
    state = f"struct<key: string, n: bigint, found: {runs}>"

    def closed(run: Column) -> Column:
        this = F.array(F.struct(run["key"].alias("key"), run["n"].alias("n")))
        return F.when(run["n"] > 1, F.concat(run["found"], this)).otherwise(run["found"])

    def step(run: Column, key: Column) -> Column:
        same = F.struct(key.alias("key"), (run["n"] + 1).alias("n"), run["found"].alias("found"))
        other = F.struct(key.alias("key"), F.lit(1).cast("bigint").alias("n"), closed(run).alias("found"))
        return F.when(key == run["key"], same).otherwise(other).cast(state)

    start = F.struct(F.lit(None).cast("string"), F.lit(0).cast("bigint"), F.array().cast(runs)).cast(state)
    return F.aggregate(F.sort_array(keys), start, step, closed)


def _duplicates(table: str, rule: str, column_name: str, key) -> Column:
    return F.transform(_repeated(F.transform(table, key)), lambda r: _violation(
        table, rule, F.lit(column_name), r["key"], r["n"], "error"))


def _too_long(table: str, columns: dict[str, str] | None = None) -> Column:
    """columns: reported column name -> field of the parsed rows, where they differ."""
    def of_row(row: Column) -> Column:
        broken = [F.when(F.length(row[(columns or {}).get(name, name)]) > limit, _violation(
            table, "too_long", F.lit(name), _key_text(row, table), F.lit(1).cast("bigint"), "warning"))
            for name, limit in TEXT_LIMITS[table].items()]
        return F.filter(F.array(*broken), lambda v: v.isNotNull())

    return F.flatten(F.transform(table, of_row))


def violations(table: str) -> Column:
    """All violations of one table's rules in a parsed document, as an array."""
    if table == "parties":
        found = [_duplicates(table, "duplicate_key", "code", lambda row: fold_code(row["code"])), _too_long(table)]
    else:
        found = [_duplicates(table, "duplicate_key", ",".join(TABLE_KEYS[table]), lambda row: _key_text(row, table)),
                 _too_long(table, {"name": "area"} if table == "areas" else None)]
    if table == "areas":
        found.append(_duplicates(table, "duplicate_name", "name", lambda row: fold_code(row["area"])))
    return F.concat(*[f.cast(_VIOLATION) for f in found])


def is_clean(table: str) -> Column:
    """Whether a parsed document's rows of `table` break no rule of severity 'error'."""
    return ~F.exists(violations(table), lambda v: v["severity"] == "error")


def constraint_violations(snapshots: DataFrame) -> DataFrame:
    """All violations of the four dimension tables' rules in accepted snapshots, one row each."""
    found = snapshots.select("path", "election", F.concat(*[violations(table) for table in TABLE_KEYS]).alias("found"))
    # The outer form keeps Spark from making the checks once more, for a filter on their number.
    return found.select("path", "election", F.inline_outer("found")).where("rule IS NOT NULL").select(*VIOLATION_COLUMNS)
