"""Table descriptions: name, key, key parts, split points and column catalog.

A catalog maps each exposed column to a family, a stored qualifier and a type,
in the JSON shape used by wide-column table connectors::

    {"table": {"namespace": "default", "name": "visits"},
     "rowkey": "key",
     "columns": {"key": {"cf": "rowkey", "col": "key", "type": "string"},
                 "country": {"cf": "info", "col": "country", "type": "string"}}}

A missing ``type`` means ``string``. ``keyParts`` may list the fields that a key is
made of, as in ``["country", "user_id", "timestamp"]``. A table named ``web_site.visits`` is the
table ``visits`` of the namespace ``web_site``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

# Split points of the visits table: its keys fall into seven byte ranges.
VISIT_SPLIT_POINTS = ("BE", "DZ", "ES", "FR", "UK", "USA")


@dataclass(frozen=True)
class Column:
    """One exposed column: its name, column family, stored qualifier and type."""
    name: str
    family: str
    qualifier: str
    type: str = "string"


@dataclass(frozen=True)
class Catalog:
    """How a keyed table is stored and exposed."""

    name: str
    key: str
    columns: tuple[Column, ...]
    key_parts: tuple[str, ...] = ()
    split_points: tuple[str, ...] = ()
    namespace: str = "default"
    key_sep: str = "#"
    key_qualifier: str | None = None

    @property
    def stored_key(self) -> str:
        """Name of the key column in the stored table."""
        return self.key_qualifier or self.key

    @property
    def value_columns(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def families(self) -> list[str]:
        return sorted({c.family for c in self.columns})

    @property
    def stored_columns(self) -> list[str]:
        """Key, then the stored qualifiers."""
        return [self.stored_key] + [c.qualifier for c in self.columns]

    @property
    def stored_parts(self) -> list[str]:
        """Stored names of the fields that a key is made of."""
        stored = {c.name: c.qualifier for c in self.columns}
        return [stored.get(p, p) for p in self.key_parts]

    def ddl(self) -> str:
        """Stored schema as a DDL column list: the key, then every column."""
        cols = [f"`{self.stored_key}` string"] + [f"`{c.qualifier}` {c.type}" for c in self.columns]
        return ", ".join(cols)

    def to_json(self) -> str:
        cols = {self.key: {"cf": "rowkey", "col": self.stored_key, "type": "string"}}
        for c in self.columns:
            cols[c.name] = {"cf": c.family, "col": c.qualifier, "type": c.type}
        return json.dumps(
            {"table": {"namespace": self.namespace, "name": self.name}, "rowkey": self.stored_key, "columns": cols},
            indent=2,
        )

    @classmethod
    def from_json(cls, text: str, **kwargs) -> Catalog:
        spec = json.loads(text)
        table = spec["table"]
        namespace, _, table_name = table["name"].rpartition(".")
        key = spec.get("rowkey", "key")
        columns = []
        key_name = stored_key = key
        for name, col in spec["columns"].items():
            if col.get("cf") == "rowkey":
                key_name, stored_key = name, col.get("col", key)
                continue
            columns.append(Column(name, col["cf"], col.get("col", name), col.get("type", "string")))
        return cls(
            name=table_name,
            key=key_name,
            columns=tuple(columns),
            namespace=namespace or table.get("namespace", "default"),
            key_qualifier=stored_key,
            **({"key_parts": tuple(spec.get("keyParts", ()))} | kwargs),
        )


def _info(*names: str, family: str = "info") -> tuple[Column, ...]:
    return tuple(Column(n, family, n) for n in names)


VISITS = Catalog(
    name="visits",
    key="key",
    columns=_info("user_id", "page", "country", "timestamp"),
    key_parts=("country", "user_id", "timestamp"),
    split_points=VISIT_SPLIT_POINTS,
)

USERS = Catalog(
    name="users",
    key="key",
    columns=_info("first_name", "last_name", "age", "gender"),
    key_parts=("user_id",),
)

VISITS_ENRICHED = Catalog(
    name="visits_enriched",
    key="key",
    columns=_info("user_id", "page", "country", "timestamp", family="visit")
    + _info("first_name", "last_name", "age", "gender", family="user"),
    key_parts=VISITS.key_parts,
)

PROFILE_HISTORY = Catalog(
    name="user_profile_history",
    key="key",
    columns=tuple(Column(n, "version", n, "int") for n in ("version", "from_batch", "to_batch")) + USERS.columns,
)

# The three statistics tables, one per countable visit column.
COUNTABLE = ("country", "user_id", "page")


def stats_catalog(by: str) -> Catalog:
    """The statistics table for visits counted by ``by``: group value as key, ``visit_count``."""
    return Catalog(name=f"stats_{by}", key="key", columns=(Column("visit_count", "stats", "visit_count", "bigint"),))

