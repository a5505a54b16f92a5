"""Declarative table specs for a star schema built from one wide feed."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """One star table derived from the staged feed.

    ``columns`` maps each output column to its staging column, in output
    order. ``required`` names a staging column whose null drops the row
    (the patient dimension and the fact need a patient id). The table is the
    distinct set of its projected rows; ``order_by`` is the published layout.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    required: str | None = None
    order_by: tuple[str, ...] = ()
    key: str | None = "id"

    @property
    def targets(self) -> list[str]:
        return [t for t, _ in self.columns]

    @property
    def sources(self) -> list[str]:
        return [s for _, s in self.columns]

    def source_of(self, target: str) -> str:
        return dict(self.columns)[target]


@dataclass(frozen=True)
class ForeignKey:
    fact_column: str
    dimension: str
    dimension_column: str = "id"


@dataclass(frozen=True)
class StarSpec:
    """A whole star: null fills for staging, dimension and fact specs, keys."""

    fills: dict[str, str]
    dimensions: tuple[TableSpec, ...]
    fact: TableSpec
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    always_fatal: tuple[str, ...] = ()
    fatal_with_required: tuple[str, ...] = ()

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        return (*self.dimensions, self.fact)

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)
