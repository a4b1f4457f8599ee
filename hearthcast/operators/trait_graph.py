"""Trait dependency graph that determines a release's sampling order."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from hearthcast.domain import RELEASES
from hearthcast.functions.text import field_of_trait
from hearthcast.operators.sizing import collect_settings
from hearthcast.operators.traits import parse_trait_headers


@dataclass(frozen=True)
class Trait:
    """A trait and its table's header metadata. ``file_name`` is None for a parent without a table."""

    name: str
    field: str
    file_name: str | None = None
    parents: tuple[str, ...] = ()
    parent_fields: tuple[str, ...] = ()
    n_options: int = 0


def read_traits(trait_lines: DataFrame) -> dict[str, list[Trait]]:
    """Return each release's traits, sorted by file name. Only header metadata is collected to the driver."""
    headers = parse_trait_headers(trait_lines).select(
        "release_code", "file_name", "trait", "parents", size("options")
    )
    traits_by_release = {release: [] for release in RELEASES}
    for release, file_name, name, parents, n_options in sorted(
        collect_settings(headers, "the trait catalogue")
    ):
        parent_fields = tuple(map(field_of_trait, parents))
        trait = Trait(
            name,
            field_of_trait(name),
            file_name,
            tuple(parents),
            parent_fields,
            n_options,
        )
        traits_by_release.setdefault(release, []).append(trait)
    return traits_by_release


@dataclass(frozen=True)
class TraitGraph:
    """A release's traits keyed by name, and the fields required on every sampled home."""

    traits: Mapping[str, Trait]
    required: frozenset[str]

    @classmethod
    def build(
        cls, tables: list[Trait], required_fields: Collection[str]
    ) -> "TraitGraph":
        """Build the graph. If several files define the same trait, the shortest file name takes precedence."""
        parents = {
            name: Trait(name, field)
            for t in tables
            for name, field in zip(t.parents, t.parent_fields)
        }
        sorted_tables = sorted(
            tables,
            key=lambda trait: (len(trait.file_name), trait.file_name),
            reverse=True,
        )
        return cls(
            parents | {trait.name: trait for trait in sorted_tables},
            frozenset(required_fields),
        )

    def draw_levels(self, known_fields: Collection[str]) -> dict[str, int | None]:
        """Return the topological level of each trait that must be sampled, given the known fields.

        The level is None for a trait that can't be sampled: it has no table, is part of a cycle, or
        depends on such a trait.
        """
        pending = {}
        stack = [
            name
            for name, trait in self.traits.items()
            if trait.file_name and trait.field in self.required
        ]
        while stack:
            trait = self.traits[stack.pop()]
            if trait.name not in pending and trait.field not in known_fields:
                pending[trait.name] = trait
                stack.extend(trait.parents)

        levels = dict.fromkeys(sorted(pending))
        for level in range(len(levels)):
            ready = [
                t.name
                for t in pending.values()
                if t.file_name and pending.keys().isdisjoint(t.parents)
            ]
            if not ready:
                break
            for name in ready:
                levels[name] = level
                del pending[name]
        return levels

    def draw_order(self, always_known: Collection[str]) -> list[Trait]:
        """Return a sampling order that is valid for every request, whatever additional facts it specifies.

        Sampling is a no-op for a home that already has the trait or lacks a parent. Traits that only a
        request fact can unblock therefore come last, repeated enough times to cover any dependency order.
        """
        levels = self.draw_levels(always_known)
        unblocked = sorted(
            (name for name in levels if levels[name] is not None), key=levels.get
        )
        blocked = [
            name
            for name in levels
            if levels[name] is None and self.traits[name].file_name
        ]
        return [self.traits[name] for name in unblocked + blocked * len(blocked)]
