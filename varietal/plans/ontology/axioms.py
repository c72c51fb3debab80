"""Load and index the ontology's class and property axioms.

Axioms describe the vocabulary rather than the companies, so they don't grow with the data. They are
collected once, subject to a size limit, and embedded in query plans as literals. Looking up a
statement's axioms therefore needs no shuffle, however skewed its property or class is.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from varietal.functions.terms import RDF_TYPE, is_iri
from varietal.operators.joins import collect_bounded

MAX_AXIOMS = 20_000


class ClassDefinition(NamedTuple):
    """Members of ``base`` with a ``link`` to a member of ``target`` belong to ``class_name``.

    A ``base`` or ``target`` of None matches any entity.
    """

    class_name: str
    base: str | None
    link: str
    target: str | None


class ImpliedProperty(NamedTuple):
    """A property implied by a link, with subject and object swapped if ``flipped``."""

    link: str
    flipped: bool


class Axioms:
    """An index of the axiom statements whose objects are IRIs."""

    def __init__(self, statements: Iterable[tuple[str, str, str]]) -> None:
        self._index: dict[str, dict[str, list[str]]] = defaultdict(dict)
        for subject, predicate, obj in sorted(set(statements)):
            self._index[predicate].setdefault(subject, []).append(obj)

    @classmethod
    def load(cls, graph: DataFrame) -> "Axioms":
        """Collect the axiom graph to the driver and index it."""
        statements = graph.filter(is_iri()).select("s", "p", "o_lex").distinct()
        return cls(map(tuple, collect_bounded(statements, MAX_AXIOMS, "axioms")))

    def said(self, predicate: str) -> dict[str, list[str]]:
        """Map each subject to its objects for a predicate such as 'rdfs:domain'."""
        return self._index[predicate]

    def properties_of_kind(self, property_type: str) -> list[str]:
        """Return the properties of a given type, such as 'owl:FunctionalProperty'."""
        return [
            name
            for name, types in self.said(RDF_TYPE).items()
            if property_type in types
        ]

    def superclasses(self) -> dict[str, list[str]]:
        """Map each class that has a superclass to itself and all its transitive superclasses."""
        parents = self.said("rdfs:subClassOf")
        return {
            name: _find_reachable(name, lambda child: parents.get(child, ()))
            for name in parents
        }

    def counts_as(self, target_classes: Collection[str]) -> dict[str, list[str]]:
        """Map each target class and its subclasses to the target classes that subsume them."""
        ancestors_by_class = {
            name: [name] for name in sorted(target_classes)
        } | self.superclasses()
        matches = {
            name: [c for c in ancestors if c in target_classes]
            for name, ancestors in ancestors_by_class.items()
        }
        return {name: classes for name, classes in matches.items() if classes}

    def mirrors(self) -> dict[str, list[ImpliedProperty]]:
        """Map each inverse or symmetric property to the properties it implies in reverse."""
        inverse_pairs = [
            (a, b)
            for a, inverses in self.said("owl:inverseOf").items()
            for b in inverses
        ]
        symmetric_pairs = [
            (name, name) for name in self.properties_of_kind("owl:SymmetricProperty")
        ]
        implied_by_property = defaultdict(set)
        for prop, inverse in inverse_pairs + symmetric_pairs:
            implied_by_property[prop].add(ImpliedProperty(inverse, flipped=True))
            implied_by_property[inverse].add(ImpliedProperty(prop, flipped=True))
        return {name: sorted(implied) for name, implied in implied_by_property.items()}

    def repeated_mirrors(self) -> dict[str, list[ImpliedProperty]]:
        """Return the transitive closure of ``mirrors``, including inverses of inverses."""
        direct_inverses = self.mirrors()

        def get_inverses(prop: ImpliedProperty) -> list[ImpliedProperty]:
            return [
                ImpliedProperty(inverse.link, not prop.flipped)
                for inverse in direct_inverses[prop.link]
            ]

        roots = [ImpliedProperty(name, flipped=False) for name in direct_inverses]
        return {
            root.link: [
                prop for prop in _find_reachable(root, get_inverses) if prop != root
            ]
            for root in roots
        }

    def definitions(self) -> list[ClassDefinition]:
        """Return the classes defined by an 'owl:someValuesFrom' property restriction."""
        properties = self.said("owl:onProperty")
        targets = self.said("owl:someValuesFrom")
        return [
            ClassDefinition(name, *fields)
            for name, bases in self.said("ax:baseClass").items()
            for fields in product(
                bases, properties.get(name, ()), targets.get(name, ())
            )
        ]


def _find_reachable(
    start: Hashable, successors: Callable[[Hashable], Iterable]
) -> list:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            successor for node in frontier for successor in successors(node)
        } - visited
    return sorted(visited)
