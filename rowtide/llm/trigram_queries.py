"""Derive the trigrams that a text must contain to match a regular expression.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the parse tree from
Python's ``re`` module. A trigram is three UTF-8 bytes with ASCII letters lowercased, so one index
serves patterns of either case. Unsupported constructs are treated as matching anything, which can
add false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

# Maximum number of alternative strings tracked in an exact match set.
_MAX_ALTERNATIVES = 16


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    if pattern.flags & re.IGNORECASE and not pattern.flags & re.ASCII:
        # Unicode case folding also matches letters with other bytes, such as the Kelvin sign for k.
        return MATCH_ALL
    return _to_query(_analyze_sequence(parser.parse(pattern.pattern, pattern.flags)))


def _all_of(parts: Iterable[Query]) -> Query:
    operands = frozenset().union(
        *(p.parts if isinstance(p, AllOf) else {p} for p in parts)
    )
    return next(iter(operands)) if len(operands) == 1 else AllOf(operands)


def _any_of(parts: Iterable[Query]) -> Query:
    operands = frozenset().union(
        *(p.parts if isinstance(p, AnyOf) else {p} for p in parts)
    )
    if MATCH_ALL in operands:
        return MATCH_ALL
    return next(iter(operands)) if len(operands) == 1 else AnyOf(operands)


# Analysis result for a subpattern: either the set of all strings it can match or a trigram query.
_MatchInfo = set[bytes] | Query


def _to_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _analyze_concatenation(
        _analyze_node(opcode, argument) for opcode, argument in nodes
    )


def _analyze_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    conditions, exact_set = [], {b""}
    for info in parts:
        if not isinstance(info, set):
            conditions += [_to_query(exact_set), info]
            exact_set = {b""}
        elif len(exact_set) * len(info) > _MAX_ALTERNATIVES:
            conditions.append(_to_query(exact_set))
            exact_set = info
        else:
            exact_set = {left + right for left in exact_set for right in info}
    return _all_of([*conditions, _to_query(exact_set)]) if conditions else exact_set


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(info, set) for info in branches):
        exact_set = set().union(*branches)
        if len(exact_set) <= _MAX_ALTERNATIVES:
            return exact_set
    return _any_of(map(_to_query, branches))


def _encode_code_points(code_points: Iterable[int]) -> set[bytes]:
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }


def _analyze_node(opcode, argument) -> _MatchInfo:
    match opcode, argument:
        case syntax.LITERAL, code_point:
            return _encode_code_points([code_point])
        case syntax.RANGE, (low, high) if high - low < _MAX_ALTERNATIVES:
            return _encode_code_points(range(low, high + 1))
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, 0, _, nodes):
            return _analyze_sequence(nodes)
        case ((syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _):
            return {b""}
        case ((syntax.MAX_REPEAT | syntax.MIN_REPEAT), (0, 1, nodes)):
            return _analyze_alternation([{b""}, _analyze_sequence(nodes)])
        case ((syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_count, max_count, nodes)):
            required = [_analyze_sequence(nodes)] * min(min_count, 3)
            return _analyze_concatenation(
                required if len(required) == max_count else [*required, MATCH_ALL]
            )
    return MATCH_ALL
