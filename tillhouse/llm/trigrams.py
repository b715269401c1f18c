"""Build a trigram inverted index in Spark SQL and translate regexes into index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is lowercased, so
the same postings support both case-sensitive and case-insensitive patterns.
"""

import operator
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    contains,
    explode,
    lit,
    lower,
    size,
    when,
)

from tillhouse.llm.corpus import doc_id, row_hash, text_or_empty

# A trigram, ("and", subqueries) or ("or", subqueries).
Query = str | tuple[str, tuple]
MATCH_ALL: Query = ("and", ())

# A subpattern matching more exact strings than this falls back to a looser query.
_MAX_EXACT_STRINGS = 8


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that is satisfied by every text containing a match for the pattern."""
    return _to_query(_analyse(regex_syntax.parse(pattern)))


def iter_query_trigrams(query: Query) -> Iterator[str]:
    """Yield the trigrams referenced by a query."""
    if isinstance(query, str):
        yield query
    else:
        for subquery in query[1]:
            yield from iter_query_trigrams(subquery)


def build_trigram_postings(documents: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build postings (``doc_id``, ``row_hash``, ``trigram``) for the given trigrams."""
    trigram_array = array(*map(lit, sorted(set(trigrams)))).cast("array<string>")
    return (
        documents.select(doc_id(), row_hash(), lower(text_or_empty()).alias("folded"))
        .withColumn("trigram", explode(trigram_array))
        .filter(contains("folded", "trigram"))
        .drop("folded")
    )


def search_postings(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each document that matches any query, with the ``names`` of the matching queries.

    Postings are grouped by document rather than by trigram, so common trigrams do not cause skew.
    """
    matches = [
        when(_matches_query(query, col("trigrams")), name)
        for name, query in queries.items()
    ]
    names = array_compact(array(*matches).cast("array<string>"))
    return (
        postings.groupBy("doc_id", "row_hash")
        .agg(collect_set("trigram").alias("trigrams"))
        .select("doc_id", "row_hash", names.alias("names"))
        .filter(size("names") > 0)
    )


def _matches_query(query: Query, trigrams: Column) -> Column:
    if isinstance(query, str):
        return array_contains(trigrams, query)
    op = operator.and_ if query[0] == "and" else operator.or_
    return reduce(
        op,
        (_matches_query(subquery, trigrams) for subquery in query[1]),
        lit(query[0] == "and"),
    )


def _combine_queries(op: str, subqueries: Iterable[Query]) -> Query:
    subqueries = list(dict.fromkeys(subqueries))
    if op == "or" and MATCH_ALL in subqueries:
        return MATCH_ALL
    subqueries = [subquery for subquery in subqueries if subquery != MATCH_ALL]
    return subqueries[0] if len(subqueries) == 1 else (op, tuple(subqueries))


def _to_query(known: set[str] | Query) -> Query:
    """Convert exact strings to a query requiring all trigrams of any one. Queries pass through."""
    if not isinstance(known, set):
        return known
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(known)
    )
    return _combine_queries(
        "or", (_combine_queries("and", trigrams) for trigrams in trigram_lists)
    )


def _analyse(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the exact strings that a parsed regex matches, or a query if there are too many."""
    segments, exact = [], {""}
    for node in nodes:
        result = _analyse_item(str(node[0]), node[1])
        if not isinstance(result, set):
            segments, exact = [*segments, exact, result], {""}
        elif len(exact) * len(result) > _MAX_EXACT_STRINGS:
            segments, exact = [*segments, exact], result
        else:
            exact = {prefix + suffix for prefix in exact for suffix in result}
    return (
        _combine_queries("and", map(_to_query, [*segments, exact]))
        if segments
        else exact
    )


def _analyse_item(opcode: str, value) -> set[str] | Query:
    if opcode == "LITERAL" and chr(value).isascii():
        return {chr(value).lower()}
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if opcode == "SUBPATTERN":
        return _analyse(value[-1])
    if opcode == "IN":
        return _analyse_alternation([_analyse([member]) for member in value])
    if opcode == "BRANCH":
        return _analyse_alternation([_analyse(branch) for branch in value[1]])
    if opcode in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyse_alternation([{""}, _analyse(body)])
        return _to_query(_analyse(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyse_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        exact = set().union(*branches)
        if len(exact) <= _MAX_EXACT_STRINGS:
            return exact
    return _combine_queries("or", map(_to_query, branches))
