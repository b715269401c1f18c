"""Detect and redact credentials using only built-in Spark functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. A rule with no
required trigrams, such as one matching hexadecimal strings, falls back to a full scan.
"""

import operator
import re
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    flatten,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillhouse.llm import trigrams
from tillhouse.llm.corpus import doc_id, row_hash, text_or_empty
from tillhouse.operators.joins import join_null_safe


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    The secret is the last capture group, or the whole match if there are no groups. It must end the
    match and is reported only if it has at least ``min_length`` characters. The pattern must behave
    the same in Java and Python, and must not match the empty string.

    With ``whole_match``, the reported span also includes the prefix, such as the variable name in
    an assignment. The minimum length and redaction still apply only to the secret.
    """

    kind: str
    pattern: str
    min_length: int = 1
    whole_match: bool = False


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common tokens and keys.
FORMAT_RULES = (
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{30,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
    ),
    Rule("bearer", r"(?i)\bbearer\x20+([A-Za-z0-9+/_.~=-]{20,})"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\r\n]{16,})",
    ),
)
RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = "array<struct<start: bigint, rule: int, end: bigint, kind: string>>"
_MATCHES_TYPE = (
    "array<struct<rule: int, kind: string, min_length: int, whole_match: boolean, "
    "gaps: array<string>, matches: array<string>, secrets: array<string>>>"
)
_SCAN_BLOCK = 128
_UTF32_BYTES = 4


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``spans`` array of secrets, sorted by ``start``, ``rule`` index, ``end`` and ``kind``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each rule's matches are
    leftmost and non-overlapping. Matches of different rules may overlap; rule order breaks ties.

    Null or empty text has no spans, and long text is scanned in full. Rows with a null or duplicate
    id each get the spans of their own text. Empty input returns an empty DataFrame. Other columns
    are preserved, but an existing ``spans`` column is replaced.
    """
    other_cols = [name for name in documents.columns if name.lower() != "spans"]
    return _scan(documents, rules).select(
        *(col("row")[c].alias(c) for c in other_cols), "spans"
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with the placeholder.

    All rows and columns are preserved. If present, ``n_chars`` is recomputed for redacted rows.
    Rows without secrets are unchanged, including their nulls.
    """
    row = col("row")
    has_secrets = size("spans") > 0
    redacted = _redact_spans(col("text"), col("spans"), placeholder)
    redaction_rules = [replace(rule, whole_match=False) for rule in rules]
    scanned = _scan(documents, redaction_rules).withColumn(
        "text", when(has_secrets, redacted)
    )
    columns = {name: row[name] for name in documents.columns}
    columns["text"] = coalesce("text", row["text"])
    if "n_chars" in columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, row["n_chars"])
    return scanned.select(*(column.alias(name) for name, column in columns.items()))


def _scan(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each input as a ``row`` struct, with its valid UTF-8 ``text`` and secret ``spans``."""
    queries = {
        str(i): trigrams.build_trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    indexed = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    terms = [
        trigram
        for query in indexed.values()
        for trigram in trigrams.iter_query_trigrams(query)
    ]
    candidates = trigrams.search_postings(
        trigrams.build_trigram_postings(documents, terms), indexed
    )

    match_exprs = []
    for i, rule in enumerate(rules):
        is_candidate = (
            array_contains("names", str(i)) if str(i) in indexed else lit(True)
        )
        match_exprs.append(
            when(is_candidate & col("text").rlike(rule.pattern), _match_rule(rule, i))
        )
    matches = array_compact(array(*match_exprs).cast(_MATCHES_TYPE))
    keyed_rows = documents.select(struct("*").alias("row"), doc_id(), row_hash())
    return (
        join_null_safe(keyed_rows, candidates, ["doc_id", "row_hash"], "left")
        .withColumn("text", make_valid_utf8(text_or_empty("row.text")))
        .select(
            "row",
            "text",
            sort_array(flatten(transform(matches, _matches_to_spans))).alias("spans"),
        )
    )


def _match_rule(rule: Rule, rule_index: int) -> Column:
    """Build a struct of rule metadata, gaps between matches in ``text``, matches and secrets."""
    groups = (0, re.compile(rule.pattern).groups)
    extracted = [
        regexp_extract_all("text", lit(rule.pattern), group) for group in groups
    ]
    metadata = map(lit, (rule_index, rule.kind, rule.min_length, rule.whole_match))
    return struct(*metadata, split("text", rule.pattern), *extracted)


def _matches_to_spans(found: Column) -> Column:
    """Convert a rule's matches to spans, using cumulative gap and match lengths as end offsets."""

    def to_span(end: Column, i: Column) -> Column:
        secret_len = F.length(get(found["secrets"], i))
        match_len = when(found["whole_match"], F.length(get(found["matches"], i)))
        span = struct(
            end - match_len.otherwise(secret_len), found["rule"], end, found["kind"]
        )
        return when(secret_len >= found["min_length"], span)

    gaps = F.slice(found["gaps"], 1, size(found["matches"]))
    lengths = zip_with(
        gaps, found["matches"], lambda gap, match: F.length(gap) + F.length(match)
    )
    return array_compact(transform(_prefix_scan(lengths, operator.add), to_span)).cast(
        _SPANS_TYPE
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with the placeholder, using UTF-32 for constant-time code point indexing."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(
                utf32, _UTF32_BYTES * start + 1, _UTF32_BYTES * (end - start)
            )
            return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(slice_text(prev_end, span["start"]), lit(placeholder))
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(array_max(max_ends), F.length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = _prefix_scan(spans["end"], greatest)
    return _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(max_ends, lambda ends: redact(utf32, ends)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per array element."""
    return transform(array(value), body)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an array's running sums or maxima, in blocks to limit the cost on long arrays."""

    def fold_slice(values: Column, start: Column | int, count: Column | int) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            F.slice(values, start + 1, count), zero, lambda acc, x: combine(acc, x)
        )

    def scan_blocks(values: Column) -> Column:
        def exclusive_scan(totals: Column) -> Column:
            return transform(totals, lambda _, block: fold_slice(totals, 0, block))

        def compute_prefix(i: Column, block_prefixes: Column) -> Column:
            local_prefix = fold_slice(values, i - i % _SCAN_BLOCK, i % _SCAN_BLOCK + 1)
            return combine(
                get(block_prefixes, (i / _SCAN_BLOCK).cast("int")), local_prefix
            )

        block_starts = sequence(lit(0), size(values), lit(_SCAN_BLOCK))
        totals = transform(
            block_starts, lambda start: fold_slice(values, start, _SCAN_BLOCK)
        )
        return _let(
            _let(totals, exclusive_scan),
            lambda prefixes: transform(
                values, lambda _, i: compute_prefix(i, prefixes)
            ),
        )

    return _let(numbers, scan_blocks)
