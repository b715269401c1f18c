"""Brute-force reference implementations of the corpus operators."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def sliding_windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def in_fold(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2


def repeated_word_positions(words: list[str], length: int) -> set[int]:
    ngrams = sliding_windows(words, length)
    counts = Counter(ngrams)
    return {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(length)
    }


def deduplicate_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, n_words, n_removed, deduplicated text) for each (doc_id, text) row."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in sliding_windows(split_words(text), window_size):
            first_doc_ids.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, window_size)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window_size))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduped_text))
    return result


def near_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    Groups are the connected components found by all-pairs Jaccard comparison.
    """
    shingle_sets = []
    for _, text in rows:
        words = split_lowercase_words(text)
        shingle_sets.append(
            set(map(hash, sliding_windows(words, min(shingle_size, len(words)))))
            if words
            else set()
        )
    eligible = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    groups = {i: {i} for i in eligible}
    for left, right in combinations(eligible, 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if (
            groups[left] is not groups[right]
            and 100 * min_size >= threshold_pct * max_size
        ):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    result = []
    for i, (doc_id, _) in enumerate(rows):
        component_id = (
            min(rows[member][0] for member in groups[i]) if i in groups else doc_id
        )
        result.append(
            (doc_id, len(shingle_sets[i]), component_id, component_id == doc_id)
        )
    return result


def unigram_baseline(rows: list[tuple]) -> list[tuple]:
    """Score (doc_id, text) rows with an add-one smoothed unigram model.

    Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score) for each row.
    """
    docs = [[*split_lowercase_words(text), None] for _, text in rows]
    counts = Counter(
        t for row, tokens in zip(rows, docs) if not in_fold(row[0], 7) for t in tokens
    )
    train_tokens = counts.total()
    denominator = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            in_fold(doc_id, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            train_tokens,
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for (doc_id, _), tokens in zip(rows, docs)
    ]


def find_base_secrets(text: str | None) -> list[tuple]:
    """Return (kind, start, end) spans by matching broad patterns and filtering on minimum length."""
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def source_targets(sizes: dict, weights: tuple, cap: int) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    shares = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {name: share for name, share in shares.items() if name not in capped}
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: budget * share / sum(uncapped.values())
            for name, share in uncapped.items()
        }
        over_cap = {
            name: cap * sizes[name]
            for name in uncapped
            if targets[name] > cap * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def ordered_conversations(rows: list[tuple]) -> dict:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) turns per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def top_k_inner_products(rows: list[tuple], every: int, k: int) -> list[tuple]:
    """Return each query's top-k (query_id, rank, vec_id, score) from (vec_id, embedding) rows."""
    quantised = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    result = []
    for query_id, query in {row for row in quantised if row[0] % every == 0}:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantised
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return result
