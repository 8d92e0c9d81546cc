"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import itertools
import math
import re
import string
from collections import Counter, defaultdict

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def index_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words: list, width: int) -> list[tuple]:
    width = min(width, len(words))
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1) if words]


def contamination(docs: list[tuple], items: list[tuple], width: int = 13) -> list[dict]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(index_words(text), width):
            items_by_ngram[ngram].add(item_id)
    sizes, rows = set(map(len, items_by_ngram)), []
    for doc_id, text in docs:
        words = index_words(text)
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in items_by_ngram:
                    hit_positions.update(range(i, i + size))
                    item_ids |= items_by_ngram[ngram] - {None}
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "item_ids": sorted(item_ids),
                "n_items": len(item_ids),
                "items_sha256": sha256(",".join(sorted(map(str, item_ids)))),
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(words),
            }
        )
    return rows


def text_statistics(text: str | None) -> dict:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_chars in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_runs(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    """Remove duplicate substrings; return each text's maximal removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def shingle_weights(text: str | None, width: int = 5) -> dict[tuple, float]:
    counts = Counter(windows(index_words((text or "").lower()), width))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(a: dict, b: dict) -> float:
    overlap = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
    return overlap / (sum(a.values()) + sum(b.values()) - overlap) if overlap else 0.0


def cluster_duplicates(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    """Map each id to the lowest id in its duplicate cluster, comparing all pairs."""
    shingles = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    totals = {doc_id: sum(weights.values()) for doc_id, weights in shingles.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in itertools.combinations(sorted(texts, key=totals.get), 2):
        if clusters[a] is clusters[b] or totals[a] < threshold * totals[b] - 1e-9:
            continue
        is_equal = (texts[a] or "") == (texts[b] or "")
        if is_equal or similarity(shingles[a], shingles[b]) >= threshold - 1e-12:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def merkle_leaf(doc: dict) -> str:
    values = [doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        "".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)
    )


def merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Build a Merkle tree in memory and return its root and each input node's proof."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for proof, position in zip(proofs, positions):
            group, i = groups[position // arity], position % arity
            proof.append({"left": group[:i], "right": group[i + 1 :]})
        nodes, positions = [sha256("".join(group)) for group in groups], [
            i // arity for i in positions
        ]
    return nodes[0], proofs


def merkle_proofs(docs: list[dict], arity: int = 8) -> list[dict]:
    """Return each document with its leaf hash, subroot, root and proof."""
    by_lang = {}
    for doc in docs:
        by_lang.setdefault(doc["lang"], []).append({**doc, "leaf": merkle_leaf(doc)})
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [by_lang[lang] for lang in langs]
    for group in groups:
        group.sort(
            key=lambda doc: (doc["doc_id"] is not None, doc["doc_id"] or 0, doc["leaf"])
        )
    trees = [merkle_tree([doc["leaf"] for doc in group], arity) for group in groups]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        {**doc, "subroot": subroot, "root": root, "proof": leaf_proof + subroot_proof}
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for doc, leaf_proof in zip(group, leaf_proofs)
    ]


def merkle_root_from_proof(node: str, proof: list[dict]) -> str:
    for step in proof:
        node = sha256("".join([*step["left"], node, *step["right"]]))
    return node


def periodic_runs(words: list, min_words: int = 6, min_repeats: int = 4) -> list[tuple]:
    """Return (start, length, period) for each periodic run, trying every period at every word."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        mask = (word_ids[period:] == word_ids[:-period]).tobytes()
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(b"\x01+", mask):
            if len(match[0]) >= min_matches:
                periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)
