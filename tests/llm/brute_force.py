"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_substrings(rows: list[tuple], window_size: int) -> list[list[str]]:
    def get_ngrams(text):
        words = split(text)
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        removed_positions = set()
        for i, ngram in enumerate(get_ngrams(text)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(i, i + window_size))
        result.append(
            [word for i, word in enumerate(split(text)) if i not in removed_positions]
        )
    return result


def shingles(text: str | None) -> set[tuple]:
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def label_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    neighbours, labels = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                frontier += neighbours[node]
    return labels


def find_near_duplicate_rows(rows: list[tuple], threshold: str) -> list[tuple]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if denominator * overlap >= numerator * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    labels = {doc_id: doc_id for doc_id in shingle_sets} | label_connected_components(
        edges
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def find_top_k(
    vectors: dict[int, np.ndarray], query_ids, k: int, score_fn
) -> list[tuple]:
    result = []
    for query_id in query_ids:
        scores = [
            (-score_fn(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        result += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return result


def integer_product(left, right) -> int:
    return sum(
        int(256 * float(a) // 1) * int(256 * float(b) // 1) for a, b in zip(left, right)
    )


def cosine(left, right) -> float:
    min_dim = min(len(left), len(right))
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return float(np.dot(left[:min_dim], right[:min_dim]) / norm_product)
