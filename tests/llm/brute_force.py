"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log10
from string import ascii_lowercase, ascii_uppercase

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(ASCII_LOWER))


def basic_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, shingle_size):
    tokens = tokenize_lowercase(text)
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def cluster_similar_texts(texts, shingle_size, threshold_percent):
    """Label each text with the lowest index in its connected component, by Jaccard similarity."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indices in inverted_index.values() for pair in combinations(indices, 2)
    )
    labels = list(range(len(texts)))
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            if min_label != max_label:
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def unigram_scores(training_texts, texts):
    """Return token, known-token and training-token counts and smoothed log10 probability per text."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    total = sum(counts.values())
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for tokens in ([*tokenize_lowercase(text), None] for text in texts)
    ]


def find_known_secrets(text, whole_matches=False):
    """Return (type, start, end) for each match of a known secret pattern, sorted by start."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6)]
    rules += [("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    spans = [
        (secret_type, *match.span(0 if whole_matches else group))
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != pattern_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def min_passage_distance(item, text, min_length, q, max_edit_percent):
    """Return the lowest edit distance of any qualifying passage of `item` in `text`, or None."""
    min_length = min(min_length, len(item))
    distances = []
    for start in range(len(item) - min_length + 1):
        row = [0] * (len(text) + 1)
        for length, item_char in enumerate(item[start:], 1):
            prev_row, row = row, [length]
            for i, text_char in enumerate(text):
                row.append(
                    min(
                        prev_row[i] + (text_char != item_char),
                        prev_row[i + 1] + 1,
                        row[i] + 1,
                    )
                )
            if length >= min_length and min(row) <= min(
                length * max_edit_percent // 100, length // q - 2
            ):
                distances.append(min(row))
    return min(distances, default=None)
