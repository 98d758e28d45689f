"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations

WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def find_pattern_spans(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_passages(texts, length):
    """Map each document ID to its original byte count, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = texts[doc_id].encode()
        mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if content[i : i + length] in seen:
                mask[i : i + length] = b"\1" * length
            seen.add(content[i : i + length])
        remaining = bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )
        results[doc_id] = (
            len(content),
            [match.span() for match in re.finditer(b"\1+", mask)],
            remaining,
        )
    return results


def remove_boilerplate(texts):
    """Map each document ID to its original line count, dropped line count and remaining text."""

    def normalize(line):
        return line.strip(WHITESPACE).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        remaining = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results[doc_id] = len(lines), len(lines) - len(remaining), "\n".join(remaining)
    return results


def shingle_set(text):
    words = split_words(text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(texts, threshold=0.8):
    sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return [
        (a, b)
        for (a, b), count in overlaps.items()
        if count / (len(sets[a]) + len(sets[b]) - count) >= threshold
    ]


def summarize_components(ids, pairs):
    """Return sorted (ID, degree, smallest ID in the connected component, whether that is the ID itself) rows."""
    degree = Counter(node for pair in pairs for node in pair)
    labels = {node: node for node in ids}
    while pending := [(a, b) for a, b in pairs if labels[a] != labels[b]]:
        for a, b in pending:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(
        (node, degree[node], labels[node], labels[node] == node) for node in ids
    )


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def rank_search_hits(texts, queries, size=20):
    doc_tfs = {
        doc_id: Counter(terms(text)) for doc_id, text in texts.items() if terms(text)
    }
    doc_freqs = Counter(term for counts in doc_tfs.values() for term in counts)
    total_terms = sum(counts.total() for counts in doc_tfs.values())
    length_norm = {
        doc_id: 75 + 25 * counts.total() * len(doc_tfs) // total_terms
        for doc_id, counts in doc_tfs.items()
    }

    def bm25_score(term, doc_id):
        idf = math.floor(
            1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freqs[term] + 1))
        )
        tf = doc_tfs[doc_id][term]
        return idf * (10**9 * tf // (1000 * tf + 12 * length_norm[doc_id]))

    for query_id, query_tfs in (
        (query_id, Counter(terms(text))) for query_id, text in queries.items()
    ):
        scores = {
            doc_id: sum(tf * bm25_score(term, doc_id) for term, tf in query_tfs.items())
            for doc_id in doc_tfs
        }
        top_hits = sorted(
            (-score, doc_id) for doc_id, score in scores.items() if score
        )[:size]
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        )


def compute_importance_scores(
    texts, targets, max_ngram, num_buckets, percent, min_words, seed
):
    def hash_ngrams(text):
        tokens = terms(text)
        ngrams = (
            tokens[i : i + size]
            for size in range(1, max_ngram + 1)
            for i in range(len(tokens) - size + 1)
        )
        return Counter(
            zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams
        )

    features = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    source = sum(features.values(), Counter())
    target = sum(map(hash_ngrams, targets), Counter())
    source_total = source.total() + num_buckets
    target_total = target.total() + num_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target[bucket] + 1) * source_total / ((count + 1) * target_total)
            )
        )
        for bucket, count in source.items()
    }
    weights = {
        doc_id: sum(log_ratios[bucket] for bucket in counts.elements())
        for doc_id, counts in features.items()
    }
    uniform = {
        doc_id: (int(sha256(f"{seed}:{doc_id}")[:8], 16) + 0.5) / 2**32
        for doc_id in texts
    }
    scores = {
        doc_id: weights[doc_id]
        + math.floor(-1000 * math.log(-math.log(uniform[doc_id])))
        for doc_id in texts
    }
    candidates = sorted(
        (-scores[doc_id], doc_id)
        for doc_id, text in texts.items()
        if len(terms(text)) >= min_words
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            candidates[: percent * len(candidates) // 100], 1
        )
    }
    return [
        (
            doc_id,
            features[doc_id].total(),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in texts
    ]


def tf_idf(text, idf):
    weights = {
        term: (1 + math.log(tf)) * idf[term]
        for term, tf in Counter(terms(text)).items()
        if term in idf
    }
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def markov_log_likelihood(text, samples):
    """Return the log2 likelihood under a character trigram model with backoff to bigrams, then to class bigrams."""
    classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "/_-",
        "+",
        "^",
    )
    class_of = {character: members for members in classes for character in members}
    trigrams = [
        ("^^" + sample)[i : i + 3] for sample in samples for i in range(len(sample))
    ]
    log_prob = 0
    for first, second, third in (("^^" + text)[i : i + 3] for i in range(len(text))):
        successors = [
            class_of[trigram[2]]
            for trigram in trigrams
            if class_of[trigram[1]] == class_of[second]
        ]
        prob = class_prob = (
            (successors.count(class_of[third]) + 1)
            / (len(successors) + 6)
            / len(class_of[third])
        )
        for context in (second, first + second):
            successors = [
                trigram[2] for trigram in trigrams if trigram[:2].endswith(context)
            ]
            prob = (successors.count(third) + 20 * prob) / (len(successors) + 20)
        log_prob += math.log2(0.75 * prob + 0.25 * class_prob)
    return log_prob


def best_fit(sizes, costs):
    """Pack items into sequences with best-fit bin packing. Ties go to the most recently used sequence."""
    free, used, sequences, positions = [], [], [], []
    for i, size in enumerate(sizes):
        sequence = min(
            (seq for seq in reversed(sequences) if free[seq] >= size),
            key=free.__getitem__,
            default=None,
        )
        if sequence is None:
            packable = {
                length: sum(other for other in sizes[i + 1 :] if size + other <= length)
                for length in costs
            }
            expected_fill = {
                length: min(length, size + max(0, packable[length] - sum(free)))
                for length in costs
            }
            free.append(
                min(
                    (costs[length] / expected_fill[length], length)
                    for length in costs
                    if length >= size
                )[1]
            )
            used.append(0)
            sequence = len(used) - 1
        sequences.append(sequence)
        positions.append(used[sequence])
        used[sequence] += size
        free[sequence] -= size
    return (
        sequences,
        positions,
        [
            min((costs[length], length) for length in costs if length >= n)[1]
            for n in used
        ],
    )
