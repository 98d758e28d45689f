"""MaxScore top-k retrieval on one shard of an inverted index, with upper bounds for term pairs.

Posting lists are scanned in descending order of term weight. Once the remaining lists cannot put a new document in
the top k, they are only probed for existing candidates, which are pruned as soon as they cannot reach the threshold
(Turtle and Flood, "Query Evaluation: Strategies and Optimizations").

Summing per-term maxima assumes that a single document attains all of them. The joint maximum of an intersection
list gives a tighter bound for a pair of terms, which for rare terms is often no higher than that of one term alone.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: document numbers in ascending order and the term's impact in each document."""

    docs: np.ndarray
    impacts: np.ndarray
    max_impact: int


class Intersection(NamedTuple):
    """The documents that contain both terms of a pair, and the maximum sum of the two impacts among them."""

    docs: np.ndarray
    max_impact: int


class Shard(NamedTuple):
    """An index shard. `pairs[term][other_term]` holds intersections for selected term pairs, in both orders."""

    size: int
    lists: Mapping[str, Postings]
    pairs: Mapping[str, Mapping[str, Intersection]]


class Hits(NamedTuple):
    docs: np.ndarray
    scores: np.ndarray
    postings_read: int


class _ScoreBound(NamedTuple):
    """Score upper bounds for a set of terms: `most` for any document, `apart` for documents not in `common`."""

    most: int
    apart: int
    common: np.ndarray | None = None


def search_top_k(
    shard: Shard, weights: Mapping[str, int], size: int, threshold: int = 1
) -> Hits:
    """Return the top `size` documents by sum of weight times impact, including ties for last place.

    Documents scoring below `threshold` are excluded. Every term in `weights` must be in the shard.
    """
    remaining_terms = sorted(weights, key=lambda term: (weights[term], term))
    bounds = _compute_upper_bounds(shard, weights, remaining_terms)
    postings_read = 0
    scores = np.zeros(shard.size, np.int64)
    while bounds[len(remaining_terms)].most >= threshold:
        term = remaining_terms.pop()
        docs, impacts, _ = shard.lists[term]
        scores[docs] += np.int64(weights[term]) * impacts
        threshold = _update_threshold(threshold, scores, size)
        postings_read = postings_read + len(docs)

    docs = np.flatnonzero(scores).astype(np.min_scalar_type(shard.size))
    scores = scores[docs]
    while True:
        remaining_bound = bounds[len(remaining_terms)]
        is_candidate = scores >= threshold - remaining_bound.most
        docs = docs[is_candidate]
        scores = scores[is_candidate]
        if remaining_bound.apart < remaining_bound.most:
            is_candidate = (
                scores >= threshold - remaining_bound.apart
            ) | _search_postings(remaining_bound.common, docs)[1]
            docs = docs[is_candidate]
            scores = scores[is_candidate]
        if not remaining_terms or not len(docs):
            return Hits(docs, scores, postings_read)
        term = remaining_terms.pop()
        positions, found = _search_postings(shard.lists[term].docs, docs)
        scores += found * weights[term] * shard.lists[term].impacts[positions]
        threshold = _update_threshold(threshold, scores, size)
        postings_read = postings_read + int(found.sum())


def _compute_upper_bounds(
    shard: Shard, weights: Mapping[str, int], terms: Sequence[str]
) -> list[_ScoreBound]:
    """Return the tightest bound found for each prefix of `terms` by covering it with single terms and pairs."""
    term_bounds = [weights[term] * shard.lists[term].max_impact for term in terms]
    bounds, positions = [_ScoreBound(0, 0)], {}
    for i, term in enumerate(terms):
        best = _ScoreBound(*[bounds[i].most + term_bounds[i]] * 2)
        for other_term in sorted(positions.keys() & shard.pairs.get(term, {}).keys()):
            intersection = shard.pairs[term][other_term]
            j = positions[other_term]
            excess = (weights[term] - weights[other_term]) * shard.lists[
                term
            ].max_impact
            single_bound = max(term_bounds[i], term_bounds[j])
            joint_bound = weights[other_term] * intersection.max_impact + excess
            rest_bound = bounds[j].most + sum(term_bounds[j + 1 : i])
            if rest_bound + max(single_bound, joint_bound) < best.most:
                best = _ScoreBound(
                    rest_bound + max(single_bound, joint_bound),
                    rest_bound + single_bound,
                    intersection.docs,
                )
        bounds.append(best)
        positions[term] = i
    return bounds


def _search_postings(
    posting_docs: np.ndarray, docs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty posting list, returning an in-bounds position and a match flag per document."""
    positions = posting_docs[:-1].searchsorted(docs)
    return positions, posting_docs[positions] == docs


def _update_threshold(threshold: int, scores: np.ndarray, size: int) -> int:
    """Raise the threshold to the current k-th highest score, which is safe because scores only increase."""
    higher_scores = scores[scores > threshold]
    return (
        int(np.partition(higher_scores, -size)[-size])
        if len(higher_scores) >= size
        else threshold
    )
