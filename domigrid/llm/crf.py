"""Conditional random fields (CRFs) for BIO span tagging.

Label 0 is O (outside); span kind n has B label 2n + 1 and I label 2n + 2. A linear-chain CRF
(Lafferty et al. 2001) is decoded with Viterbi. A skip-chain CRF (Sutton and McCallum 2004) also
links distant mentions of a word and is decoded with loopy belief propagation. Both are vectorised
over all texts in a batch: step n processes the n-th edge of every chain.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from domigrid.llm import arrays
from domigrid.llm.tokens import N_SHAPES, N_SIZES, CONTEXT_RADIUS, Tokens, tokenize

OUTSIDE_LABEL = 0
N_SWEEPS = 4
# Minimum in-span belief, from local context alone, for a token's skip edges to be followed.
CANDIDATE_BELIEF = 0.5
# Keep a span only if some mention of one of its words reaches this belief, because false positives
# corrupt clean text.
MIN_BELIEF = 0.9

_WORD_OFFSETS = range(-CONTEXT_RADIUS, 3)
_SHAPE_OFFSETS = range(-2, 3)
_SIZE_OFFSETS = range(-2, 3)
_FORBIDDEN_SCORE = -30.0
_N_EPOCHS = 5
_EXAMPLES_PER_STEP = 100
_LEARNING_RATE = 1.0
_DECAY = 0.005
# Per-token margin for the true label in softmax-margin training (Gimpel and Smith 2010).
_MARGIN = 2.0
_VOCABULARY_SLOTS = 2**16


class Example(NamedTuple):
    """A text annotated with ``(kind, start, end)`` spans."""

    text: str
    spans: list[tuple[str, int, int]]


class Feature(NamedTuple):
    """A categorical feature with ``n_values`` categories, read at a relative token ``offset``."""

    values: np.ndarray
    n_values: int
    offset: int = 0


class Chains:
    """Message passing over disjoint chains of tokens.

    ``order`` lists the token indices chain by chain, and ``is_head`` marks where each chain starts.
    """

    def __init__(self, order: np.ndarray, is_head: np.ndarray):
        positions = np.arange(len(order))
        depth = positions - np.maximum.accumulate(positions * is_head)
        by_depth = np.argsort(depth, kind="stable")[np.count_nonzero(is_head) :]
        self.earlier = order[by_depth - 1]
        self.later = order[by_depth]
        self.steps = [
            (self.earlier[run], self.later[run])
            for run in arrays.find_runs(depth[by_depth])
        ]
        self.heads = order[is_head]
        self.tails = order[np.roll(is_head, -1)]

    def sweep(self, evidence: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """Run a forward-backward pass and return the product of each token's incoming messages."""
        self._forward, self._backward = np.ones_like(evidence), np.ones_like(evidence)
        self._evidence, self._factor = evidence, factor
        for src, dst in self.steps:
            self._forward[dst] = _normalise_rows(
                (evidence[src] * self._forward[src]) @ factor
            )
        for src, dst in reversed(self.steps):
            self._backward[src] = _normalise_rows(
                (evidence[dst] * self._backward[dst]) @ factor.T
            )
        return self._forward * self._backward

    def surplus(self, labels: np.ndarray) -> np.ndarray:
        """Return observed minus expected label-pair counts over the edges, using the last sweep."""
        left = (self._evidence * self._forward)[self.earlier]
        right = (self._evidence * self._backward)[self.later]
        normaliser = ((left @ self._factor) * right).sum(axis=1, keepdims=True)
        counts = -self._factor * (left.T @ (right / normaliser))
        np.add.at(counts, (labels[self.earlier], labels[self.later]), 1)
        return counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _select_context_tokens(
    tokens: Tokens, is_selected: np.ndarray, radius: int
) -> np.ndarray:
    """Return the indices of tokens within ``radius`` of a selected token."""
    in_window = np.any(
        [np.roll(is_selected, shift) for shift in range(-radius, radius + 1)], axis=0
    )
    return np.flatnonzero(in_window & (tokens.text >= 0))


def _build_run_chains(token_idx: np.ndarray) -> Chains:
    """Build one chain per run of consecutive tokens, reindexed by position in ``token_idx``."""
    return Chains(np.arange(len(token_idx)), np.diff(token_idx, prepend=-2) > 1)


@dataclass
class Tagger:
    """A CRF tagger for the given span ``kinds``.

    Features are the shapes and sizes of nearby tokens, nearby words and punctuation listed in
    ``cues``, and any ``more_features``. If ``mentions`` is set, each token it selects gets a skip
    edge to the next selected token with the same stem in the same text.
    """

    kinds: Sequence[str]
    cues: Sequence[str]
    more_features: Callable[[Tokens], list[Feature]] | None = None
    mentions: Callable[[Tokens], np.ndarray] | None = None

    def __post_init__(self):
        self._cue_hashes = np.concatenate(
            [np.zeros(1, np.uint64), np.unique(tokenize(self.cues).word)]
        )
        self._may_be_cue = np.zeros(_VOCABULARY_SLOTS, bool)
        self._may_be_cue[self._cue_hashes.astype(np.uint16)] = True
        n_labels = 2 * len(self.kinds) + 1
        sizes = [feature.n_values for feature in self._features(tokenize([""]))]
        self.weights = [np.zeros((size, n_labels), np.float32) for size in sizes]
        self.kind_of = (np.arange(n_labels) + 1) // 2
        is_inside = (np.arange(n_labels) % 2 == 0) & (self.kind_of > 0)
        self._differs = self.kind_of[:, None] != self.kind_of
        self._is_forbidden = self._differs & is_inside
        self.transitions = np.where(self._is_forbidden, _FORBIDDEN_SCORE, 0.0)
        self.skips = np.zeros((n_labels, n_labels))

    def _features(self, tokens: Tokens) -> list[Feature]:
        candidate_idx = np.flatnonzero(self._may_be_cue[tokens.word.astype(np.uint16)])
        hash_idx = (
            np.searchsorted(self._cue_hashes, tokens.word[candidate_idx], "right") - 1
        )
        cue_ids = np.zeros(len(tokens.word), np.intp)
        cue_ids[candidate_idx] = hash_idx * (
            self._cue_hashes[hash_idx] == tokens.word[candidate_idx]
        )
        return [
            *(
                Feature(cue_ids, len(self._cue_hashes), offset)
                for offset in _WORD_OFFSETS
            ),
            *(Feature(tokens.shape, N_SHAPES, offset) for offset in _SHAPE_OFFSETS),
            *(Feature(tokens.size, N_SIZES, offset) for offset in _SIZE_OFFSETS),
            *(self.more_features(tokens) if self.more_features else ()),
        ]

    def _observed(self, tokens: Tokens) -> list[np.ndarray]:
        return [
            np.roll(values, -offset) for values, _, offset in self._features(tokens)
        ]

    def _scores(self, observations: list[np.ndarray]) -> np.ndarray:
        scores = np.zeros((len(observations[0]), len(self.kind_of)), np.float32)
        for start in range(0, len(scores), 4096):
            chunk = slice(start, start + 4096)
            for weights, values in zip(self.weights, observations):
                scores[chunk] += weights.take(values[chunk], axis=0)
        return scores

    def scores(self, tokens: Tokens) -> np.ndarray:
        """Return the unary log potential of every label at every token."""
        return self._scores(self._observed(tokens))

    def _best_gain(self, tokens: Tokens, scores: np.ndarray) -> np.ndarray:
        """Upper-bound the score gain over all-O of any run of span labels through each token."""
        relative_transitions = (
            self.transitions - self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
        )
        max_incoming = relative_transitions[1:, 1:].max(axis=0)
        span_scores = np.max(
            [
                scores[:, i + 1] + transition
                for i, transition in enumerate(max_incoming)
            ],
            axis=0,
        )
        prefix_sums = np.cumsum(
            np.where(
                tokens.text < 0,
                _FORBIDDEN_SCORE,
                span_scores - scores[:, OUTSIDE_LABEL],
            )
        )
        prefix_min = np.minimum.accumulate(np.concatenate([[0], prefix_sums[:-1]]))
        boundary_gain = (
            relative_transitions[OUTSIDE_LABEL, 1:] - max_incoming
        ).max() + relative_transitions[1:, OUTSIDE_LABEL].max()
        return (
            np.maximum.accumulate(prefix_sums[::-1])[::-1] - prefix_min + boundary_gain
        )

    def _bordered(self, scores: np.ndarray, chains: Chains) -> np.ndarray:
        """Add the transition scores from O at each chain's head and to O at its tail."""
        scores = scores.astype(np.float64)
        scores[chains.heads] += self.transitions[OUTSIDE_LABEL]
        scores[chains.tails] += self.transitions[:, OUTSIDE_LABEL]
        return scores

    def viterbi(self, tokens: Tokens) -> np.ndarray:
        """Decode the most probable label sequence of the linear-chain CRF.

        If no run of span labels through a token can improve the score, the token is O on the best
        path. These tokens are pruned, and the recursion runs only on the segments between them.
        """
        scores = self.scores(tokens)
        active_idx = np.flatnonzero(
            (self._best_gain(tokens, scores) >= 0) & (tokens.text >= 0)
        )
        chains = _build_run_chains(active_idx)
        best_scores = self._bordered(scores[active_idx], chains)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for src, dst in chains.steps:
            path_scores = best_scores[src][:, :, None] + self.transitions
            backpointers[dst] = path_scores.argmax(axis=1)
            best_scores[dst] += path_scores.max(axis=1)
        path = best_scores.argmax(axis=1)
        for src, dst in reversed(chains.steps):
            path[src] = backpointers[dst, path[dst]]
        labels = np.zeros(len(scores), np.intp)
        labels[active_idx] = path
        return labels

    def _mention_groups(self, tokens: Tokens) -> np.ndarray:
        """Assign each mention a group id keyed by stem and text. Other tokens get 0."""
        group_ids = np.zeros(len(tokens.text), np.uint64)
        if self.mentions:
            mention_idx = np.flatnonzero(self.mentions(tokens) & (tokens.text >= 0))
            group_ids[mention_idx] = tokens.stems(mention_idx) + tokens.text[
                mention_idx
            ].astype(np.uint64)
        return group_ids

    def _propagate(
        self,
        scores: np.ndarray,
        group_ids: np.ndarray,
        active_idx: np.ndarray,
        n_sweeps: int,
    ) -> tuple[np.ndarray, Chains, Chains]:
        """Compute beliefs for active tokens by alternating linear-chain and skip-chain sweeps."""
        linear_chains = _build_run_chains(active_idx)
        group_ids = group_ids[active_idx]
        order = np.argsort(group_ids, kind="stable")[np.count_nonzero(group_ids == 0) :]
        skip_chains = Chains(order, arrays.is_first(group_ids[order]))
        scores = self._bordered(scores[active_idx], linear_chains)
        potentials = np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), 2 * _FORBIDDEN_SCORE)
        )
        skip_messages = np.ones_like(potentials)
        for _ in range(n_sweeps if skip_chains.steps else 1):
            linear_messages = linear_chains.sweep(
                potentials * skip_messages, np.exp(self.transitions)
            )
            skip_messages = skip_chains.sweep(
                potentials * linear_messages, np.exp(self.skips)
            )
        return (
            _normalise_rows(potentials * linear_messages * skip_messages),
            linear_chains,
            skip_chains,
        )

    def propagate(self, tokens: Tokens) -> np.ndarray:
        """Decode labels with loopy belief propagation and drop low-confidence spans.

        Skip edges only penalise disagreement, so they cannot start a span by themselves. A
        linear-chain pass therefore finds candidate spans first, and loopy propagation then runs on
        those spans and all other mentions of their words. The remaining tokens are clamped to O.
        A token that local context confidently puts in a span is clamped to the span labels, so
        other mentions cannot override it.
        """
        scores = self.scores(tokens)
        group_ids = self._mention_groups(tokens)
        active_idx = _select_context_tokens(
            tokens, self._best_gain(tokens, scores) >= 0, 1
        )
        beliefs, _, _ = self._propagate(scores, np.zeros_like(group_ids), active_idx, 1)
        is_candidate = np.zeros(len(scores), bool)
        is_candidate[active_idx] = 1 - beliefs[:, OUTSIDE_LABEL] >= CANDIDATE_BELIEF
        scores[
            active_idx[1 - beliefs[:, OUTSIDE_LABEL] >= MIN_BELIEF], OUTSIDE_LABEL
        ] += _FORBIDDEN_SCORE
        mention_idx = np.flatnonzero(group_ids)
        is_candidate[mention_idx] |= np.isin(
            group_ids[mention_idx], group_ids[is_candidate]
        )

        active_idx = _select_context_tokens(tokens, is_candidate, CONTEXT_RADIUS)
        beliefs, _, _ = self._propagate(scores, group_ids, active_idx, N_SWEEPS)
        best_labels = beliefs.argmax(axis=1)
        labels = np.zeros(len(scores), np.intp)
        run_ids = np.cumsum(
            (best_labels == OUTSIDE_LABEL) | (np.diff(active_idx, prepend=0) > 1)
        )
        is_confident = 1 - beliefs[:, OUTSIDE_LABEL] >= MIN_BELIEF
        group_ids = group_ids[active_idx]
        is_confident |= np.isin(group_ids, group_ids[is_confident & (group_ids > 0)])
        labels[active_idx] = best_labels * np.isin(run_ids, run_ids[is_confident])
        return labels

    def _true_labels(self, tokens: Tokens, examples: Sequence[Example]) -> np.ndarray:
        labels = np.zeros(len(tokens.text), np.intp)
        for run in arrays.find_runs(tokens.text):
            text_idx = tokens.text[run.start]
            for kind, *bounds in examples[text_idx].spans if text_idx >= 0 else ():
                start, stop = run.start + np.searchsorted(tokens.start[run], bounds)
                labels[start:stop] = 2 * self.kinds.index(kind) + 2
                labels[start : min(start + 1, stop)] -= 1
        return labels

    def _gradients(
        self, tokens: Tokens, observations: list, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return observed minus expected counts for the feature, transition and skip weights."""
        active_idx = np.flatnonzero(tokens.text >= 0)
        group_ids = self._mention_groups(tokens)
        labels = labels[active_idx]
        one_hot = np.eye(len(self.kind_of))[labels]
        scores = self._scores(observations)
        scores[active_idx] -= _MARGIN * one_hot
        beliefs, linear_chains, skip_chains = self._propagate(
            scores, group_ids, active_idx, 2
        )
        errors = one_hot - beliefs
        error_idx = np.flatnonzero(errors.max(axis=1) > 1e-4)
        gradients = [np.zeros(weights.shape) for weights in self.weights]
        for gradient, values in zip(gradients, observations):
            np.add.at(gradient, values[active_idx[error_idx]], errors[error_idx])
        skip_gradient = (
            skip_chains.surplus(labels) * self._differs
        ).sum() * self._differs
        return [*gradients, linear_chains.surplus(labels), skip_gradient]

    def fit(self, examples: Sequence[Example]) -> "Tagger":
        """Maximise the likelihood using RMSProp with linear learning rate decay and weight decay.

        Skip edges only penalise mismatched kinds, so repetition alone never makes a word a span.
        """
        batches = []
        for start in range(0, len(examples), _EXAMPLES_PER_STEP):
            batch_examples = examples[start : start + _EXAMPLES_PER_STEP]
            tokens = tokenize([example.text for example in batch_examples])
            batches.append(
                (
                    tokens,
                    self._observed(tokens),
                    self._true_labels(tokens, batch_examples),
                )
            )
        parameters = [*self.weights, self.transitions, self.skips]
        accumulators = [np.ones(param.shape) for param in parameters]
        steps = batches * _N_EPOCHS
        for batch, learning_rate in zip(
            steps, np.linspace(_LEARNING_RATE, 0, len(steps), endpoint=False)
        ):
            for param, accumulator, gradient in zip(
                parameters, accumulators, self._gradients(*batch)
            ):
                gradient = gradient - _DECAY * param
                accumulator *= 0.95
                accumulator += gradient**2 + 0.05
                param += learning_rate * gradient / np.sqrt(accumulator)
            self.transitions[self._is_forbidden] = _FORBIDDEN_SCORE
            np.minimum(self.skips, 0, out=self.skips)
        return self

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """Predict the ``(kind, start, end)`` spans of each text, ordered by position."""
        tokens = tokenize(texts)
        labels = self.propagate(tokens) if self.mentions else self.viterbi(tokens)
        tagged_idx = np.flatnonzero(labels)
        kind_ids = self.kind_of[labels[tagged_idx]]
        is_span_start = (labels[tagged_idx] % 2 == 1) | (
            kind_ids != self.kind_of[labels[tagged_idx - 1]]
        )
        first_idx = tagged_idx[is_span_start]
        last_idx = tagged_idx[np.roll(is_span_start, -1)]
        spans_by_text = [[] for _ in texts]
        columns = (
            tokens.text[first_idx],
            kind_ids[is_span_start],
            tokens.start[first_idx],
            tokens.end[last_idx],
        )
        for text_idx, kind_id, start, end in zip(
            *(column.tolist() for column in columns)
        ):
            spans_by_text[text_idx].append((self.kinds[kind_id - 1], start, end))
        return spans_by_text
