"""Score text toxicity with a weighted lexicon, which can be learned from labelled documents.

Text is normalized with ``fold``, then an Aho-Corasick automaton matches all terms and exception
phrases in a single pass. Terms inside an exception phrase are ignored. The remaining term weights
are summed and divided by the word count, and a logistic function maps that density to a score.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from domigrid.functions import double, named
from domigrid.llm import arrays, shingles
from domigrid.llm.folding import fold
from domigrid.operators.graph import compute_component_labels
from domigrid.runtime import checkpoint, checkpoint_with_metrics, repartition_by_key

# Maximum number of training documents per class (toxic and clean).
MAX_EXAMPLES = 5000
# Added to the word count so that a single hit does not inflate the score of a very short text.
SMOOTHING_WORDS = 50

# Thresholds for candidate terms: toxic document frequency, lift over clean documents, and
# log-likelihood ratio against the null hypothesis of equal frequency in both classes.
MIN_SUPPORT = 3
MIN_LIFT = 12
MIN_EVIDENCE = 7.5

# Shingle width in words and estimated Jaccard similarity for near-duplicates within a class.
NEAR_DUPLICATE_SHINGLE_WIDTH = 3
NEAR_DUPLICATE_THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 10)
_TERMS_FOR_COVERAGE = 3
_HITS_FOR_DETECTION = 2
_COUNT_CHUNK_BYTES = 2**21
_TERMS_PER_BATCH = 2000
_MIN_HASHES, _BANDS = 128, 32


@dataclass(frozen=True)
class Lexicon:
    """Normalized terms with their weights, exception phrases, and logistic scoring coefficients.

    Every term has a leading space. Whole words also have a trailing space; stems do not.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    bias: float = -4.0
    slope: float = 40.0

    @classmethod
    def of(
        cls, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from raw words and phrases. A trailing ``*`` marks a stem."""
        terms = {
            fold(term).rstrip() if term.endswith("*") else fold(term): weight
            for term, weight in weights.items()
            if fold(term).strip()
        }
        return cls(terms, frozenset(map(fold, exceptions)))

    def score(self, density: Column) -> Column:
        return 1 / (
            1 + F.exp(-self.bias - self.slope * F.sqrt(F.greatest(density, F.lit(0))))
        )


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon, built at the point of use."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        for phrase in [*lexicon.weights, *lexicon.exceptions]:
            self._automaton.add_word(phrase, phrase)
        self._automaton.make_automaton()

    def matches(self, normalized_text: str) -> list[tuple[int, str]]:
        """Return ``(start, phrase)`` for every term and exception phrase in the text."""
        matches = self._automaton.iter(normalized_text) if len(self._automaton) else ()
        return [(end_index + 1 - len(phrase), phrase) for end_index, phrase in matches]

    def hits(self, normalized_text: str) -> list[tuple[int, str]]:
        """Return the longest term at each start offset, skipping terms inside exception phrases."""
        longest_by_start = dict(self.matches(normalized_text))
        hits = []
        exception_end = 0
        for start, phrase in sorted(longest_by_start.items()):
            if phrase in self._lexicon.exceptions:
                exception_end = max(exception_end, start + len(phrase))
            elif start + len(phrase) > exception_end:
                hits.append((start, phrase))
        return hits

    def density(self, normalized_text: str) -> float:
        total_weight = sum(
            self._lexicon.weights[term] for _, term in self.hits(normalized_text)
        )
        return total_weight / (normalized_text.count(" ") - 1 + SMOOTHING_WORDS)


def _map_texts(func, text: Column | str, return_type: pa.DataType) -> Column:
    """Apply ``func`` to a text column with an Arrow UDF, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or "") for text in texts], return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))(text)


def _aggregate_labels(labels: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return one ``toxic`` flag per ``doc_id``, along with the ``toxic`` and ``clean`` counts."""
    doc_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(*named(toxic="max(int(toxic)) > 0"))
    return checkpoint_with_metrics(
        doc_labels, toxic="count_if(toxic)", clean="count_if(NOT toxic)"
    )


def _sample_by_class(
    docs: DataFrame, doc_labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents per class and deduplicate them by text.

    Returns ``doc_id``, the normalized ``text`` and ``toxic``.
    """
    toxic, clean = (
        doc_labels.where(predicate).orderBy(F.xxhash64("doc_id")).limit(max_examples)
        for predicate in ("toxic", "NOT toxic")
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    by_id = texts.groupBy("doc_id", "toxic").agg(*named(text="max(text)"))
    by_text = repartition_by_key(by_id, "text").groupBy("text")
    deduped = by_text.agg(*named(doc_id="min(doc_id)", toxic="max(toxic)"))
    return deduped.select(
        "doc_id", _map_texts(fold, "text", pa.string()).alias("text"), "toxic"
    )


def _cluster_near_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Cluster MinHash signatures by LSH banding. Label each row with its cluster's first index."""
    edges = []
    for band in np.hsplit(signatures, _BANDS):
        _, first_rows, bucket = np.unique(
            band, axis=0, return_index=True, return_inverse=True
        )
        is_duplicate = (signatures == signatures[first_rows[bucket]]).mean(
            axis=1
        ) >= NEAR_DUPLICATE_THRESHOLD
        edges.append(
            np.stack([np.flatnonzero(is_duplicate), first_rows[bucket][is_duplicate]])
        )
    return compute_component_labels(np.hstack(edges), len(signatures))


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to 1 within each cluster of near-duplicates."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            minhashes = shingles.compute_minhash_signatures(
                batch["text"], NEAR_DUPLICATE_SHINGLE_WIDTH, _MIN_HASHES
            )
            column = arrays.to_list_array(
                minhashes.ravel(), np.full(len(batch), _MIN_HASHES)
            )
            yield batch.drop_columns("text").append_column("sketch", column)

    schema = f"{examples.drop('text').schema.toDDL()}, sketch array<int>"
    table = examples.mapInArrow(compute_signatures, schema).toArrow().sort_by("doc_id")
    signatures = arrays.flat(table["sketch"])[0].reshape(-1, _MIN_HASHES)
    is_toxic = np.asarray(table["toxic"])
    weights = np.ones(len(table))
    for class_mask in (is_toxic, ~is_toxic):
        cluster_ids = _cluster_near_duplicates(signatures[class_mask])
        weights[class_mask] = 1 / np.bincount(cluster_ids)[cluster_ids]
    weights_df = examples.sparkSession.createDataFrame(
        pa.table({"doc_id": table["doc_id"].combine_chunks(), "weight": weights})
    )
    return examples.join(F.broadcast(weights_df), "doc_id")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial weighted document frequencies of each word and stem, by class and chunk."""
    schema = pa.schema(
        {"term": pa.string(), "n_toxic": pa.float64(), "n_clean": pa.float64()}
    )
    for batch in arrays.split_batches(batches, _COUNT_CHUNK_BYTES):
        counts = defaultdict(Counter)
        for text, toxic, weight in zip(*batch.to_pydict().values()):
            words = {f" {word} " for word in text.split()}
            stems = {word[: n + 1] for n in _STEM_LENGTHS for word in words}
            counts[toxic, weight].update(words | stems)
        for (toxic, weight), term_counts in counts.items():
            n = weight * np.array(list(term_counts.values()))
            yield pa.record_batch(
                [list(term_counts), n * toxic, n * (not toxic)], schema=schema
            )


def _rank_candidate_terms(examples: DataFrame, toxic_fraction: float) -> Iterator[Row]:
    """Iterate over terms associated with the toxic class, by descending log-likelihood ratio.

    Each row includes the ``term``, its ``lift`` and ``n_clean``.
    """
    texts = examples.select("text", "toxic", "weight")
    counts = texts.mapInArrow(
        _count_terms, "term string, n_toxic double, n_clean double"
    )
    sums = named(a="round(sum(n_toxic), 6)", b="round(sum(n_clean), 6)")
    counts = counts.groupBy("term").agg(*sums)
    p = double(toxic_fraction)
    q = double(1 - toxic_fraction)
    scored = counts.where(f"a >= {MIN_SUPPORT}").selectExpr(
        "term",
        "b AS n_clean",
        f"(a + {p}) / {p} / ((b + {q}) / {q}) AS lift",
        f"a * ln(a / ((a + b) * {p})) + IF(b = 0, 0, b * ln(b / ((a + b) * {q}))) AS evidence",
    )
    candidates = scored.where(f"lift >= {MIN_LIFT} AND evidence >= {MIN_EVIDENCE}")
    return candidates.orderBy(
        F.desc("evidence"), F.length("term").desc(), "term"
    ).toLocalIterator()


def _iter_terms_with_hits(
    examples: DataFrame, candidates: Iterable[Row]
) -> Iterator[tuple[Row, Counter]]:
    """Yield each candidate with its hit counts per toxic document, querying terms in batches."""
    for batch in batched(candidates, _TERMS_PER_BATCH):
        yield from zip(
            batch, _count_hits_by_document(examples, [row.term for row in batch])
        )


def _count_hits_by_document(examples: DataFrame, terms: list[str]) -> list[Counter]:
    """Return each term's capped hit count per toxic document, keyed by ``(doc_id, weight)``."""
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    matcher = LexiconMatcher(Lexicon(term_ids))

    def match_term_ids(text: str) -> list[int]:
        counts = Counter(term_ids[term] for _, term in matcher.matches(text))
        return [
            term_id
            for term_id, n in counts.items()
            for _ in range(min(n, _HITS_FOR_DETECTION))
        ]

    hit_counts = [Counter() for _ in terms]
    hits_col = _map_texts(match_term_ids, "text", pa.list_(pa.int32()))
    ids, weights, hits = (
        examples.where("toxic").select("doc_id", "weight", hits_col).toArrow().columns
    )
    for doc_key, doc_hits in zip(zip(ids.to_pylist(), weights.to_pylist()), hits):
        for term_id in doc_hits.as_py():
            hit_counts[term_id][doc_key] += 1
    return hit_counts


def _select_lexicon_terms(
    examples: DataFrame, candidates: Iterable[Row]
) -> dict[str, float]:
    """Greedily select terms weighted by log lift, dropping any that only co-occur with better ones.

    A term must occur in enough toxic documents that are not yet covered by the selected terms, and
    match at least as many still-undetected toxic documents as clean documents.
    """

    def sum_weights(doc_keys: Iterable[tuple]) -> float:
        return round(math.fsum(weight for _, weight in doc_keys), 6)

    selected = {}
    n_terms = Counter()
    n_hits = Counter()
    for row, hits in _iter_terms_with_hits(examples, candidates):
        n_uncovered = sum_weights(
            doc for doc in hits if n_terms[doc] < _TERMS_FOR_COVERAGE
        )
        n_undetected = sum_weights(
            doc for doc in hits if n_hits[doc] < _HITS_FOR_DETECTION
        )
        prefix_matches = (
            row.term.startswith(t) or t.startswith(row.term) for t in selected
        )
        if (
            n_uncovered >= MIN_SUPPORT
            and n_undetected >= row.n_clean
            and not any(prefix_matches)
        ):
            selected[row.term] = math.log(row.lift)
            n_terms.update(hits.keys())
            n_hits.update(hits)
    return selected


def _find_benign_bigrams(examples: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Find bigrams that contain a term and occur in several clean documents but no toxic ones."""
    matcher = LexiconMatcher(lexicon)

    def extract_bigrams(text: str) -> list[str]:
        bigrams = set()
        for start, _ in matcher.hits(text):
            end = text.index(" ", start + 1)
            bigrams.add(text[text.rfind(" ", 0, start) : end + 1] if start else "")
            bigrams.add(text[start : text.find(" ", end + 1) + 1])
        return list(bigrams - {""})

    phrases = _map_texts(extract_bigrams, "text", pa.list_(pa.string()))
    by_phrase = examples.select(
        "toxic", "weight", F.explode(phrases).alias("phrase")
    ).groupBy("phrase")
    counts = by_phrase.agg(*named(n="round(sum(weight), 6)", toxic="max(toxic)"))
    benign = counts.where(f"NOT toxic AND n >= {MIN_SUPPORT}")
    return frozenset(row.phrase for row in benign.collect())


def _fit_logistic_curve(
    densities: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on sqrt(density) with a small L2 penalty. Return bias and slope."""
    features = np.column_stack([np.ones(len(densities)), np.sqrt(densities)])
    coefs = np.zeros(2)
    ridge = np.diag([1e-2, 1e-3])
    weighted = features.T * weights
    for _ in range(30):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = weighted @ (features * (probs * (1 - probs))[:, None]) + ridge
        coefs += np.linalg.solve(hessian, weighted @ (is_toxic - probs) - ridge @ coefs)
    bias, slope = coefs.round(6).tolist()
    return min(bias, -1.0), max(slope, 0.0)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn terms, weights, exceptions and coefficients from ``labels`` (``doc_id``, ``toxic``).

    Uses at most ``max_examples`` documents per class. Exact duplicates count once, as does each
    cluster of near-duplicates within a class. Every term with sufficient evidence is considered.
    The terms and exceptions of ``seed`` are retained. Null ids and labels are ignored, and an id
    with conflicting labels is treated as toxic. If either class has no text, returns ``seed`` or an
    empty lexicon.

    The logistic fit is reweighted to the class ratio of all labels rather than that of the sample.
    """
    seed = seed or Lexicon({})
    doc_labels, label_counts = _aggregate_labels(labels)
    examples, text_counts = checkpoint_with_metrics(
        _sample_by_class(docs, doc_labels, max_examples),
        toxic="count_if(toxic AND length(text) > 1)",
        clean="count_if(NOT toxic AND length(text) > 1)",
    )
    if not text_counts["toxic"] or not text_counts["clean"]:
        return seed
    examples = _with_sample_weights(examples)
    size_sql = "weight * sqrt(length(text) - 1)"
    fraction_sql = f"round(sum(IF(toxic, {size_sql}, 0)) / sum({size_sql}), 9)"
    toxic_fraction = examples.selectExpr(fraction_sql).first()[0]
    term_weights = _select_lexicon_terms(
        examples, _rank_candidate_terms(examples, toxic_fraction)
    )
    lexicon = replace(seed, weights={**seed.weights, **term_weights})
    lexicon = replace(
        lexicon, exceptions=seed.exceptions | _find_benign_bigrams(examples, lexicon)
    )
    density = _map_texts(LexiconMatcher(lexicon).density, "text", pa.float64())
    training_data = examples.select(density, "toxic", "weight").toArrow()
    densities, is_toxic, weights = map(np.asarray, training_data.columns)
    class_weights = {
        label: n / min(n, max_examples) for label, n in label_counts.items()
    }
    weights = weights * np.where(
        is_toxic, class_weights["toxic"], class_weights["clean"]
    )
    bias, slope = _fit_logistic_curve(densities, is_toxic, weights)
    return replace(lexicon, bias=bias, slope=slope)


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a toxicity score from 0 to 1 for each full text. No hits means a score below 0.5."""
    matcher = LexiconMatcher(lexicon)
    return lexicon.score(
        _map_texts(lambda value: matcher.density(fold(value)), text, pa.float64())
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the toxicity ``score`` of ``text``, and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the text, so duplicate rows score the same. Null or empty text gets
    the lowest score. Empty input produces empty output.
    """
    scored = docs.withColumn("score", toxicity("text", lexicon))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
