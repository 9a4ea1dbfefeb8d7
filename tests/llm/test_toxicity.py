"""Tests for text normalisation, lexicon matching and training. All insults are synthetic."""

import random

import pytest

from domigrid.llm import toxicity
from domigrid.llm.folding import fold
from domigrid.llm.toxicity import (
    SMOOTHING_WORDS,
    Lexicon,
    LexiconMatcher,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import frame, edge_case_documents, prose

LEXICON = Lexicon.of(
    {"toad": 2.0, "slime*": 1.0, "slime ball": 3.0}, ["cane toad", "toad stool"]
)
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "text, folded",
    [
        ("T0@D!", " toad "),
        ("tоаd, ＴＯＡＤ; to​ad", " toad toad toad "),
        ("$l!m3$ (!toad)", " slime toad "),
        ("Ré\n\n-x_y", " ré x y "),
        ("", " "),
    ],
)
def test_fold_normalises_obfuscated_text(text, folded):
    assert fold(text) == folded


@pytest.mark.parametrize(
    "text, weight",
    [
        ("toad toad", 4),
        ("toads untoad", 0),
        ("a cane toad, a toad stool, a t0ad", 2),
        ("slimeiest slime ball", 4),
    ],
)
def test_density_normalises_term_weights_by_length_and_skips_exceptions(text, weight):
    density = LexiconMatcher(LEXICON).density(fold(text))
    assert density == weight / (len(text.split()) + SMOOTHING_WORDS)


def test_learned_lexicon_generalises_to_unlabelled_documents(spark):
    rng, rows, is_toxic = random.Random(5), [], {}
    for n in range(600):
        words, is_toxic[n] = prose(rng.randrange(20, 300), n).split(), n % 7 == 0
        for _ in range(2 + len(words) // 50 if is_toxic[n] else 0):
            insult = rng.choice(
                ["toad", "T04D", "wretch", f"grux{prose(1, rng.random())}"]
            )
            words.insert(rng.randrange(len(words)), insult)
        rows.append((n, " ".join(words + ["cane toad"] * 3 * (n % 105 == 1)), "a"))
    labels = [(n, int(is_toxic[n])) for n in range(400)] + [
        (None, 1),
        (900, None),
        (0, 0),
        (901, 1),
    ]
    docs_df = frame(spark, rows + edge_case_documents())
    lexicon = learn_lexicon(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert lexicon.weights.keys() == {" toad ", " wretch ", " grux"}
    assert " cane toad " in lexicon.exceptions

    scored = score_toxicity(docs_df, lexicon).collect()
    assert len(scored) == docs_df.count() and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.predicted} == set(range(0, 600, 7))


def train_lexicon(spark, toxic: list[str], clean: list[str], **options) -> Lexicon:
    rows = [(n, text, "a") for n, text in enumerate(toxic + clean)]
    labels = [(n, int(n < len(toxic))) for n in range(len(rows))]
    return learn_lexicon(
        frame(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA), **options
    )


def test_near_duplicates_of_long_toxic_text_count_as_one_example(spark):
    toxic = [f"{prose(60, n)} toad wretch toad" for n in range(30)]
    clean = [prose(200, n) for n in range(100, 700)]
    words = [word[::-1] + "x" for word in prose(2000, 0, 10**9).split()]
    near_dups = [" ".join([*words[:n], "other", *words[n + 1 :]]) for n in range(150)]
    baseline, with_dups = (
        train_lexicon(spark, toxic + extra, clean)
        for extra in (near_dups[:1], near_dups)
    )
    assert with_dups.weights.keys() == {" toad ", " wretch "}
    assert with_dups.weights == pytest.approx(baseline.weights, rel=1e-3)
    assert (with_dups.bias, with_dups.slope) == pytest.approx(
        (baseline.bias, baseline.slope), rel=1e-3
    )
    unseen_df = frame(spark, [(0, f"{prose(60, 999)} toad wretch toad", "a")])
    assert score_toxicity(unseen_df, with_dups).first().predicted == 1


def test_learns_term_ranked_below_thousands_of_candidates(spark):
    passage = " ".join(f"x{word}" for word in prose(800, 0, 10**9).split())
    passage_texts = [f"{passage} {prose(800, n)}" for n in range(1, 41)]
    insult_texts = [f"{prose(60, n)} toad toad" for n in range(50, 70)]
    lexicon = train_lexicon(
        spark, passage_texts + insult_texts, [prose(200, n) for n in range(100, 700)]
    )
    assert " toad " in lexicon.weights and len(lexicon.weights) == 4


def test_calibration_preserves_class_prior_when_downsampling(spark):
    toxic = [prose(40, n) + " toad toad" * (n % 2) for n in range(100)]
    clean = [prose(40, n) for n in range(100, 900)]
    full, sampled = (
        train_lexicon(spark, toxic, clean, max_examples=n) for n in (800, 100)
    )
    assert sampled.bias == pytest.approx(full.bias, abs=0.05)


def test_all_benign_bigrams_become_exceptions(spark):
    bigrams = {f" toad kind{n} " for n in range(2100)}
    rows = [(bigram, False, 1.0) for bigram in bigrams] * 3
    examples_df = spark.createDataFrame(
        rows, "text string, toxic boolean, weight double"
    )
    assert toxicity._find_benign_bigrams(examples_df, LEXICON) == bigrams


def test_falls_back_to_seed_lexicon_and_handles_empty_input(spark):
    lexicon = learn_lexicon(
        frame(spark, edge_case_documents()),
        spark.createDataFrame([], LABEL_SCHEMA),
        LEXICON,
    )
    assert lexicon == LEXICON
    assert score_toxicity(frame(spark, []), lexicon).isEmpty()
    assert (
        score_toxicity(frame(spark, [(1, "toad", "a")]), Lexicon({})).first().predicted
        == 0
    )
