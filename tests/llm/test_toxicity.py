"""All insults and threats in this module are synthetic test data."""

import random

import pyarrow as pa
import pytest

from skyledger.llm import abuse_grammar
from skyledger.llm.toxicity import (
    Matcher,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.building import make_dataframe, values
from tests.llm.corpus import (
    LABEL_SCHEMA,
    VERY_LONG_TEXT,
    make_documents_from_texts,
    generate_text,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "No, you’re a total MORON",
    "I will hurt you",
    "I hope you die!",
    "It is not late but you are pathetic",
    'He said "well done." You are scum.',
    f"{VERY_LONG_TEXT}. You stupid fool",
    "They are vermin",
    "I told you to leave, you idiot",
    "She said it was fine, but you are a moron",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you",
    'She said "you are an idiot" and left.',
    'He said, "sorry, but you are a moron"',
    "I was told you are an idiot",
    "They are not vermin",
    "She takes out the trash",
    "Please take out the trash.",
    "This will kill the process if you ask.",
    "The idiom is foolproof",
    "",
]


def test_scores_depend_on_clause_context(spark):
    scores = values(
        score_toxicity(
            make_documents_from_texts(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS),
            ToxicityModel({}),
        ),
        "doc_id",
        "score",
    )
    assert [score >= 0.3 for _, score in scores] == [True] * len(TOXIC_TEXTS) + [
        False
    ] * len(NON_TOXIC_TEXTS)


def test_match_spans_align_with_clause_boundaries():
    [clauses], _ = Matcher({}).match(
        pa.array(["É😀 thank you. Idiot! Not me; you fool"])
    )
    assert clauses == [(13, 19, 1.0), (28, 37, 3.0)]


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(1)
    composed = abuse_grammar.compose_transducers()
    for _ in range(500):
        roles = rng.choices(abuse_grammar.ROLES, k=12)
        flags, weights = [False] * 12, [1.0] * 12
        for transducer in abuse_grammar.CASCADE:
            state = 0
            for n, role in enumerate(roles):
                state, flags[n], factor = transducer(state, role, flags[n])
                weights[n] *= factor
        expected = sum(
            weight for weight, is_flagged in zip(weights, flags) if is_flagged
        )
        assert abuse_grammar.score_clause(
            composed, [(role, 1.0) for role in roles]
        ) == pytest.approx(expected)


def test_learns_new_insults_without_overfitting_to_duplicate_texts(spark):
    clean_texts = [generate_text(n) for n in range(200)]
    toxic_texts = [
        f"{generate_text(n)} zorblak{'aeiou'[n % 5]} {generate_text(-n)}"
        for n in range(200, 215)
    ]
    toxic_texts += ["one quixotic zorblaka"] * 30
    labels = [
        (n, None, int(n >= len(clean_texts)))
        for n in range(len(clean_texts + toxic_texts))
    ]
    model = fit_toxicity_model(
        make_documents_from_texts(spark, clean_texts + toxic_texts),
        make_dataframe(spark, LABEL_SCHEMA, labels),
    )
    test_texts = [
        "you are a zorblakish one",
        "you are not a zorblaka",
        "one quixotic plan",
    ]
    scores = values(
        score_toxicity(make_documents_from_texts(spark, test_texts), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.3 for _, score in scores] == [True, False, False]
