"""The network's slopes, and its predictions on held-out text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from touchline.llm import language_model as model


def _phrases(n, seed):
    """Invented text of fixed phrases, so that neighbours tell the word."""
    pick = random.Random(seed)
    return " ".join(f"a{k} b{k} c{k}" for k in (pick.randrange(60) for _ in range(n)))


def test_held_out_words_are_predicted_from_both_sides(spark, documents):
    rows = [(i, _phrases(40, i)) for i in range(1200)]
    docs = documents(rows)
    weights = model.train(docs)
    found, ends = model.tokens([_phrases(40, 5000 + i) for i in range(50)])
    plain = model.untrained(np.bincount(model.tokens([text for _, text in rows])[0], minlength=model.DIGIT ** 2))
    held_out, alone = (model.log_probabilities(w, found, ends).mean() for w in (weights, plain))
    assert held_out > alone + 2


def test_probabilities_add_up_to_one():
    weights = model.untrained(np.arange(model.DIGIT ** 2))
    found, ends = model.tokens(["one two three"])
    total = 0.0
    for token in range(model.DIGIT ** 2):
        found[1] = token
        total += np.exp(model.log_probabilities(weights, found, ends)[1])
    assert total == pytest.approx(1, abs=1e-5)


def test_neighbours_end_with_the_text():
    found, ends = model.tokens(["a b", None, "c"])
    assert ends.tolist() == [2, 2, 3]
    near = model.neighbours(found, ends)
    assert (near[2] == model.OUTSIDE).all()
    assert near[0].tolist() == [model.OUTSIDE, model.OUTSIDE, found[1], model.OUTSIDE]
    assert near[1].tolist() == [model.OUTSIDE, found[0], model.OUTSIDE, model.OUTSIDE]


def _trained(seed):
    """Weights without any pattern, in doubles."""
    start = model.untrained(np.ones(model.DIGIT ** 2)).flat()
    return np.random.default_rng(seed).standard_normal(len(start)) * 0.3


def test_slopes_equal_finite_differences():
    found, ends = model.tokens(["the quick brown fox jumps", "over the lazy dog", "x"])
    near, first, second = model.neighbours(found, ends), found // model.DIGIT, found % model.DIGIT
    trainer = model.Trainer(model.shaped(_trained(1)))
    trainer.flat = _trained(1)
    slope = trainer.slopes(near, first, second).flat()

    def loss(flat):
        return -model.log_probabilities(model.shaped(flat), found, ends).mean()

    some = np.concatenate([np.flatnonzero(slope)[::40], np.flatnonzero(slope == 0)[::900]])
    assert len(some) > 50
    for k in some:
        step = np.zeros(len(slope))
        step[k] = 1e-5
        assert (loss(trainer.flat + step) - loss(trainer.flat - step)) / 2e-5 == pytest.approx(slope[k], abs=1e-7)


def test_log_probabilities_equal_a_plain_loop():
    texts = ["a few words beside each other", "", "one"]
    found, ends = model.tokens(texts)
    weights, expected = model.shaped(_trained(2)), []
    for text in texts:
        mine = model.tokens([text])[0].tolist()
        for i, token in enumerate(mine):
            hidden = weights.bias.copy()
            for k, step in enumerate((-2, -1, 1, 2)):
                beside = divmod(mine[i + step], model.DIGIT) if 0 <= i + step < len(mine) else (model.DIGIT, model.DIGIT)
                for place, digit in enumerate(beside):
                    hidden += weights.read[(2 * k + place) * (model.DIGIT + 1) + digit]
            hidden = np.tanh(hidden)
            first, second = divmod(token, model.DIGIT)
            one = np.exp(hidden @ weights.first + weights.first_bias)
            two = np.exp(hidden @ weights.second + weights.second_bias[first])
            expected.append(np.log(one[first] / one.sum() * two[second] / two.sum()))
    assert model.log_probabilities(weights, found, ends) == pytest.approx(expected)


def test_scores(spark, documents):
    rows = [(1, None), (2, ""), (3, "a b c"), (3, "a b c"), (None, "A B C")]
    weights = model.untrained(np.ones(model.DIGIT ** 2))
    scored = sorted(model.score(documents(rows), weights).collect(), key=str)
    assert [row.n_tokens for row in scored] == [0, 0, 3, 3, 3]
    assert [row.mean_log_likelihood is None for row in scored] == [True, True, False, False, False]
    assert len({row.log_likelihood for row in scored if row.n_tokens}) == 1


def test_words_of_one_token_are_told_apart(spark, documents):
    # Invented words; the second one has the token of the first.
    token = model.tokens(["often"])[0][0]
    rare = next(word for word in (f"zq{k}" for k in range(100_000)) if model.tokens([word])[0][0] == token)
    docs = documents([(1, "often"), (2, rare), *((i, "often") for i in range(3, 102))])
    weights = model.untrained(np.ones(model.DIGIT ** 2))
    found = {row.doc_id: row.log_likelihood for row in model.score(docs, weights).collect()}
    assert found[1] - found[2] == pytest.approx(np.log(100))
    held_out = model.score(documents([(1, "often"), (2, rare)]), weights, model.word_counts(docs.where("doc_id <> 2")))
    found = {row.doc_id: row.log_likelihood for row in held_out.collect()}
    assert found[1] - found[2] == pytest.approx(np.log(100))


def test_copies_are_dealt_to_all_rounds(documents):
    draws = [row.draw for row in model._examples(documents([(i // 2, "one text") for i in range(100)])).collect()]
    assert len(set(draws)) == 100
    assert {draw % model.ROUNDS for draw in draws} == set(range(model.ROUNDS))


def test_no_rows(spark, documents):
    docs = documents([])
    assert model.score(docs, model.train(docs)).count() == 0
