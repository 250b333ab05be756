"""The grammar decides: the same insult counts or not by what its clause says about it."""

import pytest

from shelfline.llm import toxicity


@pytest.fixture(scope="module")
def grammar():
    # Made-up texts, only for this test.
    words = "river stone garden window paper yellow music winter".split()
    clean = [(f"The {a} and the {b} are near the {c}.", 0) for a in words for b in words for c in words[:4]]
    toxic = [(f"The {a} is near the {b}, you idiot. {c}", 1) for a in words for b in words for c in words[:2]]
    return toxicity.fit_toxicity(clean + toxic)


@pytest.mark.parametrize("text", ["You are an idiot.", "you idiot", "I will kill you!", "He is not stupid, you idiot.",
                                  "She said it was fine. You are an idiot."])
def test_direct_insults_and_threats_are_toxic(grammar, text):
    assert grammar.score([text])[0] >= 0.5


@pytest.mark.parametrize("text", ["You are not an idiot.", "He said you are an idiot.", "I will not kill you.", "She wrote that he will hurt them.",
                                  "Er ist kein idiot.", "kill the lights", "", None, "not", "not you"])
def test_negated_and_reported_ones_are_not(grammar, text):
    assert grammar.score([text])[0] < 0.5
