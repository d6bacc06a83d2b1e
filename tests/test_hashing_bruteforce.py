"""The plain-Python bucket function reproduces the published bucket examples."""

import pytest

from tests.bruteforce import bucket, tokens

EXAMPLES = [("", 372, 372), ("a", 170, 2467), ("to", 388, 1488), ("you", 425, 338),
            ("free", 2073, 2073), ("call", 146, 146), ("prize!", 1898, 77),
            ("ringtone", 1221, 1221), ("été", 1572, 2461), ("über", 30, 954)]


@pytest.mark.parametrize("term,legacy,current", EXAMPLES)
def test_bucket_examples(term, legacy, current):
    assert bucket(term, "legacy") == legacy
    assert bucket(term, "current") == current


def test_tokens_examples():
    assert tokens("Free  PRIZE!") == ["free", "", "prize!"]
    assert tokens(" lead") == ["", "lead"]
    assert tokens("trail  ") == ["trail"]
    assert tokens("") == [""]
    assert tokens("   ") == []
    assert tokens("a\tb\nc") == ["a", "b", "c"]
    assert tokens("a\xa0b") == ["a\xa0b"]
