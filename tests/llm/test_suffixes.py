"""Suffix arrays against plain sorting."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from listwright.llm.suffixes import common_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=80))
def test_suffixes_are_sorted_and_prefixes_counted(text):
    text = [*text, 0]
    s = np.array(text, np.uint16)
    order = suffix_array(s, len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(s, order)
    for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
        assert text[a:a + shared[b]] == text[b:b + shared[b]] and text[a + shared[b]] != text[b + shared[b]]
