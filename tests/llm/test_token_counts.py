"""Chunked token counts of long texts against the library's count of the whole text."""

import pytest

from recordgate.llm.token_automaton import vocabulary_path
from recordgate.llm.token_counts import counter


@pytest.mark.parametrize("gap", ["\n" * 250, " \n\t" * 40, "x", "  "])
def test_special_strings_at_the_end_of_a_chunk(gap):
    tokens = counter(vocabulary_path("byte_bpe_50k.json"))
    for shift in range(0, 30):
        text = "ab " * 60 + "c" * shift + gap + "<|endoftext|>" * 2 + " tail of words" * 60
        expected = len(tokens._tokenizer.encode(text, add_special_tokens=False))
        for overlap in (16, 64, 270):
            assert tokens.count_huge(text, chunk=200, overlap=overlap) == expected, (shift, overlap)
