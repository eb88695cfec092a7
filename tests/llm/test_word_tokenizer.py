"""Word-wise tokenising against the library's own reading of whole texts."""

import pytest

from basketry.llm.packing import WordTokenizer
from basketry.llm.tables import tokenizer_file

# Made-up texts with marks, apostrophes, combining characters and words that look like special tokens.
TEXTS = [
    "",
    "word, word. Word! (word) word's. don't. x'., it's, A.B.; ,,, 's. 3. a_b_ _a_",
    "café!! é. ΣΣ. İ., 一, ǅ. ≠ a≮, ﬁ.",
    "<|endoftext|>. end<|endoftext|> <|startoftext|>,",
    "tabs\tand\nlines,\r\nno break. wide; \x1c \x1f.",
]


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_give_the_ids_of_whole_texts(definition):
    tokenizer = WordTokenizer(definition)
    for _ in range(2):
        found = tokenizer.encode_all(TEXTS)
        assert [ids.tolist() for ids in found] == [tokenizer.library.encode(t, add_special_tokens=False).ids for t in TEXTS]
