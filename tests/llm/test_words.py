from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sirenlake.llm.text_statistics import compute_statistics
from sirenlake.llm.words import NUM_SHAPES, Words
from tests.llm.corpora import split_words

FRAGMENTS = [*"abé😀#|\x00\xa0  \n\t\r", "abcdefgh"]
batches = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), max_size=6
)


def plain_statistics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(batches)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["left out", *texts]).slice(1))
    expected_words = [word for text in texts for word in split_words(text)]
    assert words.per_text.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(expected_words, words.hashes, strict=True))) == len(
        set(expected_words)
    )
    assert len(set(words.hashes)) == len(set(expected_words))


@given(batches)
def test_statistics_match_reference(texts):
    batch = pa.array([*texts, "a b c a b c d", "a\na\n\n \n \na"])
    actual = compute_statistics(batch, Words.of(batch))
    assert list(zip(*actual.values(), strict=True)) == list(
        map(plain_statistics, batch.to_pylist())
    )


def test_long_word_hash_depends_on_chunk_order():
    first, second = Words.of(
        pa.array(["12345678aaaaaaaabbbbbbbb 12345678bbbbbbbbaaaaaaaa"])
    ).hashes
    assert first != second


def test_shapes_encode_character_classes_and_length_but_not_letters():
    shapes = Words.of(
        pa.array(["word téte Word WORD word. wor## 1234 a wordswords"])
    ).shapes()
    assert (
        shapes[0] == shapes[1] and len(set(shapes)) == 8 and shapes.max() < NUM_SHAPES
    )
