"""Test that n-gram hashes are equal if and only if the words are equal."""

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm.grams import HashedWords
from tests.llm.corpora import generate_text

PARTS = [bytes([code]) for code in b"  \x08\t\n\x0b\x0c\r\x0e\0\xa0\xffab"] + [
    b"seven77"
]


def assert_one_hash_for_each_gram(texts, ngram_size, min_words=0):
    tokenized_texts = [text.split() for text in texts]
    padded_texts = [
        words and words + [b""] * (min_words - len(words)) for words in tokenized_texts
    ]
    all_words = [word for words in padded_texts for word in words]
    ngrams = list(zip(*(all_words[offset:] for offset in range(ngram_size))))

    hashed_words = HashedWords(texts, min_words)
    hashes = hashed_words.grams(ngram_size).tolist()
    assert hashed_words.counts.tolist() == [len(words) for words in padded_texts]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(PARTS)).map(b"".join), min_size=1),
    st.integers(1, 5),
)
def test_hashes_ngrams_of_arbitrary_bytes(texts, ngram_size):
    assert_one_hash_for_each_gram(texts, ngram_size, min_words=ngram_size)


def test_hash_depends_on_every_byte_and_word_length():
    word_specs = product(range(20), range(256), range(10))
    assert_one_hash_for_each_gram(
        [bytes(a) + bytes([code]) + bytes(b) for a, code, b in word_specs], 1
    )


def test_hashes_ngrams_of_long_texts():
    assert_one_hash_for_each_gram([generate_text(1, 9000).encode()] * 2, 50)
