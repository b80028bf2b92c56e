"""Token counts against the tokenizer's own library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from triplake.llm import token_counts

#: Made-up texts with odd spaces, contractions, scripts, long runs and special strings.
TEXTS = [
    "", " ", "  ", "a", "\n\n x", "Hello world", " It's we'll they're I'd 'tis ''s 's's 'sabc don't' ' s", "a  b   c \t d\n\n\ne  ", "x'S 'RE 12's 3'll",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>  ", "<|endoftext|", "|>", "Größe 漢字かな交じり文 🎉🎉 é é ١٢٣ ไทยภาษา", " x  y　 z\u0085",
    "a" * 5000, "ab" * 700 + " " * 3000 + "-" * 999, "=" * 64 + "\x00\x01\x7f", "\U0001e5d0\U000105c0a Ᲊᲊ1\U00010d40",
]


@pytest.fixture(scope="module")
def files():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path) as file:
        return Tokenizer.from_file(path), file.read()


def counted(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(spark, files):
    library, text = files
    docs = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(TEXTS)), (99, None, "x")], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, text).collect()}
    assert found == {i: (len(t.encode()), n) for i, (t, n) in enumerate(zip(TEXTS, counted(library, TEXTS)))} | {99: (0, 0)}
    assert token_counts.count_tokens(docs.limit(0), text).count() == 0


def test_random_texts_equal_the_library(files, monkeypatch):
    library, text = files
    rng, counter = random.Random(2), token_counts.TokenCounter(text)
    alphabets = ["ab ", "aes tihn", "'stvrelmd x", "the in\n\t  ", "éèà ñß", "0123 .,", "漢字かな", "  '", "<|endoftx>", "".join(map(chr, range(32, 400)))]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 120))) for _ in range(3000)]
    texts += [" ".join(rng.choices(texts, k=30)) for _ in range(30)]
    expected = counted(library, texts)
    assert counter.count_texts(pa.array(texts)).tolist() == expected
    monkeypatch.setattr(token_counts, "BLOCK", 700)  # every longer text is now read in parts
    monkeypatch.setattr(token_counts, "KEPT", 100)
    assert counter.count_texts(pa.array(texts)).tolist() == expected


def test_all_tokens_count_as_one(files):
    library, text = files
    vocabulary = [library.decode([i]) for i in range(library.get_vocab_size())]
    whole = [t for t in vocabulary if "�" not in t]
    assert token_counts.TokenCounter(text).count_texts(pa.array(whole)).tolist() == counted(library, whole)


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file, pytest.raises(ValueError):
        token_counts.TokenCounter(file.read())
