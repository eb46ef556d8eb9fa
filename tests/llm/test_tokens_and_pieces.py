"""Token counts and pieces against the public tokenizer libraries."""

import os
import random
import tracemalloc

import pyarrow as pa

from gamelens.llm import pieces, token_counts

# Characters that normalisation, splitting and byte fallback treat differently.
CHARACTERS = "abcXYZΣςİß  \t\n\x0b\x1c\x85\xa0'sT'RE0123²!!?..==_" + "日本語한국🙂é́‍▁<>s/0x0A"


def odd_strings(count=3000):
    draw = random.Random(5)
    return ["", " ", "<|endoftext|>a<|endof", "<s><0x0A>", "a" * 700, "=" * 3000, " " * 90,
            *("".join(draw.choice(CHARACTERS) for _ in range(draw.randint(1, 70))) for _ in range(count))]


def test_counts_equal_the_library(tokenizers_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    counter = token_counts.TokenCounter(token_counts.load_merges(path))
    texts = odd_strings()
    assert counter.count(texts) == [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_pieces_and_decoding_equal_the_library(tokenizers_dir):
    import sentencepiece
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = pieces.load_pieces(path)
    texts = odd_strings()
    encoded = pieces.PieceEncoder(model).encode(texts)
    assert [e.tolist() for e in encoded] == library.encode(texts)
    assert [pieces.decode(model, e) for e in encoded] == [t.replace("▁", " ") for t in texts]


def test_encoding_memory_does_not_follow_the_batch(tokenizers_dir):
    model = pieces.load_pieces(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    text = "some plain words of a text " * 400

    def peak(rows):
        batch = pa.record_batch({"id": range(rows), "text": [text] * rows})
        tracemalloc.start()
        try:
            assert sum(len(found) for found in pieces.encode_batches(iter([batch]), model)) == rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(360) < 1.2 * peak(60)


def test_every_row_is_counted_and_encoded(spark, odd_docs, tokenizers_dir):
    counted = token_counts.count_tokens(odd_docs, os.path.join(tokenizers_dir, "word_bpe_49k.json")).collect()
    encoded = pieces.encode_documents(odd_docs, os.path.join(tokenizers_dir, "piece_bpe_32k.model")).collect()
    texts = sorted(r.text or "" for r in odd_docs.collect())
    assert sorted(r.n_bytes for r in counted) == sorted(len(t.encode()) for t in texts)
    assert sorted(r.decoded for r in encoded) == texts
    empty = odd_docs.limit(0)
    assert token_counts.count_tokens(empty, os.path.join(tokenizers_dir, "word_bpe_49k.json")).count() == 0
