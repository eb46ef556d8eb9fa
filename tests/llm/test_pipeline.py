"""Each stage of the corpus pipeline on a few made-up rows, odd ones included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(doc_id, text, lang, None, None) for doc_id, text, lang in rows], SCHEMA)


def kept(stage, spark, rows, folder=""):
    found = stage(spark, table(spark, rows), folder)
    assert found.schema == table(spark, rows).schema
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in found.collect())


def test_unlabelled_documents_survive_the_language_stage(spark):
    rows = [(1, "some words", None), (2, None, None)]
    assert kept(pipeline.keep_known_languages, spark, rows) == [(1, "some words"), (2, None)]


def test_rows_are_judged_by_their_own_text(spark):
    english = [(i, "the cat and the dog sat on the mat with " + sentence(i, 5), "en") for i in range(40)]
    german = [(i, "der Hund und die Katze sitzen nicht auf dem Haus mit " + sentence(i, 5), "de") for i in range(40, 80)]
    # Ids 1 and null each have a text that can be told and one that cannot.
    odd = [(1, "123 456", None), (None, "!!!", None), (None, english[3][1], None)]
    found = kept(pipeline.keep_known_languages, spark, english + german + odd)
    assert {text for _, text in found} == {text for _, text, _ in english + german} and len(found) == 81


def test_one_row_of_each_near_duplicate_class_stays(spark):
    text, other = sentence(1), sentence(2)
    rows = [(1, text, None), (1, other, None), (1, text, None), (None, text + " more", None), (5, other, None), (6, sentence(3), None)]
    found = kept(pipeline.keep_one_of_each_class, spark, rows)
    assert len(found) == 3 and {t.removesuffix(" more") for _, t in found} == {text, other, sentence(3)}


def test_rows_with_a_benchmark_item_go(spark, scratch):
    item = sentence(9, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, sentence(1), None), (1, sentence(2) + " " + item, None), (None, item, None), (None, sentence(4), None), (3, None, None)]
    found = kept(pipeline.drop_benchmark_leaks, spark, rows, scratch)
    assert found == sorted([(1, sentence(1)), (-1, sentence(4)), (3, None)], key=lambda row: row[0])


def test_personal_data_is_masked_and_counted(spark):
    found = pipeline.mask_personal_data(spark, table(spark, [(1, "write to a@b.org", None), (None, None, None)]), "").collect()
    assert [(r.text, r.n_chars) for r in found] == [("write to [EMAIL]", 16), (None, None)]


@pytest.mark.parametrize("text", ["", None, "two words"])
def test_pieces_are_the_last_stage(spark, text):
    found = pipeline.encode_texts(spark, table(spark, [(1, text, None)]), "").first()
    assert found.doc_id == 1 and found.n_pieces == len(found.piece_ids) and bool(found.n_pieces) == bool(text)
