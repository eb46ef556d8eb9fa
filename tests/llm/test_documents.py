"""Operators on documents against brute force, hand-made cases and odd rows."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from gamelens.llm import decontamination, language, near_duplicates, personal_data, quality_rules, sharding


def prose(draw, words):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(words))


def test_near_duplicate_classes_are_the_linked_components(spark):
    draw = random.Random(3)
    texts = []
    for size in (1, 2, 5, 40):
        original = prose(draw, 200).split()
        for copy in range(size):
            changed = list(original)
            if copy:
                changed[draw.randrange(200)] = f"changed{copy}"
            texts.append(" ".join(changed))
    texts += [texts[3], None, "", ""]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    firsts = [0, *[1] * 2, *[3] * 5, *[8] * 40, 3, 49, 50, 50]
    assert found == dict(enumerate(firsts))


def test_near_duplicates_inside_a_large_template_group(spark):
    # All documents share a template and are 0.74 alike; the planted pairs are 0.85 alike.
    draw = random.Random(5)
    template, texts = prose(draw, 400), []
    for pair in range(150):
        common = prose(draw, 17) if pair < 50 else ""
        texts += [f"{template} {common} {prose(draw, 10 if common else 27)}" for _ in range(2)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 if i < 100 else i for i in range(300)}


def test_large_bands_are_settled_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_BYTES", 1 << 15)
    test_near_duplicates_inside_a_large_template_group(spark)


def test_near_duplicates_of_odd_rows(odd_docs):
    found = near_duplicates.near_duplicate_classes(odd_docs).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == odd_docs.count()
    assert classes[0] == 0 and classes[5] == classes[6] == 5 and classes[None] is None
    assert near_duplicates.near_duplicate_classes(odd_docs.limit(0)).count() == 0


def test_benchmark_items_are_found_in_whole_texts(spark, odd_docs):
    draw = random.Random(4)
    items = [prose(draw, n) for n in (15, 40, 60)] + ["too short", None]
    docs = [prose(draw, 3000) + " " + items[0] + " " + prose(draw, 50), items[1].rsplit(" ", 2)[0],
            " ".join(items[2].split()[:20]), prose(draw, 100), None, items[2] + " " + items[1], "too short",
            prose(draw, 30) + " " + items[1].upper()]
    found = {r.doc_id: r.item_ids for r in decontamination.mark_contaminated(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert found == {0: [0], 1: [1], 2: [], 3: [], 4: [], 5: [1, 2], 6: [3], 7: [1]}
    benchmark = odd_docs.where("doc_id != 8 OR doc_id IS NULL").select(F.col("doc_id").alias("item_id"), "text")
    marked = decontamination.mark_contaminated(odd_docs, benchmark).collect()
    assert len(marked) == odd_docs.count() and {5, 6} <= {r.doc_id for r in marked if r.contaminated}


def test_every_copy_at_the_required_similarity_is_found(spark):
    # One changed word leaves 32 of 36 shingles, a similarity of exactly 0.8.
    draw = random.Random(9)
    items = [prose(draw, 40).split() for _ in range(600)]
    copies = [" ".join([*words[:36], "changed", *words[37:]]) for words in items]
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(600)]


def test_short_items_match_only_documents_without_other_words(spark):
    docs = spark.createDataFrame([(1, "Yes it  is"), (2, "yes it is so"), (3, None), (None, "YES IT IS")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, "yes it is"), (8, ""), (9, None)], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 7, 1.0), (None, 7, 1.0)}


def test_fingerprints_equal_a_plain_count_of_bits(spark):
    draw = random.Random(4)
    lists = [[draw.getrandbits(64) - 2 ** 63 for _ in range(n)] for n in range(1, 12)]
    rows = spark.createDataFrame([(hashes,) for hashes in lists], "s array<long>").coalesce(1)
    found = [r[0] for r in rows.select(decontamination.fingerprint(F.col("s"))).collect()]
    for hashes, got in zip(lists, found):
        bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
        assert got % 2 ** 64 == sum(1 << bit for bit, one in enumerate(bits) if one)
    blocks = rows.select(decontamination.fingerprint_blocks(F.lit(-1).cast("long"))).first()[0]
    assert len(blocks) == decontamination.RADIUS + 1 and sum(b.bits.bit_count() for b in blocks) == 64


def test_quality_counts_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_rules.judge_documents(odd_docs, labels).collect()
    assert len(found) == odd_docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[0].n_words == 0 and not by_id[0].kept
    assert (by_id[8].n_words, by_id[8].n_repeat_words) == (40_000, 40_000)


@pytest.mark.parametrize("n, k, chance", [(50, 0, 0.01), (400, 3, 0.01), (5000, 31, 0.01), (300, 2, 0.05)])
def test_binomial_tail_is_exact(spark, n, k, chance):
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(float(n)), F.lit(float(k)), chance)).first()[0]
    assert got == pytest.approx(sum(math.comb(n, j) * chance**j * (1 - chance)**(n - j) for j in range(k + 1)), rel=1e-9)


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, 40) if i % 4 else " ".join(f"{w}###" for w in prose(draw, 40).split()), "en", int(i % 4 > 0))
            for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.judge_documents(docs.drop("quality"), docs.select("doc_id", "quality")).join(docs, "doc_id")
    kept = collections.Counter((r.quality, r.kept) for r in judged.select("quality", "kept").collect())
    assert kept[0, True] == 0 and kept[1, False] <= 0.04 * 1200


def test_shards_have_near_equal_bytes_even_with_one_frequent_value(spark, odd_docs):
    draw = random.Random(7)
    rows = [(i, "x" * draw.randint(10, 900), "en", "src0" if i % 3 else f"src{i % 20}") for i in range(4000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                                      shards=8).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    assert sharding.shard_documents(odd_docs, target_bytes=50_000).count() == odd_docs.count()
    assert sharding.shard_documents(odd_docs.limit(0), shards=4).count() == 0


def test_languages_of_held_out_documents(spark, data_root, odd_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = language.fit(docs)
    found = language.detect_language(docs, model).where(language.is_held_out(F.col("doc_id"))).join(
        docs.where("lang IS NOT NULL").select("doc_id", "lang"), "doc_id")
    right, rejected = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("accepted")).cast("int"))).first()
    assert right > 0.99 and rejected < 0.005
    odd = {r.doc_id: r for r in language.detect_language(odd_docs, model).collect()}
    assert odd[0].lang_pred == odd[1].lang_pred == odd[10].lang_pred == "und" != odd[3].lang_pred
    assert language.detect_language(odd_docs, language.fit(odd_docs.limit(0))).where("lang_pred != 'und'").count() == 0


# The patterns in their plain form, with the checks that a match must pass.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        total = sum(int(c) if i % 2 == 0 else sum(divmod(int(c) * 2, 10)) for i, c in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "phone": 9 <= len(digits) <= 15}.get(kind, kind == "ip" and all(
        int(p) <= 255 for p in match.split(".")))


def test_personal_data_spans_equal_the_plain_patterns(spark):
    # Made-up addresses and numbers; the card numbers are public test numbers.
    draw = random.Random(8)
    parts = ["a@b.c", "_x@d.e", "1.2.3.4", ".5", "256.1.1.1", "4111 1111 1111 1111", "+1 (017) 555-7713", "-", " ", "🙂", "9", "+", "@", "w"]
    texts = [None, "", "4" * 30_000, "a" * 60_000 + "@b.c", *("".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(1500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.fit_span_model(docs)
    spans = personal_data.find_personal_data(docs, model).select("doc_id", personal_data.write_spans(F.col("found")).alias("s"))
    for r in spans.collect():
        text = texts[r.doc_id] or ""
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if is_valid(k, m[0])] if len(text) < 50_000 else ["email:0:60004"]
        assert [s for s in r.s.split(",") if s and not s.startswith("number")] == want
    masked = docs.where("doc_id < 4").select(personal_data.mask_personal_data(F.col("text"), model)).collect()
    assert [m[0] for m in masked] == [None, "", "4" * 30_000, "[EMAIL]"]


def test_personal_data_side_by_side_is_masked(spark):
    # Made-up texts; the card numbers are public test numbers.
    texts = {"4111 1111 1111 1111 5500 0000 0000 0004 end": "[NUMBER] [NUMBER] end",
             "pay 1234 4111 1111 1111 1111 now": "pay 1234 [NUMBER] now",
             "🙂 4111111111111111 77": "🙂 [NUMBER] 77",
             "call +1 (017) 555-7713 192.168.100.200": "call [NUMBER] [IP]",
             "4111 1111 1111 1111": "[CARD]"}
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    model = personal_data.fit_span_model(docs.limit(0))
    masked = docs.select("text", personal_data.mask_personal_data(F.col("text"), model).alias("masked")).collect()
    assert {r.text: r.masked for r in masked} == texts


def test_account_numbers_are_found_by_the_trained_classifier(spark):
    # All numbers are made up for the test, but for public test numbers of card issuers.
    draw = random.Random(11)
    digits = lambda n: "".join(draw.choice("123456789") for _ in range(n))
    account = lambda: f"{digits(3)}-{digits(4)}-{digits(4)}"
    cards = ["4111 1111 1111 1111", "5555-5555-5555-4444", "378282246310005", "6011111111111117"]
    texts = {f"my card {draw.choice(cards)} expires {i}": False for i in range(60)}
    texts |= {f"from account {account()} to": True for _ in range(30)}
    texts |= {f"{draw.choice(['order', 'isbn', 'serial'])} {digits(9 + i % 3)} is {i}": False for i in range(60)}
    texts |= {f"we sold {digits(17)} of them": False for _ in range(30)}
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs)).join(docs, "doc_id").collect()
    number = personal_data.KINDS.index("number")
    assert {r.text: any(s.kind == number for s in r.found) for r in found} == texts
    without_votes = personal_data.train_classifier({})
    assert not any(s.kind == number for r in personal_data.find_personal_data(docs, without_votes).collect() for s in r.found)
