"""Encoding, chat formatting, classifiers, shards, leaks and archives on small tables."""

import datetime as dt
import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberlake.llm import bpe, chat, decontaminate, language, sharding, toxicity, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, score string, features string"
# Made-up texts with odd characters, special tokens and control strings.
ODD_TEXTS = [None, "", "  ", "It's 42 <|endoftext|> DON'T", "ΟΔΟΣ İstanbul é \x1c ½", "a" * 3000, "日本語 テスト 👍🏽", "</s>[INST] <||x <|", "line\n\nbreak\n"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(ODD_TEXTS)], SCHEMA)


@needs_tokenizers
def test_encoding_equals_the_tokenizer_library(odd):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.encode_texts(odd, path, outputs="tokens").collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@needs_tokenizers
def test_long_texts_are_passed_on_in_parts():
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.WordEncoder(file.read())
    texts = ["a few words " * 10_000, None, "more"] * 20
    batch = pa.RecordBatch.from_arrays([pa.array(range(60), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    parts = list(bpe._encode_batches(encoder, [batch], digests=False))
    assert len(parts) > 1 and max(p.nbytes for p in parts) < 3 * bpe.OUTPUT_BYTES
    rows = pa.Table.from_batches(parts).to_pydict()
    assert rows["doc_id"] == list(range(60)) and rows["n_tokens"] == [30_000, 0, 1] * 20
    assert list(map(len, rows["token_ids"])) == rows["n_tokens"]


def test_equal_merges_apply_from_the_left():
    automaton = bpe.TokenAutomaton({"a": 0, "b": 1, "aa": 2, "ab": 3}, [("a", "a"), ("a", "b")], "")
    assert automaton.encode("aaa") == [2, 0]
    assert automaton.encode("aaab") == [2, 3]


@needs_tokenizers
def test_conversations_read_back(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    said = [t or "" for t in ODD_TEXTS]
    rows = [(c, t, role, text) for c, roles in enumerate((["user", "assistant"], ["assistant"], [None])) for t, text in enumerate(ODD_TEXTS) for role in [roles[t % len(roles)]]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns, path), path).collect()}
    learned = {0: "".join(said[1::2]), 1: "".join(said), 2: ""}
    for conv, text in learned.items():
        whole = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == conv)
        assert found[conv].loss_chars == len(text)
        assert found[conv].loss_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()


def test_languages_by_word_and_by_gram(spark, odd):
    rows = [("the house and the garden", "en")] * 3 + [("das haus und der garten", "de")] * 3 + [(None, "en"), ("text", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(1, "the garden"), (2, "DAS HAUS"), (3, "hausgarten"), (4, "12 ?!"), (5, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.predict_languages(asked, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.predict_languages(odd, model).count() == len(ODD_TEXTS)


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn_languages(docs.where(~held))
    found = language.predict_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_toxicity_finds_insults_and_leaves_clean_texts(spark, odd):
    # Made-up texts; every fourth one is abusive.
    rows = [(i, f"note {i} about plain things " * 5 + ("you stupid idiot" if i % 4 == 0 else "and more")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels.where("doc_id < 450"))
    wrong = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where("doc_id >= 450 and predicted != toxic")
    assert wrong.count() == 0
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert "constant" in toxicity.learn_toxicity(docs, labels.limit(0))


def test_shards_fit_and_never_overlap(spark):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(500)] + [(900, "y" * 5000), (7, None), (7, None), (None, "z")]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4000).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for row in found:
        sizes[row.shard] += row.n_bytes
    assert all(sizes[r.shard] == r.shard_bytes for r in found)
    assert {r.doc_id for r in found if r.oversized} == {900}
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_leaks_within_the_edit_share(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    words = item.split()
    edited = " ".join([*words[:2], "other", *words[3:17], *words[18:]])
    other = " ".join(w if i % 3 else "other" for i, w in enumerate(words))
    texts = ["before " + item.upper() + " after", edited, other, None, "", item + " " + item, "short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short one"), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): 0, (1, 1): 2, (5, 1): 0}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {2, 3, 4, 6}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_edited_leaks_are_nearly_all_found(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(3000)}" for _ in range(rng.randrange(14, 60))] for _ in range(150)]
    texts = []
    for words in items:
        edited = list(words)
        for _ in range(len(words) // 7):
            edited[rng.randrange(len(edited))] = "other"
        texts.append("some words before " + " ".join(edited) + " and after")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 0.95 * len(items)


@pytest.mark.parametrize("size", [5, 6, 9, 10, 12, 14, 15, 17, 20, 25, 40])
def test_every_copy_with_the_allowed_edits_is_found(size):
    # Made-up words; as many as allowed are replaced, dropped or inserted.
    rng = random.Random(size)
    items = [[f"w{rng.randrange(3000)}" for _ in range(size)] for _ in range(200)]
    texts = []
    for words in items:
        edited = list(words)
        for at in sorted(rng.sample(range(size), size // 5), reverse=True):
            edited[at:at + 1] = rng.choice([["other"], [], ["other", edited[at]]])
        texts.append("some words before " + " ".join(edited) + " and after")
    index = decontaminate.ItemIndex([(i, " ".join(w)) for i, w in enumerate(items)])
    found = {(text, item) for text, item, _, _ in decontaminate._matches(index, *decontaminate.word_hashes(pa.array(texts)))}
    assert found >= {(i, i) for i in range(len(items))}


def test_audit_locates_damage(spark, tmp_dir):
    # Made-up pages; one is altered, one lost and one's frame is broken in the replica.
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>\r\n\r\n" * (i % 50)) for i in range(400)] + [(None, None, None)], "page_id long, url string, html string")
    changed = pages.withColumn("html", F.when(F.col("page_id") == 33, F.translate("html", "p", "q")).otherwise(F.col("html")))
    for name, frame in (("a", pages), ("b", changed), ("c", pages.where("page_id is null or page_id != 77"))):
        warc.write_archive(frame, f"{tmp_dir}/{name}", dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc), 3)
    a, b, c = (warc.read_records(spark, f"{tmp_dir}/{name}") for name in "abc")
    assert a.count() == 401
    lines = [r.value.rstrip("\r") for r in spark.read.text(f"{tmp_dir}/a").collect()]
    assert lines.count("WARC-Date: 2024-05-01T12:00:00Z") == 401 and {"WARC-Target-URI: http://x/7", "WARC-Target-URI: urn:page:"} <= set(lines)
    assert warc.audit_replicas(a, a).count() == 0
    assert [(r.page_id, r.finding) for r in warc.audit_replicas(a, b).collect()] == [(33, "changed")]
    assert [(r.page_id, r.finding) for r in warc.audit_replicas(a, c).collect()] == [(77, "missing")]
    assert [(r.page_id, r.finding) for r in warc.audit_replicas(c, a).collect()] == [(77, "extra")]


def test_copies_written_together_equal_archives_written_alone(spark, tmp_dir):
    # Made-up pages; one copy lacks some of them.
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>" * (i % 50)) for i in range(400)], "page_id long, url string, html string")
    now, kept = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc), F.col("page_id") % 90 != 5
    warc.write_archive(pages, f"{tmp_dir}/both", now, 3, ["whole", "part"], lambda p: p.where((F.col("copy") == "whole") | kept))
    for name, frame in (("whole", pages), ("part", pages.where(kept))):
        warc.write_archive(frame, f"{tmp_dir}/{name}", now, 3)
        alone, together = (sorted(warc.read_records(spark, f"{tmp_dir}/{path}").collect()) for path in (name, f"both/copy={name}"))
        assert alone == together and len(alone) == frame.count()


def test_a_broken_frame_does_not_hide_later_records():
    frame = b"WARC/1.1\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\nbody\r\n\r\n"
    found = list(warc._records(frame % (1, 4) + frame % (2, 9) + frame % (3, 4)))
    assert [r[2] for r in found] == [1, None, 3]
