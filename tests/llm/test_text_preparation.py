"""The text operators against brute force, exact round trips and planted cases on small rows.
All texts, names, numbers and conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc

import duckdb
import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import (benchmark_leaks, byte_tokens, chat_format, exact_copies, language_model,
                        license_notices, near_copies, personal_data, repeated_passages, toxicity)

from ..conftest import assert_same_rows

SCHEMA = "doc_id long, text string, digest string, key string"  # two names that operators use


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = words(1, 200), words(2, 60)
    near = base.split()
    near[100] = "changed"
    rows = [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, "one two"),
            (7, f"{words(3, 80)} {passage} {words(4, 80)}"), (8, f"{words(5, 30)} {passage}"),
            (9, words(6, 20_000)), (None, "no id"), (6, "one two")]
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


OPERATORS = {
    "personal_data": personal_data.personal_data, "exact_copies": exact_copies.exact_copies,
    "license_notices": license_notices.license_notices, "near_copies": near_copies.near_copies,
    "repeated_passages": repeated_passages.repeated_passages,
    "language_model": lambda d: language_model.score_texts(d, language_model.fold() == 1),
    "byte_tokens": lambda d: byte_tokens.encode_documents(d, byte_tokens.ranks_path()),
    "leaks": lambda d: benchmark_leaks.benchmark_leaks(
        d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "toxicity": lambda d: toxicity.score_toxicity(
        d, toxicity.fit_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["personal_data", "exact_copies", "license_notices", "near_copies",
                                  "language_model", "byte_tokens", "toxicity"])
def test_every_row_gets_an_answer(docs, name):
    assert OPERATORS[name](docs).count() == docs.count()


def test_personal_data_matches_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("a1@.+- é🙂", k=40))
        found = [(a, b) for k, a, b in personal_data.find_spans(text) if k == "email"]
        assert found == [m.span() for m in email.finditer(text)]
    assert personal_data.find_spans("card 4111 1111 1111 1111, +1 (555) 010-9999, 10.0.0.300") == [
        ("card", 5, 24), ("phone", 26, 43)]


@pytest.mark.parametrize("cue", ["Account Number: ", "Passport No. ", "User ID: ", "ACCT NO ",
                                 "İ Customer Id: ", "account no. "])
def test_account_numbers_are_found_in_any_case(cue):
    number = "X1234567"  # made up for the test
    assert personal_data.find_spans(f"{cue}{number}, paid") == [
        ("account", len(cue), len(cue) + len(number))]


@pytest.mark.parametrize("value", ["AB1234567", "DE12345678", "GB82-WEST-1234-5698-7654-32"])
def test_account_numbers_that_begin_like_an_iban_are_found(value):  # made up for the test
    assert personal_data.find_spans(f"Passport No: {value}, paid") == [("account", 13, 13 + len(value))]


def test_texts_that_repeat_one_url_or_notice_take_linear_time():
    started = time.process_time()
    assert personal_data.find_spans("http://a" * 125_000) == []
    found = license_notices.find_notices(license_notices.normalised("cc by " * 160_000))
    assert len(found) == 160_000 and found[-1][1:3] == (319_998, 320_000)
    assert time.process_time() - started < 30


def test_notices_with_any_one_letter_changed_are_found():
    for phrase, label in license_notices.NOTICES.items():
        for at in range(len(phrase)):
            for changed in (phrase[:at] + phrase[at + 1:], phrase[:at] + "q" + phrase[at + 1:],
                            phrase[:at] + "q" + phrase[at:]):
                text = license_notices.normalised(f"some words {changed} more words")
                assert f"{label}-variant" in [m[0] for m in license_notices.find_notices(text)], changed


def test_exact_copies_keep_the_largest_id(docs):
    rows = {r["doc_id"]: r for r in exact_copies.exact_copies(docs).collect()}
    assert (rows[1]["keep_id"], rows[1]["kept"], rows[2]["kept"]) == (2, False, True)
    assert rows[4]["keep_id"] == 5 and rows[4]["group_size"] == 2
    assert exact_copies.without_copies(docs).count() == 8


def test_exact_copies_match_sql(spark, odd):
    rows = exact_copies.exact_copies_report(spark, odd)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd}/documents.parquet')")
    assert_same_rows(rows.collect(), con.execute(exact_copies.EXACT_COPIES_SQL).fetchall())


def test_directory_splits_only_full_buckets():
    slots = exact_copies.directory({0: 10, 1: 10, 1 << 15: 5}, capacity=10)
    buckets = dict(slots)
    assert len(slots) == 1 << 16 and buckets[0] != buckets[1] and buckets[1 << 15] == buckets[65535]


def test_near_copies_join_documents_that_differ_in_a_word(docs):
    rows = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(docs).collect()}
    assert rows[3] == rows[2] == rows[1] == 1
    assert rows[4] == 4 and rows[5] == 5 and rows[7] == 7


def test_near_copies_leave_no_shuffle_files_of_stored_steps(spark, docs, monkeypatch):
    key, steps, store = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], near_copies.stored
    before = spark.conf.get(key, None)
    monkeypatch.setattr(near_copies, "stored", lambda df, name: steps.append(
        (name, spark.conf.get(key, None))) or store(df, name))
    near_copies.near_copies(docs)
    assert {dropped for _, dropped in steps} == {"true"} and spark.conf.get(key, None) == before
    assert [name for name, _ in steps].count("shingle-lists") == near_copies.KEY_PARTS


def test_near_copies_compare_the_sets_of_their_lists_part_by_part(docs, monkeypatch):
    steps, store = [], near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda df, name: steps.append(name) or store(df, name))
    near_copies.near_copies(docs)
    assert steps.count("pairs-across") == near_copies.KEY_PARTS > 1


def test_near_copies_send_one_table_of_counters_to_the_driver(docs, monkeypatch):
    tables, add = [], near_copies._sum_of
    monkeypatch.setattr(near_copies, "_sum_of", lambda parts: add(
        [tables.append(len(part)) or part for part in parts]))
    counts, sizes = near_copies._frequencies(near_copies.texts_of(docs.repartition(20)))
    assert len(tables) == 1 and sizes.sum() == 5 and counts.sum() > 20_000


def test_near_copies_send_the_ids_of_different_texts_out_once(docs, monkeypatch):
    steps, store = [], near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda df, name: steps.append(
        (name, any("/ids-" in path for path in df.inputFiles()))) or store(df, name))
    near_copies.near_copies(docs)
    assert [name for name, ids in steps if ids and name != "shingle-sets"] == ["single-sketches"]


def test_near_copies_keep_the_sketches_of_different_texts_only(docs, monkeypatch):
    made, rounds = [], near_copies.Rounds
    monkeypatch.setattr(near_copies, "Rounds", lambda *a: made.append(rounds(*a)) or made[-1])
    assert near_copies.near_copies(docs).count() == docs.count()
    assert [(r.name, r.path) for r in made] == [("shingle-sketches", None)]


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng, texts = random.Random(9), [None, "", "one two", "ONE  two", "\x0b"]
    for size in (12, 40, 90, 300, 2500):
        for seed in range(3):
            base = words(1000 * size + seed, size).split()
            for share in (0, 0.01, 0.02, 0.03, 0.05):
                texts.append(" ".join(w if rng.random() >= share else "changed" for w in base))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    sets = []
    for i, text in rows:
        tokens = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append((i, {tuple(tokens[j:j + 5]) for j in range(max(len(tokens) - 4, 1))} if tokens else set()))
    parts = {i: i for i, _ in sets}
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and 100 * len(a & b) >= 75 * len(a | b):
                lo, hi = sorted((parts[i], parts[j]))
                parts = {k: lo if v == hi else v for k, v in parts.items()}
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(i, len(s), parts[i]) for i, s in sets}
    assert len(set(parts.values())) > 20


def test_repeated_passages_span_exactly_the_shared_words(docs):
    rows = {r["doc_id"]: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert (rows[7]["start_word"], rows[7]["end_word"], rows[7]["other_id"]) == (80, 140, 8)
    assert (rows[8]["start_word"], rows[8]["end_word"]) == (30, 90) and 9 not in rows


def test_passages_that_end_in_a_common_line_are_found_whole(spark):
    line, rows, expected = words(100, 45), [], {}
    for i in range(20):
        passage = f"{words(200 + i, 12)} {line}"
        for doc in (2 * i, 2 * i + 1):
            rows.append((doc, f"{words(300 + doc, 30)} {passage} {words(400 + doc, 60)}"))
            expected[doc] = (30, 87, doc ^ 1)
    rows += [(i, f"{words(500 + i, 40)} {line} {words(700 + i, 60)}") for i in range(100, 200)]
    found = repeated_passages.repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["start_word"], r["end_word"], r["other_id"]) for r in found} == expected


def test_a_document_that_repeats_a_line_thousands_of_times_shares_its_passages(spark):
    line = words(100, 45)
    passages = [f"{words(200 + i, 12)} {line}" for i in range(8)]
    lines = " ".join(f"{line} {words(1000 + i, 20)}" for i in range(5000))
    apart = [f"{p} {words(300 + i, 60)}" for i, p in enumerate(passages)]
    rows = [(0, " ".join([*apart, lines]))] + [
        (i + 1, f"{words(400 + i, 30)} {p} {words(500 + i, 60)}") for i, p in enumerate(passages)]
    found = repeated_passages.repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["start_word"], r["end_word"]) for r in found} == {
        *((0, 117 * i, 117 * i + 57) for i in range(8)), *((i, 30, 87) for i in range(1, 9))}


def test_leaks_are_found_when_reworded(spark):
    item = words(11, 40).split()
    reworded = [w for i, w in enumerate(item) if i % 9 != 4]
    table = [(i, f"{words(20 + i, 100)} {' '.join(t)} {words(50 + i, 100)}", None, None)
             for i, t in enumerate([item, reworded, item[:12]])]
    found = benchmark_leaks.benchmark_leaks(
        spark.createDataFrame(table, SCHEMA),
        spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 7), (1, 7)}


def test_leaks_with_changed_ends_are_found_beside_stray_words_of_the_item(spark):
    item = words(11, 40).split()
    for changed in (slice(0, 8), slice(32, 40)):
        passage = list(item)
        passage[changed] = words(12, 8).split()
        before, after = words(13, 100).split(), words(14, 100).split()
        before[65], after[35] = item[0], item[-1]
        text = " ".join(before + passage + after)
        found = benchmark_leaks.benchmark_leaks(
            spark.createDataFrame([(1, text), (2, words(15, 200))], "doc_id long, text string"),
            spark.createDataFrame([(7, " ".join(item), item[20])],
                                  "item_id long, text string, answer string"))
        row, = found.collect()
        assert (row["doc_id"], row["item_id"]) == (1, 7) and row["share"] >= 0.8
        assert row["end_word"] - row["start_word"] <= 62


def test_notices_with_a_typing_error():
    text = license_notices.normalised("The Genral Public License. All rights reserved! CC-BY")
    assert license_notices.find_notices(text) == [
        ("gpl-variant", 1, 4, 1), ("reserved", 4, 7, 0), ("cc-by", 7, 9, 0)]


def test_tokens_equal_those_of_the_public_encoder(spark):
    path = byte_tokens.ranks_path(os.environ["TOKENIZER_DIR"])
    ranks = byte_tokens.read_ranks(path)
    public = tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks,
                               special_tokens={})
    own, rng = byte_tokens.Transducer(ranks), random.Random(5)
    texts = ["".join(rng.choices("aaab the in  \n\t.,'s-=#é日ñ0123🙂\x00", k=50)) for _ in range(3000)]
    assert all(own.encode(t).tolist() == public.encode_ordinary(t) for t in texts)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:50])], "doc_id long, text string")
    back = byte_tokens.decode_documents(byte_tokens.encode_documents(table, path), path, block=3)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == dict(enumerate(texts[:50]))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()
    expected = {(i, len(ids), digest(",".join(map(str, ids))), digest(t))
                for i, t in enumerate(texts[:50]) for ids in [public.encode_ordinary(t)]}
    assert {tuple(r) for r in byte_tokens.token_digests(table, path, block=3).collect()} == expected


def test_texts_full_of_new_words_are_encoded_side_by_side(monkeypatch):
    ranks, rng, alone = byte_tokens.read_ranks(byte_tokens.ranks_path()), random.Random(6), []
    public = tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks,
                               special_tokens={})
    own = byte_tokens.Transducer(ranks)
    one_piece = own.encode_piece
    monkeypatch.setattr(own, "encode_piece", lambda piece: alone.append(piece) or one_piece(piece))
    text = " ".join("".join(rng.choices("aeinrsté", k=rng.randrange(1, 12))) for _ in range(9000))
    assert own.encode(text).tolist() == public.encode_ordinary(text)
    assert len(alone) < 1000


def test_encoder_tables_of_a_worker_stay_small():
    ranks = byte_tokens.read_ranks(byte_tokens.ranks_path())
    tracemalloc.start()
    try:
        own = byte_tokens.Transducer(ranks)
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        for seed in range(20):
            own.encode(words(seed, 10_000))
        kept, peak = (size - before for size in tracemalloc.get_traced_memory())
    finally:
        tracemalloc.stop()
    assert kept < 40e6 and peak < 80e6


def test_long_texts_are_cut_between_tokens(monkeypatch):
    monkeypatch.setattr(byte_tokens, "SLICE_CHARS", 40)
    ranks, rng = byte_tokens.read_ranks(byte_tokens.ranks_path()), random.Random(7)
    public = tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks,
                               special_tokens={})
    texts = ["".join(rng.choices("''strevmdl  \n .,12é ", k=rng.choice((0, 5, 39, 40, 41, 500))))
             for _ in range(400)]
    found = [ids.tolist() for ids in byte_tokens.Transducer(ranks).encode_all(texts)]
    assert found == [public.encode_ordinary(t) for t in texts]


def test_chats_take_the_best_branch_and_survive_control_strings(spark):
    tricky = r"<|turn|> <\|turn|> [/INST]</s> <<SYS>> \n"
    rows = [(1, "a", None, "user", tricky, 0.0), (1, "b", "a", "assistant", "dull", 0.1),
            (1, "c", "a", "assistant", tricky, 0.9), (1, "d", "c", "user", None, 0.0),
            (2, "x", "y", "user", "cycle", 0.0), (2, "y", "x", "user", "cycle", 0.0)]
    table = spark.createDataFrame(
        rows, "tree_id long, message_id string, parent_id string, role string, text string, score double")
    chat, = chat_format.format_chats(table).collect()
    assert chat_format.parse_chat(chat["formatted"]) == [
        ("user", tricky), ("assistant", tricky), ("user", "")]
    mask, = chat["loss_mask"]
    assert chat_format.unescaped(chat["formatted"][mask["start"]:mask["end"]]) == tricky


def test_toxic_words_are_learnt_for_new_texts(spark):
    rows = [(i, words(i, 30) + (" nastyword" if i % 4 == 0 else ""), None, None) for i in range(240)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(table, labels.where("doc_id < 160"))
    wrong = toxicity.score_toxicity(table, model).where(
        "doc_id >= 160 AND (score >= 0.5) != (doc_id % 4 = 0)")
    assert wrong.count() == 0
