"""Draws by likeness to a target, prefix tries and lexical packing against plain Python.
All texts and conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import lexical_packing, prefix_trie, target_sampling

DOCS = "doc_id long, text string, n long, score string, likeness string"  # names operators use
TURNS = "conv_id long, turn int, role string, text string, depth string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], lexical_packing.RANKS_FILE)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    topics = [[f"{c}{i}" for i in range(40)] for c in "uvwxyz"]
    rows = [" ".join(rng.choices(topics[i % 6], k=rng.randint(5, 120))) for i in range(300)]
    odd = [None, "", "  ", "İß Ünï 日本 a-b_c", "w3 " * 9000, " " * 200_000 + "x", "é" * 5000]
    return rows + odd + rows[:20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x", "y") for i, t in enumerate(texts)], DOCS)


def expected_draw(texts, target, percent=10, buckets=10_000):
    def features(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return [zlib.crc32(w.encode()) % buckets for w in found]
    rows = [features(t) for t in texts]
    own, other = Counter(b for r in rows for b in r), Counter(b for t in target for b in features(t))
    n, m = own.total() + buckets, other.total() + buckets
    gain = {b: math.floor(1000 * math.log((other[b] + 1) * n / ((own[b] + 1) * m))) for b in own}
    scored = []
    for i, row in enumerate(rows):
        weight = math.floor(sum(gain[b] for b in row) / len(row)) if row else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        scored.append((i, len(row), weight, weight + noise))
    order = sorted((-s, i) for i, n, _, s in scored if n >= 20)
    rank = {i: k + 1 for k, (_, i) in enumerate(order[:len(order) * percent // 100])}
    return {(*row, rank.get(row[0])) for row in scored}


@pytest.mark.parametrize("percent", [0, 10, 100])
def test_draws_equal_plain_python(spark, docs, texts, percent):
    target = spark.createDataFrame([(texts[0],), (None,), (texts[6],)], "text string")
    got = target_sampling.importance_sample(docs, target, percent).collect()
    assert {tuple(r) for r in got} == expected_draw(texts, [texts[0], texts[6]], percent)
    assert len(got) == len(texts)


def test_rows_with_equal_ids_fill_the_draw_exactly(spark):
    text = " ".join(["word"] * 30)
    rows = [(5, text)] * 30 + [(None, text)] * 10
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = target_sampling.importance_sample(table, table).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert all(r["score"] is None and r["rank"] is None for r in got if r["doc_id"] is None)


def test_pairs_of_words_are_features_too(spark):
    table = spark.createDataFrame([(1, "a b c"), (2, "a"), (3, "")], "doc_id long, text string")
    rows = target_sampling.hashed_features(table, 2, 1 << 30).collect()
    assert [len(r["features"]) for r in rows] == [5, 1, 0]
    assert rows[0]["features"][3] == zlib.crc32(b"a b") % (1 << 30)


def expected_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []

    def visit(node):
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        below = [visit(child) for child in children[node]]
        leaves, saved = sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)
        ends = ",".join(map(str, sorted(c for c in members[node] if conversations[c] == node)))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                     len(members[node]), len(children[node]), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved
    visit(())
    return sorted(rows, key=str)


def test_trie_equals_plain_python(spark):
    rng = random.Random(8)
    conversations = {c: tuple((rng.choice("ua"), rng.choice(["", "hi", "a\nb", "é" * 30]))
                              for _ in range(rng.randint(0, 6))) for c in range(150)}
    conversations |= {c: (("u", "same"),) * 3 for c in range(8000, 17_000)}
    conversations[-3] = (("u", "turn"),) * 400
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items()
            for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.trie_rows(spark.createDataFrame(rows + [(None, 1, "u", "lost", "x")], TURNS), ids)
    assert sorted(map(tuple, got.collect()), key=str) == expected_trie(conversations)


def packed(docs, **options):
    windows = defaultdict(list)
    for row in lexical_packing.pack_documents(docs, RANKS, **options).collect():
        windows[row["sequence_id"]].append(row)
    for rows in windows.values():
        rows.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in rows]).tolist()
        assert [r["offset"] for r in rows] == [0, *ends[:-1]]
    return windows


def test_packing_keeps_every_token_once(docs, texts):
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    windows, found = packed(docs, window=256), defaultdict(list)
    for rows in windows.values():
        size = sum(r["length"] for r in rows)
        assert size <= 256 and size & (size - 1) == 0
        for r in rows:
            found[r["doc_id"]].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(found[i], key=lambda r: r["start"])
        whole = b"".join(bytes(r["ids"]) for r in pieces)
        ids = [*public.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(whole, "<u4").tolist() == ids
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}


def test_windows_gather_documents_on_one_topic():
    rng = random.Random(2)
    topic = [i % 5 for i in range(200)]
    shard = [np.array(rng.choices(range(100 * t, 100 * t + 60), k=50), "<u2") for t in topic]
    seen = np.bincount(np.concatenate([np.unique(s) for s in shard]), minlength=600)
    rarity = np.maximum(np.log((200 - seen + 0.5) / (seen + 0.5)), 0)
    packer = lexical_packing.Packer(500, rarity, 50.0)
    windows = list(packer.pack(list(range(200)), shard))
    alike = [len({topic[p[0]] for p in window}) == 1 for window in windows]
    assert len(windows) == 20 and sum(alike) >= 15


@pytest.mark.parametrize("call", [
    lambda d: target_sampling.importance_sample(d, d), lambda d: lexical_packing.pack_documents(d, RANKS)])
def test_empty_documents(spark, call):
    assert call(spark.createDataFrame([], DOCS)).count() == 0


def test_no_conversations(spark):
    assert prefix_trie.trie_rows(spark.createDataFrame([], TURNS)).count() == 0
