"""Each text operator against a plain version in Python, on rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logpulse.llm import (
    fingerprints, language_model, languages, near_duplicates, passages, pieces, quality, source_mix, token_files,
    vector_search)
from logpulse.llm.components import connected_components
from logpulse.llm.direct_codes import Codes, pack
from logpulse.llm.meeting import Blocks, joining_links, links_in_groups

WORD = re.compile("[^\x20\x09-\x0D]+")
_random = random.Random(7)
_WORDS = ["".join(_random.choices("abcdeéfghi", k=_random.randint(1, 7))) for _ in range(400)]


def _prose(n: int) -> str:
    return "".join(w + _random.choice([" ", " ", "\n", "  "]) for w in _random.choices(_WORDS, k=n))


_BASE = _prose(120)
TEXTS = [_BASE, _BASE, _BASE.upper().replace("É", "é"), " ".join(_BASE.split()[:110]), None, "", " ", "\n", "one",
         "one two", "One two", "Don't <s> ▁ 日本 🙂\t+x=1", _prose(30) + _BASE[200:500] + _prose(20), _prose(6000),
         *(_prose(_random.randint(1, 80)) for _ in range(20))]
SCHEMA = "doc_id long, text string, lang string, source string, key string, chunk int, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "xx" if i % 5 else None, f"s{i % 3}" if i % 7 else None, None, i, "mine")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(docs, nothing):
    import sentencepiece
    file = _tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, file), file).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["ids"] == model.encode(row["text"] or "")
        assert row["decoded"] == model.decode(row["ids"])
        assert row["score"] == "mine"
    assert pieces.encode_pieces(nothing, file).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer
    file = _tokenizer("word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    token_files.write_token_files(docs, file, f"{tmp_path}/ids", end_id=1)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect())
    for (i, text), row in zip(enumerate(TEXTS), rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (3 * i, start, len(ids))
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(nothing, file, f"{tmp_path}/none", end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_any_packed_id_can_be_read_alone():
    ids = np.array([*range(0, 1500), 255, 256, 65535, 65536, 2**31 - 1] * 2, np.int64)
    codes = Codes(pack(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(codes))]
    assert len(Codes(pack(ids[:0]))) == 0


def test_repeated_passages_go_once(docs, nothing):
    first, want = {}, {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j:j + 13]), i) < i:
                gone[j:j + 13] = [True] * 13
        want[3 * i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    got = passages.remove_repeated(docs, 13, "text", "source").collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 200
    assert passages.remove_repeated(nothing).count() == 0


def test_near_duplicates_reach_every_link(docs, nothing):
    sets = []
    for text in TEXTS:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        3 * i: (len(s), 3 * g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(group) - 3
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def _blocks(sets):
    """Sets of numbers as one search task gets them."""
    return Blocks(pa.table({"doc_id": range(len(sets)), "label": range(len(sets)), "n_shingles": [len(s) for s in sets],
                            "shingles": [np.array(sorted(s), np.uint64).tobytes() for s in sets]}))


def _similar(a, b, percent):
    return 100 * len(a & b) >= percent * len(a | b)


def test_count_tree_never_hides_a_link_and_tells_long_texts_apart():
    rng = np.random.default_rng(1)
    for size in (3, 300, 5000):
        base = [set(rng.integers(0, 2**54, size).tolist()) for _ in range(30)]
        near = [set(list(s)[:int(size * share)]) for s in base for share in (0.7, 0.76, 0.9)]
        blocks = _blocks(base + near)
        tree = near_duplicates.CountTree(blocks, 75)
        sets, passed, links = [(base + near)[i] for i in blocks.order], 0, 0
        for i in range(len(blocks)):
            for j in range(i, len(blocks)):
                reach, shared = tree.within_reach(i, j), blocks.overlaps(i, j)
                for x, a in enumerate(sets[blocks.rows(i)]):
                    for y, b in enumerate(sets[blocks.rows(j)]):
                        assert shared[x, y] == len(a & b)
                        assert reach[x, y] or not _similar(a, b, 75)
                        passed += reach[x, y]
                        links += _similar(a, b, 75)
        assert size < 300 or passed < 2 * links


def test_large_groups_are_searched_in_cells(spark):
    # A chain of sets, each similar to the next only, and one set similar to none.
    sets = [set(range(10 * i, 10 * i + 100)) for i in range(40)] + [set(range(95, 5000, 50))]
    rows = [(i, len(s), np.array(sorted(s), np.uint64).tobytes()) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "doc_id long, n_shingles long, shingles binary")
    groups = table.select("doc_id", F.lit(0).cast("long").alias("meeting"))

    def search(t):
        return joining_links(Blocks(t), 75, lambda i, j: np.ones((1, 1), bool))

    for cell in (500, 10**6):
        links = [tuple(r) for r in links_in_groups(groups, table, search, cell).collect()]
        found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(40)}
        assert all(_similar(sets[a], sets[b], 75) for a, b in links)


def test_language_model_learns_what_follows(spark):
    # Every word has two possible successors, which word frequencies cannot tell.
    texts = []
    for i in range(60):
        at, words = i, []
        for _ in range(80):
            at = (2 * at + _random.randint(0, 1)) % 100
            words.append(_WORDS[at])
        texts.append((i, " ".join(words)))
    rows = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"),
                                      F.col("doc_id") < 40).where("doc_id >= 40").collect()
    assert all(r["score"] > r["base_score"] for r in rows)


def test_language_model_counts(docs, nothing):
    learns = F.col("doc_id") % 2 == 0
    tokens = {3 * i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in enumerate(TEXTS)}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.score_texts(docs, learns).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        words = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in words)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    assert language_model.score_texts(nothing, learns).count() == 0


def test_mix_meets_every_quota(docs, nothing):
    sizes = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    rows = source_mix.mix(sizes).collect()
    assert len(rows) == len(TEXTS)
    taken = collections.Counter()
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert sum(b["words"] for b in row["blocks"] or []) == row["taken"]
        taken[row["source"]] += row["taken"]
    for row in rows:
        assert abs(taken[row["source"]] - row["target"]) <= 1
    assert sum(taken.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=4)
    assert sorted(rows, key=lambda r: r[0]) == sorted(source_mix.mix(sizes).collect(), key=lambda r: r[0])
    written = source_mix.mixed_documents(docs).groupBy("source").agg(
        F.sum(source_mix.word_count(F.col("text"))).alias("n")).collect()
    assert {r["source"]: r["n"] for r in written} == {s: n for s, n in taken.items() if n}
    assert source_mix.mix(nothing.selectExpr("doc_id", "source", "0L AS size")).count() == 0


def test_fingerprints_follow_edits(docs, nothing):
    texts = [t or "" for t in TEXTS]
    rows = sorted(fingerprints.compare_with_next(docs).collect())
    for i, (text, row) in enumerate(zip(texts, rows, strict=True)):
        quarter, following = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - quarter] + following[:quarter]
        assert (row["doc_id"], row["n_chars"]) == (3 * i, len(text))
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[0]["near_next"] == 1
    assert rows[13]["near_edited"] > 0.2 > rows[13]["near_next"]
    assert fingerprints.compare_with_next(nothing).count() == 0


def test_fingerprints_have_no_step_by_length(monkeypatch):
    text = "".join(_random.choices("abcdefghijklmnop ", k=9000))
    for length in (518, 1030, 2054, 4102, 8198):
        own, longer, shorter = fingerprints.sketch([text[:length], text[:length + 1], text[:length * 3 // 4]])[:, None]
        assert fingerprints.likeness(own, longer)[0] > 0.9
        assert fingerprints.likeness(longer, shorter)[0] > 0.35
    texts = [text, text[:700], "ab" * 4000, "", "x", text[:3000] * 2]
    some = fingerprints.sketch(texts)
    monkeypatch.setattr(fingerprints, "_LIKELY", 10**6)  # every item is looked at
    assert (fingerprints.sketch(texts) == some).all()


def test_quality_separates_shouting_from_prose(spark, nothing):
    texts = [(i, _prose(40) if i % 2 else _prose(40).upper().replace(" ", "!! "), i % 2) for i in range(400)]
    rows = spark.createDataFrame([*texts, (1000, None, None), (1001, "", None)], "doc_id long, text string, label int")
    got = quality.score_quality(rows, rows.where("doc_id < 300").select("doc_id", "label")).collect()
    held = [(r["score"] > 0.5) == r["label"] for r in got if 300 <= r["doc_id"] < 1000]
    assert len(got) == 402 and np.mean(held) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got)
    assert quality.score_quality(nothing, rows.select("doc_id", "label")).count() == 0


def test_languages_are_told_apart(spark, nothing):
    ends = {"aa": ["ung", "heit", "der"], "bb": ["tion", "les", "eau"]}
    texts = [(i, " ".join(_random.choice("klmnr") + _random.choice(ends[x]) for _ in range(30)), x)
             for i in range(200) for x in [("aa", "bb")[i % 2]]]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 + 3 !", "bb"), (903, "日本", None)]
    rows = spark.createDataFrame([*texts, *odd], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in languages.tag_languages(rows, rows.where("doc_id < 150")).collect()}
    assert np.mean([got[i]["lang_pred"] == x for i, _, x in texts[150:]]) > 0.95
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and got[903]["lang_pred"] != "und"
    assert languages.tag_languages(nothing, nothing).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.normal(0, 0.3, 8).astype("f4")] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}  # ties
    rows = [*vectors.items(), (400, None), (401, [0.1, None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    want = []
    for q in range(0, 340, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == want
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_language_examples_are_whole_texts_of_every_language(spark, monkeypatch):
    monkeypatch.setattr(languages, "MOST_EXAMPLES", 40)
    monkeypatch.setattr(languages, "MOST_BYTES", 40_000)
    texts = [(i, f"{i} " + "w " * (10 * (i % 50)), "common") for i in range(2000)]
    texts += [(5000 + i, f"r{i}", "rare") for i in range(3)] + [(6000, "x" * 30_000, "common")]
    rows = spark.createDataFrame([*texts, texts[0], texts[-2]], "doc_id long, text string, lang string")
    got = languages._sample(rows, 2).collect()
    assert {(r["text"], r["lang"]) for r in got} <= {t[1:] for t in texts}
    assert sorted(r["text"] for r in got if r["lang"] == "rare") == ["r0", "r1", "r2"]
    assert 10 <= sum(r["lang"] == "common" for r in got) <= 20
    assert sum(len(r["text"]) for r in got) <= 40_000


def test_a_rare_language_is_named(spark):
    ends = {"aa": ["ung", "heit", "der"], "bb": ["tion", "les", "eau"], "cc": ["ski", "ow", "czy"]}
    texts = [(i, " ".join(_random.choice("klmnr") + _random.choice(ends[x]) for _ in range(30)), x)
             for i in range(3000) for x in ["cc" if i % 300 == 7 else ("aa", "bb")[i % 2]]]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    got = languages.tag_languages(rows.where("doc_id >= 1500"), rows.where("doc_id < 1500")).where("lang = 'cc'").collect()
    assert len(got) == 5 and all(r["lang_pred"] == "cc" for r in got)
