"""Each operator against a brute-force version or an exact round trip, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import balanced_shards, language_codes, line_runs, near_duplicates, quality_cascade
from shelfwise.llm import sequence_packing, token_shards, url_cascade, vector_search
from shelfwise.llm.components import component_of
from shelfwise.llm.perfect_hash import PerfectHash
from shelfwise.llm.piece_tokenizer import PieceTokenizer, encode_documents
from shelfwise.llm.queries import tokenizer_path
from shelfwise.llm.token_ids import TextEncoder

SPACE = " \t\n\x0b\f\r"
# Invented texts: null, empty, blank, repeated, long, with odd white space and the name of a special token.
ODD = [None, "", " ", "\n", "a", "a\n\na", "  two  spaces\u3000wide ", "x\x1cy <|endoftext|> z", "漢字 ▁ 😀\r\n", "a", "word " * 5000]
SCHEMA = "doc_id long, text string, lang string, kept string, size long, sequence_id string"


def _docs(spark, texts, langs=None):
    """Documents with further columns named like the operators' own."""
    rows = [(i, t, langs[i] if langs else None, "x", -1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def test_encoder_equals_the_tokenizer():
    encoder = TextEncoder(tokenizer_path())
    for text, ids in zip(ODD, encoder.encode(ODD)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == encoder._ids(text or "").tolist()


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    table = PerfectHash.build(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    assert (table.find(keys + 1) < 0).mean() > 0.999


def test_token_shards_round_trip(spark, tmp_path):
    docs = _docs(spark, ODD).unionByName(_docs(spark, ["again"])).unionByName(
        _docs(spark, ["no key"]).withColumn("doc_id", F.lit(None).cast("long"))
    )
    token_shards.write_token_shards(docs, str(tmp_path / "shards"), tokenizer_path())
    rows = token_shards.read_token_shards(spark, str(tmp_path / "shards")).orderBy("start").collect()
    assert [r.key for r in rows] == [None, 0, 0, *range(1, len(ODD))]
    assert [r.start for r in rows[1:]] == list(np.cumsum([len(r.ids) // 4 for r in rows])[:-1])
    encoder, archive = TextEncoder(tokenizer_path()), token_shards.TokenArchive(spark, str(tmp_path / "shards"))
    assert [x.tolist() for x in archive.get(4)] == [[*encoder._ids("a").tolist(), 0]]
    assert len(archive.get(0)) == 2 and archive.get(999) == []


def test_packing_keeps_every_capacity_and_token(spark):
    capacity = sequence_packing.Capacity(tokens=64, documents=3, attention=64**2 // 2 + 2048, rule="dot_product")
    with pytest.raises(ValueError):
        sequence_packing.OpenSequences(sequence_packing.Capacity(64, attention=10)).place(np.array([5]))
    texts = [*ODD[:-1], *("some words here " * k for k in range(1, 12))]
    rows = sequence_packing.pack_documents(_docs(spark, texts), tokenizer_path(), sequence_packing.Capacity(64)).collect()
    encoder, whole, bins = TextEncoder(tokenizer_path()), defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) // 4 and r.length == len(r.ids) // 4
        whole[r.doc_id] += r.ids
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert np.frombuffer(whole[i], "<u4").tolist() == [*encoder._ids(text or "").tolist(), 0]
    for held in bins.values():
        held.sort()
        assert [o for o, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]] and sum(n for _, n in held) <= 64
    lengths = np.random.default_rng(2).integers(1, 50, 300)
    ids, _ = sequence_packing.OpenSequences(capacity).place(lengths)
    for s in set(ids):
        own = lengths[ids == s]
        assert own.sum() <= 64 and len(own) <= 3 and (own**2).sum() <= capacity.attention


def test_pieces_have_the_best_score_and_decode(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    tokenizer = PieceTokenizer(path)
    assert all(r.restored for r in encode_documents(_docs(spark, ODD), path).collect())
    score = dict(zip(tokenizer._ids.tolist(), tokenizer._scores.tolist()))
    pieces = {tokenizer._text[i].decode(errors="ignore"): s for i, s in score.items()}
    for word in ("unbelievable", "tokens", "qzxv", "a"):
        text, best = " " + word, [0.0]
        for e in range(1, len(text) + 1):
            best.append(max(best[s] + pieces.get(text[s:e], -1e18) for s in range(e)))
        found = np.frombuffer(tokenizer.encode([word])[0], tokenizer.dtype).tolist()
        assert sum(score[i] for i in found) == best[-1]


def test_quality_measures(spark):
    texts = [*ODD, "a b c a b c d", "x y z " * 30, "same\nsame\n\n\nsame $ %", " ".join(f"w{i}" for i in range(60)), "#% " * 60]
    judged = quality_cascade.judge(F.coalesce("text", F.lit("")), quality_cascade.RULES)
    for r in _docs(spark, texts).select("doc_id", judged.alias("j")).collect():
        text, words, seen = texts[r.doc_id] or "", _words(texts[r.doc_id]), set()
        windows = Counter(zip(words, words[1:], words[2:]))
        for i in range(len(words) - 2):
            if windows[tuple(words[i : i + 3])] > 1:
                seen |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if _words(x)]
        assert tuple(r.j)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(seen)
        )
    kept = _docs(spark, texts).where(quality_cascade.passes(F.coalesce("text", F.lit("")), quality_cascade.BASE_RULES))
    assert [r.doc_id for r in kept.collect()] == [len(texts) - 2]


def test_languages_are_told_apart(spark):
    random.seed(3)
    stems = {"aa": ["ban", "dol", "mer"], "bb": ["xi", "qu", "zho"], "cc": ["øst", "ård", "kjæ"]}
    langs = [k for k in stems for _ in range(40)]
    docs = _docs(spark, [" ".join(random.choices(stems[k], k=30)) for k in langs], langs)
    model = language_codes.train(docs)
    assert docs.where(model.predict(F.col("text"))["lang"] == F.col("lang")).count() == len(langs)
    found = _docs(spark, [None, "", "12 34"]).select(model.predict(F.col("text")).alias("p")).select("p.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0, False, False)] * 3
    # Made-up texts that are in none of the languages.
    strange = _docs(spark, ["kwk ffg tvk wjj " * 9, "Щука плывёт по реке", "ban dol mer ban"])
    assert [r[0] for r in strange.select(model.recognises(F.col("text"))).collect()] == [False, False, True]
    none = language_codes.train(docs.limit(0))
    assert {r[0] for r in docs.select(none.predict(F.col("text"))["lang"]).collect()} == {"und"}
    code = language_codes.codewords(12).astype(int)
    assert (code.shape[1] - code @ code.T + np.eye(12, dtype=int) * 99).min() // 2 >= 5


def test_common_lines_go(spark):
    texts = [*ODD, *(f"own {i}\n {'Shared' if i % 2 else 'shared'} line\t\nshared line" for i in range(6)), None]
    key = lambda x: x.strip(SPACE).translate({c: c + 32 for c in range(65, 91)})
    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    found = line_runs.drop_common_lines(_docs(spark, texts), min_documents=3)
    for r in found.select("row.doc_id", "kept_text", "n_lines", "n_dropped").collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if not key(x) or counts[key(x)] < 3]
        assert tuple(r)[1:] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(5)
    base = [[random.choice("abcdefghij") + str(random.randrange(40)) for _ in range(n)] for n in (5, 30, 90, 200)]
    texts = list(ODD)
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(random.randrange(1 + len(words) // 12)):
                copy[random.randrange(len(copy))] = f"n{random.randrange(9999)}"
            texts.append(" ".join(copy))
    sets = [frozenset(zip(w, w[1:])) or frozenset([tuple(w)] if w else []) for w in map(_words, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = _docs(spark, texts)
    found = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), g, g == i) for i, g in enumerate(group)
    }
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in component_of(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90}


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://example.com", "x://b.com/q#/en/", "http://b.org/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    found = [tuple(r)[1:] for r in url_cascade.judge_urls(pages, rules).orderBy("page_id").collect()]
    none = ("", "", None, "allow")
    assert found == [
        none, none, none, ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("example.com", "", None, "allow"),
        ("b.com", "/q", "com/", "allow"), ("b.org", "/en/", None, "allow"),
    ]


def test_filter_cascade_is_exact(spark):
    universe = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    filters = url_cascade.build_cascade(universe.where("hash(key) % 100 = 0"), universe)
    assert universe.where(url_cascade.is_listed(filters, F.col("key")) != F.expr("hash(key) % 100 = 0")).count() == 0


def test_equal_texts_share_a_shard(spark):
    random.seed(12)
    copied = ["word " * random.randrange(1, 60) + str(i) for i in range(30)]
    texts = [t for t in copied for _ in range(random.randrange(2, 40))] + [f"{i} " * 30 for i in range(600)]
    rows = balanced_shards.assign_shards(_docs(spark, texts), 4).collect()
    sizes, groups, shards = Counter(), Counter(), {}
    for r in rows:
        sizes[r.shard] += r.n_bytes
        groups[texts[r.doc_id]] += r.n_bytes
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    # Whole groups can't be balanced closer than their own size allows; the largest is a quarter of a shard.
    assert max(sizes.values()) - min(sizes.values()) < max(groups.values()) / 4


def test_shards_are_balanced_and_gapless(spark):
    texts = ODD[:-1] + ["copy of a text " * 5] * 300 + [f"text {i} " * (1 + i % 9) for i in range(500)]
    rows = balanced_shards.assign_shards(_docs(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = []
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes.append(sum(r.n_bytes for r in own))
    assert max(sizes) < 1.05 * min(sizes)


def test_best_products_equal_brute_force(spark):
    random.seed(8)
    vectors = [[random.randrange(-9, 10) * (1 + i % 3) for _ in range(6)] for i in range(300)] + [[1, 2, 3, 4, 5, 6]] * 40 + [[0] * 6, None]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    found = vector_search.top_products(rows, F.col("vec_id") % 20 == 0, 5, query_rows=7, vector_rows=90).collect()
    expected = set()
    for q in range(0, len(vectors) - 1, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors[:-1]) if i != q)
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in found} == expected


def test_pipeline_keeps_columns_and_whole_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept
    assert 0 < docs.count() < 200


def test_pipeline_keeps_one_of_many_copies(spark):
    copied = "\n".join(" ".join(f"the word{i * 9 + j} is" for j in range(9)) for i in range(6))
    own = "\n".join(" ".join(f"that term{i * 9 + j} was" for j in range(9)) for i in range(6))
    docs = _docs(spark, [own, *[copied] * 12], ["en"] * 13)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {0: own, 1: copied}


def test_common_lines_stay_in_the_first_document(spark):
    texts = ["own a\nshared", "own b\n Shared\nshared ", "shared", None, "shared"]
    docs = _docs(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") > 0, 9 - F.col("doc_id")))
    found = line_runs.drop_common_lines(docs, min_documents=3, keep_first_by="doc_id")
    kept = {r.doc_id: (r.kept_text, r.n_dropped) for r in found.select("row.doc_id", "kept_text", "n_dropped").collect()}
    assert kept == {None: ("own a", 1), 8: ("own b", 2), 7: ("", 1), 6: ("", 0), 5: ("shared", 0)}


def test_pipeline_keeps_documents_without_language_labels(spark):
    docs = _docs(spark, ["some words", None, "12 34", "", "漢字"])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 4}
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") == 0, "en"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, labelled, "").collect()} == {0, 4}


def test_a_similar_pair_with_unlike_sketches_is_linked(spark):
    # Made up so that one text has 800 of the other's 1,000 words, but only 38 of the 64 with the smallest hashes.
    words = [f"w{i}" for i in np.random.default_rng(8589).permutation(1000)]
    docs = _docs(spark, [" ".join(words[:800]), " ".join(words)])
    found = near_duplicates.near_duplicates(docs, shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 0}


def test_only_similar_sets_meet():
    # Made-up sets of 60 hashes from the same 600, so each hash is common; every second one differs from the first in 6.
    rng = np.random.default_rng(4)
    drawn = [rng.permutation(600)[:66] for _ in range(500)]
    hashes = rng.integers(0, 2**63, 600).astype(np.uint64)
    values = np.concatenate([np.sort(hashes[part]) for d in drawn for part in (d[:60], d[6:])])
    lists, orders = near_duplicates._orders(80)
    names = near_duplicates._list_names(values, np.arange(1001) * 60, lists, orders).to_pylist()
    assert all(set(a) & set(b) for a, b in zip(names[::2], names[1::2]))
    assert sum(n > 1 for n in Counter(x for own in names[::2] for x in own).values()) < 10


def test_copies_with_much_of_their_own_meet_only_similar_ones(spark):
    # Made-up sets of about 100 hashes: copies of one text, each with some hashes of its own instead.
    rng = np.random.default_rng(6)

    def copies(changed: int, n: int) -> list[set[int]]:
        return [set(range(100 - changed)) | set(rng.integers(1000, 2**62, changed).tolist()) for _ in range(n)]

    group, apart = copies(2, 300), copies(25, 300)
    apart += [(own - {min(own)}) | {-i} for i, own in enumerate(apart[:20], 1)]
    sets = group + apart
    rows = [(i, 0 if i < len(group) else i, len(own), i >= len(group)) for i, own in enumerate(sets)]
    nodes = spark.createDataFrame(rows, "node long, component long, n_shingles long, asks boolean")
    hashes = spark.createDataFrame([(i, sorted(own)) for i, own in enumerate(sets)], "node long, hashes array<long>")
    met = {(r.a, r.b) for r in near_duplicates._rare_meetings(nodes, hashes, 80).collect()}
    similar = {
        (i, j)
        for i in range(len(group), len(sets))
        for j in range(i)
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    }
    assert len(similar) == 20 and met == similar
