"""Corpus operators against brute force on small made-up texts, odd rows included."""

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loadwave.llm.common_lines import drop_common_lines
from loadwave.llm.fingerprints import containment, distinct_shingles, merge, resemblance, sketch
from loadwave.llm.language import identify_languages, train_language_model
from loadwave.llm.mixing import cycled_weights, mix_sources
from loadwave.llm.near_duplicates import BAND_ROWS, BANDS, near_duplicates, shingle_sets, signatures
from loadwave.llm.near_vectors import near_vectors
from loadwave.llm.packing import best_fit_plan, pack, tokenize_pieces
from loadwave.llm.personal_data import find_personal_data
from loadwave.llm.repeated_spans import remove_repeated_spans
from loadwave.llm.sharding import assign_shards
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size int"


def made_up_rows():
    """Invented documents: copies, near copies, a shared line and passage, blanks, NULLs, a long text."""
    rng = random.Random(5)
    vocabulary = {"en": ["the", "and", "river", "stone", "walking", "house", "with"],
                  "de": ["der", "und", "fluß", "straße", "gehen", "häuser", "mit"]}
    line = "This line of made-up licence text stands in very many documents"
    passage = " ".join(f"p{i}" for i in range(30))
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        words = [rng.choice(vocabulary[lang]) + str(rng.randint(0, 40)) * (rng.random() < 0.5) for _ in range(80)]
        text = " ".join(words)
        if i % 5 == 0:
            text += f"\n  {line.upper() if i % 2 else line}\t"
        if i % 7 == 0:
            text += "\n" + passage
        rows.append([i, text, lang, f"s{i % 3}" if i % 10 else None, len(text), "x", 1])
    for i in range(30):
        text = rows[i % 6][1]
        rows.append([200 + i, text if i % 2 else text + f" end{i}", "en", "s0", 1, None, None])
    rows += [[300, None, None, None, None, None, None], [301, "", "en", "s1", 0, "", 0], [302, " \n\t", "en", "s1", 3, "", 0],
             [303, "one", "en", "s1", 3, "", 0], [304, "word " * 30000, "en", "s1", 150000, "", 0], [None, passage, "en", "s2", 1, "", 0]]
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)  # one row twice


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines(docs, rows, none):
    def key(x):
        return x.strip(" \t\n\r\x0b\f").translate({c: c + 32 for c in range(65, 91)})

    held = defaultdict(set)
    for doc_id, text, *_ in rows:
        for x in (text or "").split("\n") if doc_id is not None else []:
            held[key(x)].add(doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        parts = (text or "").split("\n")
        stay = [x for x in parts if doc_id is None or len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == doc_id]
        want[doc_id] = ("\n".join(stay) if text is not None else None, len(parts), len(parts) - len(stay))
    got = drop_common_lines(docs).collect()
    assert len(got) == len(rows) + 1
    assert sum(r["n_dropped"] for r in got) > 0
    assert all((r["text"], r["n_lines"], r["n_dropped"]) == want[r["doc_id"]] for r in got)
    assert drop_common_lines(none).count() == 0


def test_shards_are_even_and_stable(docs, rows, none):
    got = assign_shards(docs, 4).collect()
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r["shard"]].append(r["slot"])
    sizes = [len(x) for x in by_shard.values()]
    assert sum(sizes) == len(rows) + 1 and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in by_shard.values())
    more = {r["doc_id"]: r["shard"] for r in assign_shards(docs, 5).collect()}
    assert np.mean([more[r["doc_id"]] != r["shard"] for r in got]) < 0.6
    assert assign_shards(none).count() == 0


def test_mixture_meets_its_targets(docs, none):
    mixed = mix_sources(docs, cycled_weights(docs))
    got = mixed.groupBy("source").agg(F.first("source_size").alias("n"), F.first("target").alias("target"),
                                      F.sum(F.col("times") * F.col("size")).alias("taken"), F.max("size").alias("most"),
                                      F.max("times").alias("times")).collect()
    assert abs(sum(r["target"] for r in got) - sum(r["n"] for r in got)) < 1e-6 * sum(r["n"] for r in got)
    assert all(abs(r["taken"] - r["target"]) <= r["most"] and r["target"] <= 3 * r["n"] and r["times"] <= 3 for r in got)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs, cycled_weights(docs)).collect()))
    assert mix_sources(none, cycled_weights(none)).count() == 0


def test_language_of_held_out_texts(docs, none):
    labelled = docs.where("doc_id % 4 != 0 and doc_id < 120")
    got = identify_languages(docs, train_language_model(labelled)).collect()
    held = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 120 and r["doc_id"] % 4 == 0]
    assert np.mean([r["lang_pred"] == r["lang"] for r in held]) > 0.9
    assert {r["lang_pred"] for r in got if not (r["text"] or "").strip()} == {"und"}
    assert train_language_model(none) is None
    assert {r["lang_pred"] for r in identify_languages(docs, None).collect()} == {"und"}


def test_texts_in_an_unlearned_language_are_rejected(spark):
    # Invented texts of common words.
    rng = random.Random(3)
    common = {"en": "the and river stone walking house with which through bright", "de": "der und fluß straße gehen häuser mit welche durch schön",
              "pl": "rzeka kamień przez dom chodzić który jasny więc są także"}
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=60)), lang) for i, lang in enumerate(["en", "de"] * 500 + ["pl"] * 100)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(texts, train_language_model(texts.where("doc_id < 600"))).where("doc_id >= 600").collect()
    assert np.mean([r["lang_sure"] for r in got if r["lang"] == "pl"]) < 0.05
    assert np.mean([r["lang_sure"] for r in got if r["lang"] != "pl"]) > 0.95


def test_sketches_estimate_likeness(spark):
    a = " ".join(f"w{i}" for i in range(1000))
    b = " ".join(f"w{i}" for i in range(500, 1500))
    df = spark.createDataFrame([(a, b, None)], "a string, b string, n string").select(*[sketch(F.col(c)).alias(c) for c in "abn"])
    r = df.select(resemblance(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b")), distinct_shingles(F.col("a")),
                  resemblance(F.col("a"), F.col("a")), resemblance(F.col("n"), F.col("a")), F.size("n"),
                  merge(F.col("a"), F.col("n")) == F.col("a")).first()
    assert abs(r[0] - 1 / 3) < 0.15 and abs(r[1] - 0.5) < 0.2 and abs(r[2] - 996) < 300
    assert r[3:] == (1.0, 0.0, 0, True)


def brute_groups(rows, length, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + length]) for i in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    sets.pop(None, None)
    label = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in sets:
        before = dict(label)
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
        if before == label:
            break
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates(docs, rows, none):
    want = brute_groups(rows, 5, 80)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    assert all((r["n_shingles"], r["component_id"]) == want[r["doc_id"]] for r in got if r["doc_id"] is not None)
    assert near_duplicates(none).count() == 0


def test_near_copies_of_a_text_that_longer_ones_quote(spark):
    short, longer = [f"q{i}" for i in range(80)], np.array([f"w{i}" for i in range(20000)])
    own = signatures(shingle_sets(pa.array([" ".join(short)]), 1))[0]
    each = signatures(shingle_sets(pa.array(longer.tolist()), 1))
    rng, rows = np.random.default_rng(2), []
    for band in range(BANDS):
        # A longer text for every band of the short one: its further words leave the band's minima and maxima as they are.
        low, high = (slice(BAND_ROWS * band + k, BAND_ROWS * (band + 1), 2) for k in (0, 1))
        fits = (each[:, low] >= own[low]).all(axis=1) & (each[:, high] <= own[high]).all(axis=1)
        rows.append((band, " ".join([*short, *rng.choice(longer[fits], 320, replace=False)])))
    rows += [(100, " ".join(short)), (101, " ".join([*short[1:], "other"]))]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()}
    assert got == {i: min(i, 100) for i, _ in rows}


def test_repeated_spans(docs, rows, none):
    texts = {i: (t or "").encode().split() for i, t, *_ in rows if i is not None}
    first = {}
    for i in sorted(texts):
        for j in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][j : j + 13]), i)
    for r in remove_repeated_spans(docs).collect():
        if r["doc_id"] is None:
            assert r["n_removed"] == 0
            continue
        words = texts[r["doc_id"]]
        stays = [True] * len(words)
        for j in range(len(words) - 12):
            if first[tuple(words[j : j + 13])] < r["doc_id"]:
                stays[j : j + 13] = [False] * 13
        assert r["text"] == b" ".join(w for w, s in zip(words, stays) if s).decode()
        assert (r["n_words"], r["n_removed"]) == (len(words), len(words) - sum(stays))
    assert remove_repeated_spans(none).count() == 0


def test_personal_data_by_format_and_context(spark, none):
    # Made-up addresses and numbers.
    rows = [(i, f"please write to someone{i}@mail.example.com today") for i in range(12)]
    rows += [(50, "please write to someone(at)example77.com, today"), (51, "call +1 (555) 010-9999 or 10.0.0.1 not 10.0.0.999"),
             (52, None), (53, "é 4111 1111 1111 1111 and 4111 1111 1111 1112 999"), (54, "version 2.0 of 2024")]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["value"]) for s in got[50]["learned"]] == [("email", "someone(at)example77.com")]
    assert [(s["kind"], s["value"]) for s in got[51]["known"]] == [("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999")]
    assert got[52]["known"] == [] and got[54]["known"] == got[54]["learned"] == []
    assert find_personal_data(none).count() == 0


def test_numbers_with_blanks_teach_their_context(spark):
    # Made-up numbers.
    rows = [(i, f"just give us a ring +1 (743) 555-38{i:02d} before noon") for i in range(12)] + [(50, "or a ring 743-555-9911, after noon")]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["value"]) for s in got[50]["learned"]] == [("phone", "743-555-9911")]


def test_contexts_reach_over_other_identifiers_and_line_starts(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"Email: u{i}@mail.example Phone: +155501000{i:02d}") for i in range(12)]
    rows += [(20 + i, f"ask b{i}@mail.example or c{i}@mail.example\nFax: +155502000{i:02d}") for i in range(12)]
    rows += [(50, "Email: x@mail.example Phone: 5550177"), (51, "see d@mail.example or e(at)mail77.example"), (52, "Fax: 5550178"),
             (53, "Our office\n Fax: 5550179")]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[(s["kind"], s["value"]) for s in got[i]["learned"]] for i in range(50, 54)] == [
        [("phone", "5550177")], [("email", "e(at)mail77.example")], [("phone", "5550178")], [("phone", "5550179")]]


def plain_spans(text):
    """Base spans by plain regular expressions: leftmost matches, failing ones dropped."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            luhn = sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(x) <= 255 for x in m.group().split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end(), m.group()))
    return out


def test_base_spans_equal_plain_expressions(spark):
    # Invented texts of fragments that make up or break addresses and numbers.
    rng = random.Random(9)
    parts = ["a@b.c", "@", ".", "1", "12", "255", "256", "+1", "+", " ", "-", "(", ")", "4111 1111 1111 1111", "x", "é", "\n", "10.0.0.1", "5550100"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)] + ["4111111111111111 a@b.org 10.0.0.1 +1 555 0100 99 " * 300]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert sorted((s["kind"], s["start"], s["end"], s["value"]) for s in r["known"]) == sorted(plain_spans(texts[r["doc_id"]]))


def test_a_table_of_very_many_numbers(spark):
    # One made-up text of 20,000 numbers and as many addresses, twice.
    text = " ".join(f"{i} u{i}@mail.example" for i in range(20_000))
    began = time.monotonic()
    got = find_personal_data(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).select(F.size("known").alias("n")).collect()
    assert [r["n"] for r in got] == [20_000] * 2 and time.monotonic() - began < 120


def test_packing_equals_one_by_one_best_fit(docs, none):
    from tokenizers import Tokenizer

    lengths = Counter(np.random.default_rng(3).integers(1, 101, 3000).tolist())
    room = []
    for length in sorted(lengths.elements(), reverse=True):
        fits = [x for x in room if x >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 100) - length)
    plan = best_fit_plan(lengths, 100)
    assert max(first + -(-(end - start) // each) for _, start, end, first, each, _ in plan) == len(room)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack(tokenize_pieces(docs)).collect()
    ids, used = defaultdict(dict), defaultdict(set)
    for p in pieces:
        ids[p["doc_id"]][p["piece"]] = np.frombuffer(p["ids"], "<u4")
        used[p["sequence_id"]].add((p["offset"], p["length"]))
    for row in docs.select("doc_id", "text").collect():
        whole = np.concatenate([ids[row["doc_id"]][k] for k in sorted(ids[row["doc_id"]])]).tolist()
        assert whole == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [0]
    for spans in used.values():
        ends = np.cumsum([0] + [length for _, length in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert pack(tokenize_pieces(none)).count() == 0


def test_special_tokens_in_texts_become_those_tokens(spark):
    from tokenizers import Tokenizer

    # Made-up texts with a special token's string at every place.
    texts = ["a <|endoftext|> b", "<|endoftext|>start", "end<|endoftext|>", "<|endoftext|><|endoftext|>", "<|endoftext |>"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = tokenize_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        assert np.frombuffer(r["ids"], "<u4").tolist() == tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [0]
    assert np.frombuffer(got[0]["ids"], "<u4").tolist() == [64, 220, 50256, 275, 0]


def test_frequent_lengths_are_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr("loadwave.llm.packing.RANKED_TOGETHER", 10)
    pieces = spark.createDataFrame([(i, 0, 30 + i % 3) for i in range(500)], "doc_id long, piece int, length int")
    used = defaultdict(list)
    for p in pack(pieces, 100).collect():
        used[p["sequence_id"]].append((p["offset"], p["length"]))
    assert sum(map(len, used.values())) == 500 and len(used) == 167
    for spans in used.values():
        assert [at for at, _ in sorted(spans)] == np.cumsum([0] + [n for _, n in sorted(spans)])[:-1].tolist()


def test_names_of_other_columns_never_clash(spark):
    # Invented columns named like those the operators add or use for themselves.
    names = ["_first", "_cut", "_drop_at", "_end", "_quality", "_hash", "_part", "_others", "rest", "times", "SHARD", "n_lines", "offset", "a.b"]
    docs = spark.createDataFrame([(i, f"some words {i}", "s", 1, 5, *range(len(names))) for i in range(20)],
                                 ["doc_id", "text", "source", "piece", "length", *names])
    for result, added in ((assign_shards(docs), ["shard", "slot"]), (mix_sources(docs, cycled_weights(docs)), ["size", "source_size", "target", "times"]),
                          (drop_common_lines(docs), ["n_lines", "n_dropped"]), (pack(docs), ["sequence_id", "offset"])):
        assert result.columns == [c for c in docs.columns if c.lower() not in added] + added
        r = result.where("doc_id = 3").first()
        assert all(r[c] == k for k, c in enumerate(names) if c.lower() not in added)


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    vectors = [(base[i % 40] + rng.normal(size=16) * 0.03 * (i // 40)).tolist() for i in range(400)]
    rows = list(enumerate(vectors)) + [(500, vectors[0]), (501, None), (502, [0.0] * 16), (503, [float("nan")] + [1.0] * 15),
                                       (504, [None] + [1.0] * 15), (505, [])]
    unit = np.array(vectors + [vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    ids = [*range(400), 500]
    assert sum(got[i]["n_links"] for i in ids) >= 0.99 * (near.sum() - len(ids))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(501, 506))


def test_near_vectors_are_compared_as_stored(spark, monkeypatch):
    """Every shard meets every other one without being copied for it, and the links are those of all pairs."""
    from loadwave.llm import near_vectors as module

    plans, cut = {}, module.cut

    def noted(df):
        plans[tuple(df.columns)] = df._jdf.queryExecution().executedPlan().toString()
        return cut(df)

    monkeypatch.setattr(module, "cut", noted)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(30, 16))[np.arange(240) % 30] + rng.normal(size=(240, 16)) * 0.05).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    got = dict(near_vectors(table).select("vec_id", "n_links").collect())
    assert "Exchange" not in plans["id", "links", "least_id"]
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [got[i] for i in range(240)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_pipeline_stages_accept_odd_and_empty_tables(spark, docs, none):
    import corpus_pipeline

    for table in (docs, none):
        out = table
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, out, "").cache()
            assert name == corpus_pipeline.STAGES[-1][0] or out.columns == table.columns
        assert (out.count() > 0) == (table is docs)
