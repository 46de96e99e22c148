"""Token alignment against a plain loop over bytes, on small made-up texts."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadwave.llm.token_alignment import Sparse, alignment_statistics, row_products, token_links
from loadwave.llm.vocabularies import BYTE_LEVEL_FILE, PIECE_FILE, byte_level_encoding, piece_model, vocabulary_path

# Invented texts: special strings, several scripts, repeated characters, blanks and texts without tokens.
TEXTS = ["the straße was unbelievably long", "a <|endoftext|> b </s> <s>", "日本語 and émigré 👩‍👩‍👧", "x" * 300, "  two  blanks ", "\n\ttab",
         "", None, " ", "▁marks", "the straße was unbelievably long", "12345678901234567890", "zzz ﬁ ½", "internationalization " * 40]


def brute_force(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(None, BYTE_LEVEL_FILE))
    tokenizer.encode_special_tokens = True
    _, a_bytes = byte_level_encoding(vocabulary_path(None, BYTE_LEVEL_FILE), False)
    model, b_bytes = piece_model(vocabulary_path(None, PIECE_FILE))
    rows = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            a, b = [], []
        a_owner = [k for k, i in enumerate(a) for _ in a_bytes[i]]
        b_owner = [k for k, i in enumerate(b) for _ in b_bytes[i]]
        links = Counter(zip(a_owner, b_owner))
        groups, held = [], ([], [])
        for at in range(len(a_owner)):
            ends = [at + 1 == len(o) or o[at + 1] != o[at] for o in (a_owner, b_owner)]
            for side, ids, owner in ((0, a, a_owner), (1, b, b_owner)):
                if ends[side]:
                    held[side].append(ids[owner[at]])
            if all(ends):
                groups.append("|".join(",".join(map(str, side)) for side in held))
                held = ([], [])
        rows.append((a, b, links, groups))
    total = Counter((a[i], b[j]) for a, b, links, _ in rows for i, j in links)
    best = {}
    for (_, j), n in total.items():
        best[j] = max(best.get(j, 0), n)
    return [(len(a), len(b), len(groups), len(links), sum(total[a[i], b[j]] == best[b[j]] for i, j in links),
             sum(total[a[i], b[j]] for i, j in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for a, b, links, groups in rows], rows


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(4)
    a, b = rng.random((9, 7)) < 0.4, rng.random((7, 8)) < 0.4
    sparse = [Sparse(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (a, b)]
    rows, columns, values = row_products(*sparse)
    want = a.astype(int) @ b.astype(int)
    assert (rows.tolist(), columns.tolist()) == tuple(x.tolist() for x in np.nonzero(want))
    assert values.tolist() == want[want > 0].tolist()


@pytest.mark.parametrize("share", [1e-9, 0.01, 1.0])  # all pairs looked up, some, none
def test_statistics_equal_a_loop_over_bytes(spark, share):
    want, _ = brute_force(TEXTS)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment_statistics(docs, frequent_share=share).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}
    assert got == dict(enumerate(want))
    assert sum(x[0] == 0 for x in want) >= 2 and want[0][0] > 0


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, "some text")], "doc_id long, text string")
    got = alignment_statistics(docs).collect()
    assert len(got) == 3 and all(r["count_sum"] == 3 * r["n_links"] > 0 for r in got)
    assert alignment_statistics(docs.limit(0)).count() == 0


def test_links_name_places_in_each_text(spark):
    _, rows = brute_force(TEXTS)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    for r in token_links(docs).collect():
        a, b, links, groups = rows[r["doc_id"]]
        assert (r["a_ids"], r["b_ids"]) == (a, b)
        assert {(x["a"], x["b"]): x["bytes"] for x in r["links"]} == links
        assert len({*r["a_groups"]}) == len(groups) and r["a_groups"][:1] == [0] * bool(groups)
