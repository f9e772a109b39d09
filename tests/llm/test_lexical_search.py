"""Ranked search against scoring every document, on rows made up here."""

import math
import random
from collections import Counter

import pytest

from tillroll.llm import lexical_search


def terms(text: str | None) -> list[str]:
    out, term = [], ""
    for c in (text or "") + " ":
        if c.isascii() and not c.isalnum():
            if term:
                out.append(term)
            term = ""
        else:
            term += c.lower() if c.isascii() else c
    return out


def plain_search(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    counted = [(doc_id, c, c.total()) for doc_id, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item_id, text in items:
        wanted, scores = Counter(terms(text)), []
        for doc_id, c, n in counted:
            m = 100 - 25 + 25 * n * n_docs // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in wanted.items() if t in c
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng, rows = random.Random(3), [(1, None), (2, ""), (3, " .,- "), (4, "É é É x"), (None, "w1 w2")]
    for i in range(300):
        rows.append((1000 - i, " ".join(f"W{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.randint(1, 60)))))
    rows += [(2000 + i, "w5 w6-w7, w88") for i in range(60)]  # copies, whose scores are equal
    return [*rows, (3000, "w1 w3 " * 60_000)]


ITEMS = [(1, "w5 w7 w88"), (2, "w1 w1 w2 w60 w61 É"), (3, None), (4, ""), (5, "nowhere"), (6, " ".join(f"w{i}" for i in range(90)))]


def found(spark, docs, items, **options):
    table = spark.createDataFrame([(i, t, "clash", 0) for i, t in docs], "doc_id long, text string, item_id string, rank int").repartition(3)
    return sorted(map(tuple, lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), **options).collect()))


@pytest.mark.parametrize("top", [1, 20, 1000])
def test_ranks_as_if_every_document_were_scored(spark, docs, top):
    assert found(spark, docs, ITEMS, top=top) == plain_search(docs, ITEMS, top)


def test_small_chunks_and_blocks_of_items(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20)
    monkeypatch.setattr(lexical_search, "STEP", 2)
    assert found(spark, docs, ITEMS + ITEMS[:2]) == plain_search(docs, ITEMS, 20), "repeated items are one"


def test_nothing_to_search(spark):
    assert found(spark, [], ITEMS) == found(spark, [(1, "w1")], []) == found(spark, [(1, None)], ITEMS) == []
