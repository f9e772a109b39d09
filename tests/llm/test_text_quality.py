"""Quality rules against a plain version on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import hot_keys, text_quality

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, n_words string, host string, text_key string"


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeTé", k=rng.randint(2, 7))) for _ in range(count))


def normal(line: str) -> str:
    return " ".join("".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(line))


def plain_judge(rows, common=text_quality.COMMON):
    holders, out = defaultdict(set), []
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            holders[host or "", normal(line)].add(text)
    for doc_id, text, host in rows:
        text, lines = text or "", (text or "").split("\n")
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        filled = [line for line in lines if WORD.search(line)]
        lost = [i for i, line in enumerate(lines) if normal(line) and len(holders[host or "", normal(line)]) >= common]
        n_lost = sum(len(WORD.findall(lines[i])) for i in lost)
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        out.append((
            doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)),
            len(covered), failed, not failed and len(words) - n_lost >= 0.3 * len(words), n_lost, lost,
        ))
    return out


@pytest.fixture(scope="module")
def rows():
    notice = "Please accept ALL\x0bour cookies and terms " + prose(5, 60)
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t\x0b", None), (4, "one two", None), (5, "x" * 50_000 + " y z\x85", "a"), (6, "la la " * 40, "a"), (7, "a#b $%\n" * 60, "b")]
    for i in range(12):  # a notice that host a shares, most of some documents and little of others
        rows.append((10 + i, f"{prose(i, 20 if i % 2 else 200)}\n  {notice.upper() if i == 3 else notice}  \n{i}", "a"))
        rows.append((30 + i, f"{prose(50 + i, 100)}\n{notice}", f"host {i}"))  # one document of each host
        rows.append((50 + i, f"{prose(99, 80)}\n{prose(98, 20)}", "copies"))  # equal texts are one document
    rows.append((90, prose(7, 200_000), None))  # a very long text
    return rows + rows[6:10]


def ordered(table):
    return sorted(table, key=str)


def test_judged_as_by_the_plain_version(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA)
    got = [tuple(r) for r in text_quality.judge(docs).collect()]
    assert ordered(got) == ordered(plain_judge(rows))
    kept = {r[0]: r[7] for r in got}
    assert kept[10] and not kept[11], "only documents that are mostly notice go"
    assert all(kept[50 + i] and kept[30 + i] for i in range(12))


def test_cleaned_documents_lose_common_lines_only(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA)
    cleaned = text_quality.clean(docs)
    assert cleaned.columns == docs.columns
    texts = {r[0]: r[1] or "" for r in rows}
    want = [
        (j[0], "\n".join(line for i, line in enumerate(texts[j[0]].split("\n")) if i not in j[9]))
        for j in plain_judge(rows) if j[7]
    ]
    assert ordered((r.doc_id, r.text) for r in cleaned.collect()) == ordered(want)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert text_quality.judge(docs).count() == text_quality.clean(docs).count() == 0


def test_join_with_a_hot_key(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 5)
    keys = [0] * 50 + list(range(1, 41)) + [None] * 5
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k long")
    counted = spark.createDataFrame([(k, n, -k) for k, n in Counter(k for k in keys if k is not None).items() if k < 30], "k long, n long, v long")
    got = hot_keys.join_by_counted_keys(rows, counted, ["k"], "n", len(keys)).select("id", "k", "v").collect()
    assert sorted(map(tuple, got)) == [(i, k, -k) for i, k in enumerate(keys) if k is not None and k < 30]
