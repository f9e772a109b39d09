"""Each corpus operator against a brute-force version on rows made up here, odd ones included."""

import functools
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    components,
    embedding_dedup,
    fingerprints,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    passage_dedup,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, ids string, score string"
SPACE = " \t\n\r\x0b\x0c"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeTW", k=rng.randint(2, 7))) for _ in range(count)]


def corpus() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages and lines, and odd ones."""
    base, passage = words(1, 200), words(2, 70)
    texts: list[str | None] = [" ".join(base), " ".join(base), None, "", " \n\t ", "one two", "One  TWO", "x" * 3000, "<|endoftext|> é 漢字 \x85\x1c!"]
    for i in range(12):
        near = list(base)
        near[(17 * i) % 200] = f"changed{i}"
        texts.append(" ".join(near))
        texts.append(" ".join(words(100 + i, 60) + passage + words(200 + i, 30)) + "\n Shared line \n" + "a b " * 60)
    return dict(enumerate(texts, start=3))


def frame(spark, texts, repeat=0):
    rows = [(i, t, "en", "src", 1, "clash", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:repeat], SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return frame(spark, texts, repeat=3)


def groups(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    links = [(5, 4), (4, 3), (9, 8), (8, 8), (3, 5), (20, 9)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 8: 8, 9: 8, 20: 8}


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = [x for x in lowered(text or "").translate(str.maketrans(dict.fromkeys(SPACE, " "))).split(" ") if x]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups(texts, linked)
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def test_links_between_copies_of_different_originals(spark, monkeypatch):
    """Members of one bucket that the smallest one isn't like are compared in blocks."""
    monkeypatch.setattr(near_dedup, "ROWS", 1)
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    base, other = words(5, 300), words(6, 300)
    mixed = {i: " ".join((base[:150] + other[150:] if i % 2 else base)[: 290 + i]) for i in range(10)}
    rows = near_dedup.near_duplicates(frame(spark, mixed)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 2 for i in range(10)}


def test_shared_lines(docs, texts):
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    found = Counter(k for own in lines.values() for k in {lowered(x.strip(SPACE)) for x in own})
    for r in line_dedup.line_counts(docs, min_docs=10).collect():
        own = lines[r.doc_id]
        kept = [x for x in own if not x.strip(SPACE) or found[lowered(x.strip(SPACE))] < 10]
        assert (r.n_lines, r.n_dropped) == (len(own), len(own) - len(kept))
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_shared_line_over_many_partitions(spark):
    texts = {i: f"common\nown {i}" for i in range(300)}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = line_dedup.drop_shared_lines(frame(spark, texts), min_docs=250).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert {r.doc_id: r.text for r in rows} == {i: f"own {i}" for i in texts}


def test_first_document_keeps_shared_lines(spark):
    """Also where a line's documents are spread over several partitions."""
    texts = {i: f"Common\nown {i}\ncommon" for i in range(300)} | {i: "copied\n\ntext" for i in range(300, 320)}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = line_dedup.drop_shared_lines(frame(spark, texts, repeat=1), keep_first=True).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(rows) == len(texts) + 1
    expected = {i: f"own {i}" if i < 300 else "" for i in texts} | {0: texts[0], 300: texts[300]}
    assert {r.doc_id: r.text for r in rows} == expected


def test_language_model_counts_and_held_out_fit(spark):
    texts = {i: " ".join(random.Random(i).choices(["the", "cat", "Dog", "sat", "running", "mat"], k=40)) for i in range(120)} | {200: None, 201: ""}
    train = frame(spark, {i: t for i, t in texts.items() if i < 100})
    model = language_model.learn(train)
    seen = Counter(w for i in range(100) for w in [*lowered(texts[i]).split(), "\n"])
    total = sum(seen.values())
    assert (model.tokens, model.distinct) == (total, len(seen))
    for r in language_model.score(frame(spark, texts), model).collect():
        tokens = [*lowered(texts[r.doc_id] or "").split(), "\n"]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in seen for t in tokens))
        assert r.base_score == pytest.approx(sum(np.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens))
        assert r.score <= 0
        assert r.bits_per_byte < 1.2 or r.doc_id >= 200


def plain_context_tree(texts):
    """Log10 probability of a text by a context tree that follows one decision at a time."""
    def steps(text):
        data = b"\n" * language_model.DEPTH + b" ".join(text.encode().lower().split()) + b"\n"
        for i in range(language_model.DEPTH, len(data)):
            bits = f"{data[i]:08b}"
            for k in range(8):
                yield [(data[i - d:i], bits[:k]) for d in range(language_model.DEPTH + 1)], int(bits[k])

    counts, longer = {}, {}
    for text in texts:
        for path, bit in steps(text):
            for d, node in enumerate(path):
                counts.setdefault(node, [0, 0])[bit] += 1
                longer.setdefault(node, set()).update(path[d + 1:d + 2])

    def own(node):
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def mixed(node):
        return np.logaddexp(own(node), sum(map(mixed, longer[node]))) - math.log(2) if longer[node] else own(node)

    def one(path):
        node = path[0]
        if node not in counts:
            return 0.5
        estimate = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
        if len(path) == 1 or path[1] not in counts:
            return estimate
        weight = math.exp(own(node) - math.log(2) - mixed(node))
        return weight * estimate + (1 - weight) * one(path[1:])

    return lambda text: sum(math.log10(one(path) if bit else 1 - one(path)) for path, bit in steps(text))


@pytest.mark.parametrize("common", [1, 300, language_model.COMMON_CODES])
def test_language_model_equals_a_plain_context_tree(spark, monkeypatch, common):
    """Whether contexts are common or rare, and however the branches are cut."""
    monkeypatch.setattr(language_model, "COMMON_CODES", common)
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices(["the", "then", "Cat", "cattle", "sat", "süß", "日本", "x" * 30], k=rng.randrange(12))) for i in range(40)}
    train = {i: t for i, t in texts.items() if i % 4}
    plain = plain_context_tree(train.values())
    found = language_model.score(frame(spark, texts | {90: None, 91: "never seen 0123"}), language_model.learn(frame(spark, train))).collect()
    assert len(found) == 42
    for r in found:
        assert r.score == pytest.approx(plain({90: "", 91: "never seen 0123"}.get(r.doc_id, texts.get(r.doc_id))))


def test_coded_byte_probabilities_add_up_to_one(spark):
    model = language_model.learn(frame(spark, {1: "abab ab", 2: "ba"}))
    codes = language_model._coded([[b"abab", b"ab"]])[0]
    for context in (codes[3], codes[0], 77 << 8):
        every = spark.range(256).select((F.lit(int(context) >> 8 << 8) + F.col("id")).alias("key"))
        assert model.log10(every).agg(F.sum(F.pow(F.lit(10.0), "fit"))).first()[0] == pytest.approx(1)


def test_untrained_language_model(spark, docs):
    model = language_model.learn(frame(spark, {}))
    assert language_model.score(docs, model).agg(F.max("bits_per_byte")).first()[0] == pytest.approx(8)


def test_languages(spark):
    spelling = {"xx": "abcd", "yy": "mnop", "zz": "stuv"}

    def text(lang, seed, n=80):
        return " ".join("".join(random.Random(f"{lang}{seed}{i}").choices(spelling[lang], k=5)) for i in range(n))

    labelled = spark.createDataFrame([(lang, text(lang, i)) for lang in spelling for i in range(20)] + [(None, "abcd"), ("xx", None)], "lang string, text string")
    learned = language_id.learn(labelled)
    asked = {i: text(lang, 99 + i) for i, lang in enumerate(spelling)} | {5: text("xx", 50, 60) + " " + text("yy", 51, 40), 6: None, 7: "", 8: "12 .. 3"}
    got = {r.doc_id: r for r in language_id.identify(frame(spark, asked), learned).collect()}
    assert [got[i].lang_pred for i in range(3)] == list(spelling)
    assert set(got[5].languages) == {"xx", "yy"} and got[5].score == pytest.approx(0.6, abs=0.05)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (6, 7, 8))
    assert language_id.identify(frame(spark, asked), {}).where("lang_pred <> 'und'").count() == 0


def test_a_language_of_few_distinct_texts_is_learned(spark):
    labelled = spark.createDataFrame([("xx", "abcd abcd")] * 500 + [("yy", f"mnop {'q' * i}") for i in range(5)], "lang string, text string")
    once = language_id.learn(labelled.distinct(), sample=10)
    learned = language_id.learn(labelled, sample=10)
    assert list(learned) == ["xx", "yy"]
    assert all((learned[lang] == once[lang]).all() for lang in once)


@pytest.mark.parametrize("few", [0, mixing.FEW_CELLS])
def test_mixing_meets_the_targets(spark, monkeypatch, few):
    """Whether the cells are raked in one task or spread over several."""
    monkeypatch.setattr(mixing, "FEW_CELLS", few)
    rng = random.Random(3)
    rows = [(i, "word " * rng.randint(1, 9), rng.choice(["a", "a", "a", "b", None]), rng.choice(["en", "de"]), rng.choice(["x", "y"])) for i in range(3000)] + [(1, None, "a", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string").withColumn("cell_source", F.lit("extra"))
    got = mixing.calibrate(docs, {"source": {"a": 0.5, "b": 0.5}}, power=0.5).toPandas()
    assert len(got) == len(rows)
    assert got.raked.all() and (got.cell_source == "extra").all()
    expected = got.assign(t=got.tokens * got.probability).groupby(got.source.fillna("none")).t.sum()
    assert (expected / expected.sum()).to_dict() == pytest.approx({"a": 0.5, "b": 0.5, "none": 0.0}, abs=1e-4)
    langs = got.groupby("lang").tokens.sum() ** 0.5
    kept = got.assign(t=got.tokens * got.probability).groupby("lang").t.sum()
    assert (kept / kept.sum()).to_dict() == pytest.approx((langs / langs.sum()).to_dict(), abs=1e-4)
    assert abs(got.kept.mean() - got.probability.mean()) < 0.05


def test_mixing_keeps_a_language_that_fills_a_source(spark):
    """Of three equal sources one is all German; the others have ten languages each."""
    rows = [("a", "de", "x", 10000)] + [(s, lang, "x", 1000) for s in "bc" for lang in ["de", *"123456789"]]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    got = mixing.rake(cells).toPandas()
    assert got.weight.sum() == pytest.approx(1)
    assert not got.raked.any()
    assert (got.weight / got.tokens).min() > 0.4 * (got.weight / got.tokens).max()
    with pytest.raises(ValueError, match="source, lang"):
        mixing.rake(cells, {"source": {"a": 0.5, "b": 0.25, "c": 0.25}, "lang": {"de": 0.2, "1": 0.8}})


def test_a_rare_source_does_not_shrink_the_sample(spark):
    docs = spark.range(20001).selectExpr("id doc_id", "repeat('word ', 50) text", "if(id = 0, 'rare', if(id < 2000, 'small', 'web')) source", "'en' lang", "'x' topic")
    got = mixing.calibrate(docs, share=0.5).groupBy("source").agg(F.first("probability"), F.sum("tokens"), F.count_if("kept")).collect()
    chance = {r[0]: r[1] for r in got}
    assert sum(r[1] * r[2] for r in got) == pytest.approx(0.5 * 50 * 20001)
    assert chance["rare"] == 1 and chance["web"] < chance["small"] < 1
    assert sum(r[3] for r in got) == pytest.approx(10000, rel=0.05)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return bpe.Vocabulary.load()


def test_bpe_equals_the_tokenizers_library(docs, texts, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (texts[r.doc_id] or "")


def test_bpe_on_random_text(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    made = ["".join(rng.choices("aaabteh  'sT1.,\n é", k=50)) for _ in range(2000)]
    ids, sizes = bpe._encoder(vocabulary)(made)
    for text, end, size in zip(made, np.cumsum(sizes), sizes, strict=True):
        assert ids[end - size:end].tolist() == library.encode(text, add_special_tokens=False).ids


def test_fingerprints(docs):
    text = " ".join(words(9, 400))
    changed, other = text.replace(text[900:960], "something else"), " ".join(words(10, 400))
    one, near, far = map(fingerprints.fingerprint, (text, changed, other))
    assert fingerprints.likeness(one, one) == 1
    assert fingerprints.likeness(one, near) > 0.8
    assert fingerprints.likeness(one, far) == 0
    assert fingerprints.likeness(one, fingerprints.fingerprint("")) == 0
    rows = fingerprints.add_fingerprints(docs, {"text": "mark"}).withColumn("same", fingerprints.likeness_of("mark", "mark")).collect()
    assert all(r.mark == fingerprints.fingerprint(r.text or "") and r.same == 1 for r in rows)


def test_repeated_passages(docs, texts):
    first: dict[tuple, int] = {}
    expected = {}
    for i, text in sorted(texts.items()):
        own = (text or "").encode().split()
        gone = set()
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    rows = passage_dedup.drop_repeated_passages(docs).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        assert (r.n_words, r.n_removed, r.text) == expected[r.doc_id]


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = {i: (centres[i % 30] + rng.normal(scale=0.05 * (i % 4), size=16)).astype(np.float32).tolist() for i in range(400)}
    vectors |= {500: vectors[3], 501: None, 502: [0.0] * 16, 503: [float("nan")] + [1.0] * 15, 504: [], 505: [1.0, None], 506: [1.0, 2.0]}
    plain = {i: np.array(v, float) / np.linalg.norm(v) for i, v in vectors.items() if i <= 500}
    linked = [(a, b) for a in plain for b in plain if a < b and plain[a] @ plain[b] >= 0.9]
    links, expected = Counter(x for pair in linked for x in pair), groups(vectors, linked)
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")).collect()}
    assert len(got) == len(vectors)
    assert all(got[i].n_links <= links[i] for i in vectors)
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(links.values())
    assert np.mean([got[i].component_id == expected[i] for i in vectors]) > 0.97


def test_similar_vectors_meet_among_thousands_of_cells():
    rng = np.random.default_rng(2)
    centres, one, other = (embedding_dedup._unit(rng.normal(size=(n, 32))) for n in (3000, 1000, 1000))
    cosine = rng.uniform(0.9, 0.95, size=(1000, 1))
    other = embedding_dedup._unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    pairs = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * other])
    batch = pa.RecordBatch.from_pydict({"vector": pairs.tolist()})
    cells = [c for part in embedding_dedup._place(centres)(iter([batch])) for c in part.column("cells").to_pylist()]
    met = [a[0] in b or b[0] in a for a, b in zip(cells[:1000], cells[1000:], strict=True)]
    assert np.mean(met) == 1


RULES = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "bad.com", "/x/")]


def test_url_rules_and_spelling(spark):
    urls = [f"https://good{i % 7}.com/page/{i}" for i in range(60)] + [f"https://a.bad.com/x/casino-{i}" for i in range(60)]
    odd = [None, "", "no scheme", "http://", "HTTP://Www.BAD.com/x/?q", "ftp://notbad.com/x/", "http://bad.com?x=/y", "https://other.org/x/casino-1", "https://other.org/page/3"]
    pages = spark.createDataFrame([(i, u, "<html>", "clash") for i, u in enumerate(urls + odd + odd[:1])], "page_id long, url string, html string, score string")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES).collect()}
    assert len(got) == len(urls) + len(odd) + 1
    seen = [(got[i].host, got[i].path, got[i].rule) for i in range(120, 127)]
    assert seen == [("", "", None)] * 4 + [("www.bad.com", "/x/", "bad.com/x/"), ("notbad.com", "/x/", "com/"), ("bad.com", "", None)]
    assert [got[i].verdict for i in (0, 60, 127, 128)] == ["allow", "block", "block", "allow"]


def test_empty_tables(spark, vocabulary):
    none = frame(spark, {})
    results = [
        near_dedup.near_duplicates(none),
        line_dedup.line_counts(none),
        language_id.identify(none, language_id.learn(none)),
        mixing.calibrate(none.withColumn("topic", F.lit("x"))),
        bpe.token_digests(none, vocabulary),
        fingerprints.add_fingerprints(none, {"text": "mark"}),
        passage_dedup.drop_repeated_passages(none),
        embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        url_filter.judge(spark.createDataFrame([], "page_id long, url string"), RULES),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_without_an_id(spark):
    rows = [(None, "a b c d e f\ncommon"), (None, None), (1, "a b c d e f\ncommon")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_dedup.near_duplicates(docs).where("kept").count() == 2
    assert line_dedup.drop_shared_lines(docs, min_docs=2).where("n_dropped = 2").count() == 2
    assert passage_dedup.drop_repeated_passages(docs).where("doc_id is null").count() == 2
