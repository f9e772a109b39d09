"""Score texts by context-tree weighting over bytes.

Each byte is eight binary decisions.  For every context of up to five bytes before it and
every decision, the corpus gives counts of zeros and ones, and the Krichevsky-Trofimov
estimate turns them into a probability.  Context-tree weighting mixes the estimates of all
depths: a node's weight is how much better its own counts explain the corpus than those of
its longer contexts do.  The result is a code length for each byte.

Every context of the training corpus takes part, so the model grows with the corpus.  The tree is
cut into branches, one for each three bytes before: a task weighs the longer contexts of a branch
by itself, and only the contexts of up to two bytes, at most 65,536, come together on the driver.
Coded bytes that are common have their probabilities at hand in every task; the others are looked
up by a join with the branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint_root
from .batches import id_and_text, lists, slices

DEPTH = 5
#: Length of the context that a branch of the tree starts with: at most 256 ** 3 coded bytes share one.
BRANCH = 3
#: Coded bytes that a task weighs at once, unless a single branch has more.
AT_ONCE = 250_000
#: Coded bytes at least this frequent, in one of so many, are looked up in every task: as many at most.
COMMON_CODES = 1 << 22
#: Words at least this frequent, in one of so many tokens, are looked up in every task: as many at most.
COMMON_WORDS = 1_000_000
#: Distinct keys that a task counts before it passes the counts on.
TALLY = 4_000_000
END = b"\n"


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()  # on bytes: A-Z and ASCII white space only


def _coded(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the DEPTH bytes before it as one number, and where each text begins.

    A text is its words joined by single spaces with an end after the last; before its first
    byte come only ends.
    """
    pad = END * DEPTH
    parts = [pad + b" ".join(words) + END for words in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    code = data.copy()
    for back in range(1, DEPTH + 1):
        code[back:] |= data[:-back] << (8 * back)
    sizes = np.array([len(p) for p in parts])
    inside = np.ones(len(code), bool)
    for i in range(DEPTH):
        inside[np.cumsum(sizes) - sizes + i] = False
    return code[inside], np.cumsum(np.append(0, sizes[:-1] - DEPTH))


def _word_hashes(texts: list[list[bytes]]) -> np.ndarray:
    """All texts' words and ends as 64-bit hashes."""
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(w) for words in texts for w in (*words, END)], np.uint64).view(np.int64)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of coded bytes and of words."""
    kept = {False: [], True: []}

    def merged(is_word: bool) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*kept[is_word], strict=True))
        keys, at = np.unique(keys, return_inverse=True)
        return keys, np.bincount(at, counts).astype(np.int64)

    def out(is_word: bool, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 100_000):
            part = keys[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), is_word)), pa.array(part), pa.array(counts[i:i + 100_000])], ["is_word", "key", "n"])

    for batch in slices(batches, limit=4 << 20):
        texts = [_words(t) for t in batch.column("text").to_pylist()]
        for is_word, keys in ((False, _coded(texts)[0]), (True, _word_hashes(texts))):
            kept[is_word].append(np.unique(keys, return_counts=True))
            if sum(len(k) for k, _ in kept[is_word]) > TALLY:
                kept[is_word] = [merged(is_word)]
                if len(kept[is_word][0][0]) > TALLY // 2:
                    yield from out(is_word, *kept[is_word].pop())
    for is_word in kept:
        if kept[is_word]:
            yield from out(is_word, *merged(is_word))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving x up by 8."""
    up = x + 8.0
    series = 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + series - np.log(np.prod([x + i for i in range(8)], axis=0))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _shorter(codes: np.ndarray, depth: int) -> np.ndarray:
    """Coded bytes, or nodes, with only ``depth`` bytes of their context."""
    return codes & ((1 << 8 * (depth + 1)) - 1)


def _decisions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The node (context << 8 | bits so far) and the outcome of each byte's eight decisions, a row for each decision."""
    k = np.arange(8)[:, None]
    return (codes >> 8 << 8) | 1 << k | (codes & 255) >> (8 - k), codes >> (7 - k) & 1


def _count(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted nodes of the coded bytes, with their zeros and ones."""
    nodes, bits = _decisions(codes)
    found, at = np.unique(nodes.ravel(), return_inverse=True)
    return found, np.bincount(at, (n * (1 - bits)).ravel()), np.bincount(at, (n * bits).ravel())


class Contexts:
    """The nodes of some ``depths`` in a row, weighed against each other.

    ``nodes``, ``zeros`` and ``ones`` are those of the last depth, and ``longer`` the log
    probability that still longer contexts give to the same counts, if there are any.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depths: range, longer: np.ndarray | None = None):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        """For each depth: nodes, estimates of a one, and the weights of these against longer contexts."""
        self.above: list[np.ndarray] = []
        """For each depth but the first: where the level above has a node's shorter context."""
        for depth in reversed(depths):
            own = _log_kt(zeros, ones)
            mixed = own if longer is None else np.logaddexp(own, longer) - np.log(2)
            weight = np.ones(len(own)) if longer is None else np.exp(own - np.log(2) - mixed)
            self.levels.insert(0, (nodes, (ones + 0.5) / (zeros + ones + 1.0), weight))
            self.evidence = nodes, mixed, zeros, ones
            if depth > depths.start:
                nodes, at = np.unique(_shorter(nodes, depth - 1), return_inverse=True)
                longer, zeros, ones = (np.bincount(at, x) for x in (mixed, zeros, ones))
                self.above.insert(0, at)

    def chances(self, said: np.ndarray, left: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
        """Each depth's nodes with the mixed probability of a one there.

        ``said`` is what shorter contexts add to it at the nodes of the first depth, and ``left``
        the weight that they leave; both are returned for what follows the last depth.
        """
        found = []
        for i, (nodes, estimate, weight) in enumerate(self.levels):
            if i:
                said, left = said[self.above[i - 1]], left[self.above[i - 1]]
            found.append((nodes, said + left * estimate))
            said, left = said + left * weight * estimate, left * (1 - weight)
        return found, said, left


def _log10(codes: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log10 probability of coded bytes, each decision at the longest context known; ``levels`` start with the empty one."""
    nodes, bits = _decisions(codes)
    chance = np.full(nodes.shape, 0.5)
    for depth, (known, ones) in enumerate(levels):
        wanted = _shorter(nodes, depth)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        chance = np.where(known[at] == wanted, ones[at], chance)
    return np.log10(np.where(bits == 1, chance, 1 - chance)).sum(axis=0)


def _by_branch(codes: DataFrame) -> DataFrame:
    branch = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * BRANCH) - 1))
    return codes.select(branch.alias("branch"), "key", "n").repartition("branch").sortWithinPartitions("branch")


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of sorted branches, some whole branches at a time."""
    kept, rows, limit = [], 0, AT_ONCE
    for batch in batches:
        kept.append([c.to_numpy() for c in batch.columns])
        rows += batch.num_rows
        if rows > limit:
            branch, key, n = (np.concatenate(x) for x in zip(*kept, strict=True))
            cut = np.searchsorted(branch, branch[-1])
            if cut:
                yield key[:cut], n[:cut]
            kept, rows = [[branch[cut:], key[cut:], n[cut:]]], len(key) - cut
            limit = max(AT_ONCE, 2 * rows)
    if rows:
        _, key, n = (np.concatenate(x) for x in zip(*kept, strict=True))
        yield key, n


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the branches say together about the nodes that they hang from."""
    for key, n in _whole_branches(batches):
        nodes, *sums = Contexts(*_count(key, n), range(BRANCH, DEPTH + 1)).evidence
        found, at = np.unique(_shorter(nodes, BRANCH - 1), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(np.bincount(at, x)) for x in sums)], ["node", "longer", "zeros", "ones"])


@dataclass
class LanguageModel:
    grams: DataFrame
    """Counts ``n`` of coded training bytes ``key``."""
    stem: tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray] | None
    """Probabilities for contexts shorter than a branch's, and what they leave to the branches."""
    words: DataFrame
    """Counts ``n`` of training tokens by their hash ``key``."""
    tokens: int
    distinct: int
    common: tuple[np.ndarray, np.ndarray]
    """Hashes and counts of the common words, sorted by hash."""

    def log10(self, asked: DataFrame) -> DataFrame:
        """Log10 probability ``fit`` of each coded byte in column ``key`` of ``asked``."""
        shared = asked.sparkSession.sparkContext.broadcast(self.stem)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stem, said, left = shared.value
            for key, n in _whole_branches(batches):
                wanted, known = key[n == 0], n > 0
                if not len(wanted):
                    continue
                levels = stem
                if known.any():
                    tree = Contexts(*_count(key[known], n[known]), range(BRANCH, DEPTH + 1))
                    at = np.searchsorted(stem[-1][0], _shorter(tree.levels[0][0], BRANCH - 1))
                    levels = stem + tree.chances(said[at], left[at])[0]
                yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(_log10(wanted, levels))], ["key", "fit"])

        return _by_branch(self.grams.unionByName(asked.select("key", F.lit(0).cast("long").alias("n")))).mapInArrow(run, "key long, fit double")


def _columns(df: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in df.toArrow().columns]


def learn(docs: DataFrame) -> LanguageModel:
    """Count the bytes and words of all ``docs`` and weigh the short contexts."""
    checkpoint_root(docs.sparkSession)
    counts = id_and_text(docs, as_bytes=True).select("text").mapInArrow(_tally, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n")).checkpoint()
    words, grams = (counts.where(c).select("key", "n") for c in ("is_word", "not is_word"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = _columns(words.where(F.col("n") >= tokens / COMMON_WORDS).orderBy("key"))
    stem = None
    if tokens:
        sums = _by_branch(grams).mapInArrow(_evidence, "node long, longer double, zeros double, ones double").groupBy("node").agg(*[F.sum(c).alias(c) for c in ("longer", "zeros", "ones")])
        nodes, longer, zeros, ones = _columns(sums.orderBy("node"))
        stem = Contexts(nodes, zeros, ones, range(BRANCH), longer).chances(np.zeros(1), np.ones(1))
    return LanguageModel(grams, stem, words, tokens, distinct, (common[0], common[1]))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    Tokens are words and one end.  ``score`` is the log10 probability of the text's words, single
    spaces and end; ``base_score`` that of its tokens under word counts with one added to each.
    A null or empty text is an end alone.  Without training documents every byte has
    probability 1/256.  Rows are scored one by one, repeated ones too; other columns are not used.
    """
    checkpoint_root(docs.sparkSession)
    codes, fits = np.empty(0, np.int64), np.empty(0)
    if model.tokens:
        often = F.col("n") * COMMON_CODES >= model.grams.select(F.sum("n")).first()[0]
        codes, fits = _columns(model.log10(model.grams.where(often)).orderBy("key"))
    shared = docs.sparkSession.sparkContext.broadcast(((codes, fits), model.common))
    total, trained = model.tokens + model.distinct + 1, model.tokens > 0

    def look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray], missing: float) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, and whether the table has it."""
        known, values = table
        if not len(known):
            return np.full(len(keys), missing), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = known[at] == keys
        return np.where(found, values[at], missing), found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_codes, common_words = shared.value
        for batch in slices(batches, limit=2 << 20):
            texts = [_words(t) for t in batch.column("text").to_pylist()]
            codes, starts = _coded(texts)
            n_bytes = np.diff(np.append(starts, len(codes)))
            different, at = np.unique(codes, return_inverse=True)
            fit, known = (x[at] for x in look_up(different, common_codes, 0.0 if trained else -np.log10(256)))
            known |= not trained
            hashes, sizes = _word_hashes(texts), np.array([len(w) + 1 for w in texts])
            firsts = np.cumsum(sizes) - sizes
            count, found = look_up(hashes, common_words, 0)
            base = np.add.reduceat(np.where(found, np.log10((count + 1) / total), 0.0), firsts)
            n_found = np.add.reduceat(found, firsts, dtype=np.int64)
            n_known = np.add.reduceat(known, starts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (sizes, n_bytes, np.add.reduceat(fit, starts), base, n_found)), lists(hashes[~found], sizes - n_found), lists(codes[~known], n_bytes - n_known)],
                ["doc_id", "n_tokens", "n_bytes", "fit", "base", "n_common", "rare_words", "rare_codes"],
            )

    columns = "doc_id long, n_tokens long, n_bytes long, fit double, base double, n_common long, rare_words array<long>, rare_codes array<long>"
    # The row numbers are written with the rows, so they stay what they are.
    scored = id_and_text(docs, as_bytes=True).mapInArrow(run, columns).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    words, grams = (scored.select("row", F.lit(w).alias("is_word"), F.explode(c).alias("key")) for w, c in ((True, "rare_words"), (False, "rare_codes")))
    facts = model.words.select(F.lit(True).alias("is_word"), "key", F.log10((F.col("n") + 1) / F.lit(float(total))).alias("value"))
    if trained:
        facts = facts.unionByName(model.log10(grams.select("key").distinct()).select(F.lit(False).alias("is_word"), "key", F.col("fit").alias("value")))
    unseen = F.log10(F.lit(1.0 / total))
    rest = words.unionByName(grams).join(facts, ["is_word", "key"], "left").groupBy("row").agg(
        F.sum(F.when(F.col("is_word"), F.coalesce("value", unseen))).alias("rest"), F.count(F.when(F.col("is_word"), F.col("value"))).alias("n_rest"),
        F.sum(F.when(~F.col("is_word"), F.col("value"))).alias("rest_fit"),
    )
    fit, none = F.col("fit") + F.coalesce("rest_fit", F.lit(0.0)), F.lit(0)
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rest", none)).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), fit.alias("score"), (-fit / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
