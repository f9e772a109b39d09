"""Byte-level BPE encoding by a depth-first walk of a trie of words, and decoding.

BPE has a useful property: the encoding of any prefix of a word is known from its last
token alone, because what stands before that token is itself the encoding of a shorter
prefix.  The distinct words of a slice of text form a trie, and a depth-first walk
gives each trie node its last token: the one token that ends there and can stand next to
the last token of the node where it begins.  Prefixes that words share are worked out once,
and no merge loop runs.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import lists, slices

#: How byte-level BPE vocabularies of this kind split text before encoding.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space as the split pattern knows it, for a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the run of other characters after it: no token crosses the end of one.
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Bytes, at most, of the stretches whose ids a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED_BYTES = 120 << 20
#: Bytes that Python needs for a remembered stretch besides its characters and ids.
ENTRY_BYTES = 160
#: Text bytes that are encoded at once.
SLICE_BYTES = 1 << 19


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable bytes stand for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file in the JSON layout of the tokenizers library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.tokens: dict[int, bytes] = {i: bytes(letters[c] for c in s) for s, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merges[pair] = (rank, whole)
            self.halves.setdefault(whole, pair)
        self.by_bytes = {b: i for i, b in self.tokens.items() if self._reachable(i)}
        self.longest = max(map(len, self.by_bytes))
        self.tokens |= {i: s.encode() for s, i in self.special.items()}
        self._adjacent: dict[tuple[int, int], bool] = {}

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read the file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
            return cls(f.read())

    def _made_at(self, token: int) -> int:
        return self.merges[self.halves[token]][0] if token in self.halves else -1

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's bytes ends in the token itself."""
        if token not in self.halves:
            return len(self.tokens[token]) == 1
        return self._stay_apart(*self.halves[token], until=self._made_at(token))

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge before rank ``until`` joins bytes across the border of two tokens.

        Goes back in time from the two tokens to the bytes at the border.  At each point the
        two neighbours would join if their merge came before the one that used them up.
        """
        left_until = right_until = until
        while True:
            rank = self.merges.get((left, right), (float("inf"),))[0]
            # Equal merges run from left to right, so the border's own wins over the right token's.
            if rank < left_until and (rank <= right_until if right_until != until else rank < until):
                return False
            made_left, made_right = self._made_at(left), self._made_at(right)
            if made_left < 0 and made_right < 0:
                return True
            if made_left >= made_right:
                left_until, left = made_left, self.halves[left][1]
            else:
                right_until, right = made_right, self.halves[right][0]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether an encoding can hold ``right`` straight after ``left``."""
        pair = (left, right)
        known = self._adjacent.get(pair)
        if known is None:
            if len(self._adjacent) > 300_000:
                self._adjacent.clear()
            known = self._adjacent[pair] = self._stay_apart(left, right)
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of each distinct word.

        In sorted order the words are the paths of their trie, depth first: what a word has in
        common with the one before is the node where their paths part.
        """
        found: dict[str, tuple[int, ...]] = {}
        token_of, adjacent, longest = self.by_bytes.get, self._adjacent, self.longest
        path, last = b"", [-1]  # last: at each depth of the path, the last token of the encoding up to there
        for code, word in sorted((w.encode(), w) for w in words):
            depth = 0
            for a, b in zip(path, code):
                if a != b:
                    break
                depth += 1
            del last[depth + 1:]
            for end in range(depth + 1, len(code) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = token_of(code[start:end])
                    if token is not None:
                        if not start:
                            break
                        fits = adjacent.get((last[start], token))
                        if fits or fits is None and self.adjacent(last[start], token):
                            break
                last.append(token)
            found[word] = self._trace(last)
            path = code
        return found

    def _trace(self, last: list[int]) -> tuple[int, ...]:
        ids, end = [], len(last) - 1
        while end > 0:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return tuple(reversed(ids))


def _encoder(vocabulary: Vocabulary):
    """A function from texts to all their ids end to end and the number of ids of each."""
    split = regex.compile(SPLIT).findall
    special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
    known: dict[str, tuple[int, ...]] = {}  # of stretches and of their words, which may be the same
    held = 0

    def stretches(text: str) -> list[str]:
        if special is None or not special.search(text):
            return _STRETCH.findall(text)
        parts = special.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else _STRETCH.findall(part))]

    def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        gc.disable()  # many small tuples and no cycles
        try:
            return encode_rows(texts)
        finally:
            gc.enable()

    def encode_rows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        nonlocal held
        rows = [stretches(t or "") for t in texts]
        if held > REMEMBERED_BYTES:
            known.clear()
            held = 0
        known.update({s: (i,) for s, i in vocabulary.special.items()})
        new = {s: split(s) for s in set(chain.from_iterable(rows)).difference(known)}
        made = vocabulary.encode_words(set(chain.from_iterable(new.values())).difference(known))
        known.update(made)
        made |= {s: tuple(chain.from_iterable(map(known.__getitem__, w))) for s, w in new.items() if len(w) > 1}
        known.update(made)
        held += sum(ENTRY_BYTES + len(s) + 8 * len(ids) for s, ids in made.items())
        ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, row)), np.int32) for row in rows]
        return np.concatenate([np.empty(0, np.int32), *ids]), np.array([len(i) for i in ids])

    return encode


def _texts(column: pa.ListArray, token) -> pa.Array:
    """The text of each row's token ids; null where the ids are."""
    flat, ends = column.flatten().to_numpy().tolist(), np.cumsum(pc.fill_null(pc.list_value_length(column), 0)).tolist()
    rows = zip([0, *ends], ends, column.is_valid().to_pylist())
    return pa.array([b"".join(map(token, flat[a:b])).decode("utf-8", "replace") if real else None for a, b, real in rows], pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of its texts in the array column ``ids``.

    A null or empty text has no tokens.  Special tokens written out in a text get their own id.
    With ``decoded`` the text that the ids stand for comes in a column of that name, which may be
    that of the texts; this takes one step over the rows, where ``decode`` would take another.
    All other columns stay; existing ones of the new names are replaced.  Each row is encoded by
    itself, so repeated rows and doc_ids make no difference.
    """
    docs = docs.drop(ids) if decoded in (None, text) else docs.drop(ids, decoded)
    kept = [f for f in docs.schema.fields if f.name != decoded]
    out = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])])
    # By value, so that executors need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": cloudpickle.dumps(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps the broadcast value, and so what its encoder remembers, from task to task.
        kept_here = shared.value
        if "encoder" not in kept_here:
            known = cloudpickle.loads(kept_here["vocabulary"])
            kept_here["encoder"] = _encoder(known), known.tokens.__getitem__
        encode_texts, token = kept_here["encoder"]
        for batch in slices(batches, text, SLICE_BYTES):
            column = lists(*encode_texts(batch.column(text).to_pylist()))
            made = [column, _texts(column, token)] if decoded else [column]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *made], out.names)

    return docs.mapInArrow(run, out)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in the column ``text``, special tokens written out.

    Null ids give a null text.  Bytes that aren't UTF-8 become replacement characters.
    """
    encoded = encoded.drop(text)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _texts(part.column(ids), shared.value.__getitem__)], [*part.schema.names, text])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document, the token count and SHA-256 digests of the ids and of the decoded text."""
    kept = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = encode(kept, vocabulary, decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
