"""Fingerprints of edited versions against a plain version of the method, on texts made up here."""

import hashlib
import random
import zlib
from functools import cache

from tillroll.llm import fingerprints


def plain_fingerprint(text: str) -> str:
    data = text.encode()
    if not data:
        return "4::"

    def rolled(end: int) -> int:
        total = sum(data[end - back] * pow(0x01000193, back, 1 << 32) for back in range(min(7, end + 1))) % (1 << 32)
        return ((total ^ (total >> 15)) * 2246822519) % (1 << 32) >> 8

    def letters(block: int) -> str:
        out, start = "", 0
        for end in range(len(data)):
            if rolled(end) % block == block - 1 or end == len(data) - 1:
                out += fingerprints.LETTERS[zlib.crc32(data[start:end + 1]) % 64]
                start = end + 1
        return out

    block = 4
    while block * 64 < len(data):
        block *= 2
    while block > 4 and len(letters(block)) < 32:
        block //= 2
    return f"{block}:{letters(block)}:{letters(2 * block)}"


def distance(a: str, b: str) -> int:
    """Edit distance where a replacement is a deletion and an insertion."""

    @cache
    def rest(i: int, j: int) -> int:
        if i == len(a) or j == len(b):
            return len(a) - i + len(b) - j
        return rest(i + 1, j + 1) if a[i] == b[j] else 1 + min(rest(i + 1, j), rest(i, j + 1))

    return rest(0, 0)


def test_versions(spark):
    rng = random.Random(8)
    texts = {i: "".join(rng.choices("abcdefg é\n", k=rng.choice([0, 1, 5, 300, 3000]))) for i in range(30)}
    texts[40] = texts[1]
    edited = {i: t[: len(t) // 2] + "changed" + t[len(t) // 2:] for i, t in texts.items()}
    rows = [(i, t or None, edited[i], 40 if i != 5 else 999, "clash") for i, t in texts.items()]
    got = {r.doc_id: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, other_id long, n_chars string")).collect()}
    assert sorted(got) == sorted(texts)
    for i, text in texts.items():
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited[i].encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (plain_fingerprint(text), plain_fingerprint(edited[i]))
        if len(text) >= 300:
            assert row.near_edited > 0.8
    assert got[1].near_other == got[40].near_other == 1 and got[5].near_other is None


def test_likeness_is_the_edit_distance_of_the_letters():
    rng = random.Random(9)
    for _ in range(200):
        a = "".join(rng.choices("ABC", k=rng.randint(4, 30)))
        b = "".join(rng.choices("ABC", k=rng.randint(4, 30)))
        shared = {a[i:i + 4] for i in range(len(a) - 3)} & {b[i:i + 4] for i in range(len(b) - 3)}
        want = 1 - distance(a, b) / (len(a) + len(b)) if shared else 0.0
        assert abs(fingerprints.likeness(f"16:{a}:X", f"8:Y:{b}") - want) < 1e-12
