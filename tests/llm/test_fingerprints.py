import random

import numpy as np
import xxhash

from playmart.llm.fingerprints import close_fingerprints, fingerprint_components, halfway


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\x0b\x0c\r":
        words = words.replace(white, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    label = list(range(len(prints)))
    while True:
        new = [min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
        if new == label:
            return label
        label = new


def test_every_string_has_one_nearest_anchor():
    strings = np.random.default_rng(2).integers(0, 1 << 64, 2000, dtype=np.uint64)
    near, anchors = halfway(strings)
    assert np.bitwise_count(near ^ strings[:, None]).max() == 1
    distance = np.bitwise_count(near ^ anchors)
    assert distance.max() <= 3 + 3 + 1
    again = halfway(anchors[:, 0])[1][:, 0]
    assert (again == anchors[:, 0]).all()  # an anchor is its own
    assert np.mean([len(set(row)) for row in anchors.tolist()]) < 24


def test_links_join_exactly_the_close_fingerprints(spark):
    r = random.Random(4)
    prints = [0, 1, 2**64 - 1, 2**63]
    for _ in range(40):
        base = r.getrandbits(64)
        for _ in range(r.choice([1, 2, 25])):
            prints.append(base)
            for _ in range(r.choice([1, 2, 3])):
                base ^= 1 << r.randrange(64)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = close_fingerprints(spark.createDataFrame([(p,) for p in [*signed, None]], "p long")).collect()
    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 2
    label = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    wanted = components(prints)
    groups = lambda labels: sorted(sorted(i for i, x in enumerate(labels) if x == y) for y in set(labels))
    assert groups([label[p] for p in signed]) == groups(wanted)


def test_documents(spark):
    r = random.Random(6)
    vocabulary = ["".join(r.choice("abcdefghÉß") for _ in range(5)) for _ in range(200)]
    texts = []
    for _ in range(15):
        words = [r.choice(vocabulary) for _ in range(r.choice([2, 80, 400]))]
        for _ in range(r.choice([1, 2, 10])):
            texts.append(" ".join(words))
            words[r.randrange(len(words))] = r.choice(vocabulary)
    texts += [None, "", " \t", "word", "WORD", "two\x0bwords", "É é", "no break here"]
    rows = [(i + 1, t) for i, t in enumerate(texts)] + [(1, texts[0]), (None, texts[0]), (None, "all alone in this table")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as print", "0 as component")
    prints = [plain_fingerprint(t) for _, t in rows]
    names = {}
    labels = components(prints)
    for (key, _), label in zip(rows, labels):
        names[label] = min((k for k in (names.get(label), key) if k is not None), default=None)
    wanted = [(key, f"{p:016x}", names[label]) for (key, _), p, label in zip(rows, prints, labels)]
    assert sorted(map(tuple, fingerprint_components(frame).collect()), key=str) == sorted(wanted, key=str)
    assert fingerprint_components(frame.limit(0)).count() == 0
