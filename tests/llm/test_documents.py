"""Mixing, near-duplicates, language model, fingerprints and quality on small made-up documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from surveylake.llm import host_quality, imatch, jobs, lattice_lm, mixture, simhash
from surveylake.llm.components import connected_components
from surveylake.llm.hamming import spanning_links


def test_water_fill_clamps_and_shares_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 1000, 2), ("c", 990, 3), ("d", 0, 1)], "source string, size long, weight int")
    targets = {row["source"]: row["target"] for row in mixture.water_fill(sources, 3.0).collect()}
    assert targets["a"] == 30 and targets["d"] == 0
    assert targets["b"] == pytest.approx(1970 * 2 / 5) and targets["c"] == pytest.approx(1970 * 3 / 5)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(number, "w " * rng.randint(0, 400), rng.choice(["big"] * 8 + ["mid", "small", None])) for number in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix_sources(table, jobs.source_weights(table), mixture.word_count(F.col("text")))
    got = mixed.select("document.doc_id", "document.source", "size", "source_size", "target", "repeats").collect()
    assert len(got) == 3000 and max(row["repeats"] for row in got) <= 3
    taken, target, sizes = defaultdict(int), {}, Counter()
    for row in got:
        taken[row["source"]] += row["size"] * row["repeats"]
        target[row["source"]] = row["target"]
        sizes[row["source"]] += row["size"]
    assert all(abs(taken[source] - target[source]) <= 400 for source in target)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(map(str, got)) == sorted(map(str, mixed.repartition(5).select("document.doc_id", "document.source", *got[0].__fields__[2:]).collect()))


def test_mix_takes_odd_rows(documents):
    mixed = mixture.mix_sources(documents, jobs.source_weights(documents), mixture.word_count(F.col("text")))
    assert mixed.count() == documents.count() and mixed.where("repeats is null or target is null").count() == 0
    assert mixture.mix_sources(documents.limit(0), jobs.source_weights(documents), F.lit(1)).count() == 0


def _plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(codes: dict[int, int], radius: int) -> dict[int, int]:
    """The smallest reachable key of every key, by comparing all pairs."""
    left, found = set(codes), {}
    while left:
        first = min(left)
        group, edge = {first}, [first]
        while edge:
            own = edge.pop()
            near = {key for key in left - group if (codes[key] ^ codes[own]).bit_count() <= radius}
            group |= near
            edge += near
        found.update(dict.fromkeys(group, first))
        left -= group
    return found


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, texts):
    rng = random.Random(2)
    base = [text for text in texts[13:40] if len(text.split()) > 60]
    copies = []
    for _ in range(300):
        words = rng.choice(base).split(" ")
        words[rng.randrange(len(words))] = "changed"
        copies.append(" ".join(words))
    every = [*texts, *copies]
    rows = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    got = {row["doc_id"]: row for row in simhash.near_duplicates(rows).collect()}
    codes = {number: _plain_simhash(text) for number, text in enumerate(every)}
    assert {key: row["fingerprint"] % 2**64 for key, row in got.items()} == codes
    assert {key: row["component_id"] for key, row in got.items()} == _groups(codes, 3)
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_hot_groups_are_dealt_again_until_they_are_small(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_CODES", 50)
    rng = random.Random(4)
    # Slightly different fingerprints of one template: most agree on most blocks of bits.
    codes = {0x5A5A5A5A00000000 | sum(1 << rng.randrange(44) for _ in range(rng.randrange(9))) for _ in range(900)}
    table = spark.createDataFrame([(code,) for code in codes], "code long")
    steps = simhash.shard_groups(table, 3)
    assert len(steps) > 2
    assert all(max((row["count"] for row in step.groupBy("key").count().collect()), default=0) <= 50 for step in steps)
    parts = {row["node"]: row["component"] for row in connected_components(simhash.near_links(table, 3)).collect()}
    assert {code: parts.get(code, code) for code in codes} == _groups({code: code for code in codes}, 3)


def test_trees_connect_what_lies_within_the_radius():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, 2**12, 900).astype("uint64"))
    keys = rng.integers(0, 3, len(codes))
    a, b = spanning_links(keys, codes, 1)
    assert len(a) < len(codes)
    assert all((int(x) ^ int(y)) >= 0 for x, y in zip(a, b, strict=True))
    for key in range(3):
        own = {int(code): int(code) for code in codes[keys == key]}
        root = {code: code for code in own}
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            if x in root:
                root[x] = y
        assert len(set(root.values())) == len(set(_groups(own, 1).values()))


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7), (9, 8), (8, 9)]
    got = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(500, 560), 500), 8: 8, 9: 8}


def test_scores_equal_a_plain_count_and_sum_to_one(spark, documents, texts, tokenizers_dir):
    file = f"{tokenizers_dir}/piece_bpe_32k.model"
    got = {row["doc_id"]: row for row in lattice_lm.score_documents(documents, F.col("doc_id") % 5 != 0, file).collect()}
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    seen = Counter(token for number, own in enumerate(tokens) if number % 5 for token in own)
    total, distinct = sum(seen.values()), len(seen)
    assert set(got) == set(range(len(texts)))
    for number, own in enumerate(tokens):
        row = got[number]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(token in seen for token in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((seen[token] + 0.1) / (total + 0.1 * (distinct + 1))) for token in own))
        assert row["score"] < 0
    assert got[9]["score"] == got[10]["score"]


def test_lattice_sums_over_all_segmentations():
    scores = {"▁": -1.0, "▁a": -0.5, "a": -1.0, "b": -1.2, "ab": -0.9, **{f"<0x{byte:02X}>": -3.0 for byte in range(256)}}
    ways = [-1.0 - 0.9, -0.5 - 1.2, -1.0 - 1.0 - 1.2]
    lattice = lattice_lm.Lattice(scores, -0.25)
    assert lattice.of_word("ab") == pytest.approx(math.log10(sum(10**way for way in ways)) - 0.25)
    assert lattice.of_word("é") == pytest.approx(-1.0 - 6.0 - 0.25)


def test_fingerprints_follow_the_terms(spark, texts):
    rows = [(number, text) for number, text in enumerate(texts)]
    words = texts[20].split(" ")
    rows += [(1000, texts[20]), (1001, " ".join(reversed(words))), (1002, " ".join(["changed", *words[1:]]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = imatch.build_lexicon(table, least=0.001, most=0.5)
    got = {row["doc_id"]: row["fingerprint"] for row in imatch.fingerprints(table, lexicon).collect()}
    assert len(got) == len(rows) and None not in got.values()
    assert got[20] == got[1000] and got[0] == got[1] == got[2] and got[9] == got[10] != got[4]
    pairs = spark.createDataFrame([(got[20], got[1002]), (got[20], got[21]), (got[0], got[1]), (got[0], got[20])], "a string, b string")
    near, other, empty, one_sided = (row[0] for row in pairs.select(imatch.likeness(F.col("a"), F.col("b"))).collect())
    assert 1 > near > 0.3 > other and (empty, one_sided) == (1.0, 0.0)


def test_quality_counts_equal_a_plain_count(texts):
    rng = random.Random(8)
    for text in [*texts, *[" ".join(rng.choices("abc", k=rng.randint(0, 40))) + "\n" + "a b\n" * rng.randint(0, 3) for _ in range(200)]]:
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
        assert host_quality.measure((text or "").encode()) == (
            len(words), sum(len(word.decode()) for word in words), sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_bad_hosts_lose_their_documents_and_others_keep_them(spark):
    good, bad = " ".join(f"word{k}" for k in range(30)), "too short"
    rows = [("good", good)] * 90 + [("good", bad)] * 10 + [("bad", bad)] * 95 + [("bad", good)] * 5 + [("tiny", bad), (None, good)]
    rows += [(f"h{k}", good) for k in range(40)]
    judged = host_quality.judge_documents(spark.createDataFrame(rows, "source string, text string"))
    kept = {(row["document"]["source"], row["document"]["text"] == good): row["kept"] for row in judged.collect()}
    assert kept[("good", True)] and not kept[("good", False)] and not kept[("bad", True)] and kept[(None, True)]


def test_hosts_do_not_fall_by_their_language_or_markup(spark):
    """Made-up texts: Chinese in lines and in one piece, Thai, code, markup and tables; one host has strewn symbols."""
    rng = random.Random(9)

    def texts(make, count=60):
        return [make() for _ in range(count)]

    def chinese():
        return "".join(chr(rng.randrange(0x4e00, 0x9f00)) for _ in range(30)) + "。"

    def words():
        return ["".join(rng.choices("abcdefg", k=rng.randint(3, 8))) for _ in range(40)]

    hosts = {
        "lines": texts(lambda: "\n".join(chinese() for _ in range(20))),
        "piece": texts(lambda: chinese() * 3),
        "thai": texts(lambda: "\n".join("".join(chr(rng.randrange(0xe01, 0xe2e)) for _ in range(40)) for _ in range(12))),
        "code": texts(lambda: "\n".join(f"if ({word} && *{word}) {{ return &{word}; }}" for word in words())),
        "markup": texts(lambda: " ".join(f"<b>{word}</b>" for word in words())),
        "table": texts(lambda: " | ".join(words())),
        "strewn": texts(lambda: " ".join(word + rng.choice("#*$%&") * 3 for word in words())),
    }
    english = " ".join(f"word{k}" for k in range(30))
    rows = [(host, text) for host, own in hosts.items() for text in [*own, english]] + [(f"h{k}", english) for k in range(40)]
    judged = host_quality.judge_documents(spark.createDataFrame(rows, "source string, text string"))
    rows = judged.select("document.*", "counts.*", "base_failed", "kept").collect()
    for row in rows:
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
    # Texts in one piece have too few words themselves, but the English ones beside them stay.
    assert {row["source"] for row in rows if row["base_failed"]} == {"piece"}
    assert Counter(row["source"] for row in rows if not row["kept"]) == {"strewn": 61, "piece": 60}


def test_host_rates_are_shrunk_by_how_much_hosts_differ(spark):
    hosts = [("a", 100, 80), ("b", 100, 10), ("c", 2, 2), ("d", 50, 5), (None, 10, 0)]
    rates = {row["host"]: row["rate"] for row in host_quality.host_rates(
        spark.createDataFrame(hosts, "host string, documents long, failed long")).collect()}
    total, failed = 262, 97
    mean = failed / total
    spread = sum(n * (f / n - mean) ** 2 for _, n, f in hosts) / (mean * (1 - mean))
    within = (spread - 4) / (total - sum(n * n for _, n, _ in hosts) / total - 4)
    strength = 1 / within - 1
    assert rates == pytest.approx({host: (f + mean * strength) / (n + strength) for host, n, f in hosts})
    assert 0.5 < rates["c"] < 1


def test_quality_of_odd_rows(documents):
    judged = host_quality.judge_documents(documents)
    assert judged.count() == documents.count() and judged.where("kept is null").count() == 0
    assert host_quality.judge_documents(documents.limit(0)).count() == 0
