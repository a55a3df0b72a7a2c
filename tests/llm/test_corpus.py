"""Corpus operators against brute-force versions, over small rows made up here, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from martkit.llm import boosting, exact, line_rules, mixing, neardup, passages, quality_model, sharding
from martkit.llm.components import connected_components
from martkit.llm.work import ROW, numbered

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 400)) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents with copies, edits, NULLs, repeated ids and columns named like results."""
    texts = [_prose(i, 30 + 7 * i) for i in range(40)]
    texts += [texts[3], texts[3].replace(" ", "\n\t"), texts[3], None, "", " ", "one", "One", "two words"]
    for i in range(12):  # edits of one text
        words = texts[39].split()
        for place in random.Random(i).sample(range(len(words)), 4):
            words[place] = f"edit{i}"
        texts.append(" ".join(words))
    texts.append(_prose(99, 5000))
    out = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[7], None, None, None, None, None), (11, "another text under a used id", "en", "s1", 28, "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = Counter()
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids)) for i in ids)
    found = exact.find_exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    assert exact.drop_exact_duplicates(docs).count() == len(groups)


def test_exact_duplicates_with_clashing_identifiers(docs):
    """A chunk identifier of one bit still gives the same groups."""
    from pyspark.sql import functions as F

    key = lambda df: Counter((r.doc_id, r.keep_id, r.group_size) for r in df.collect())
    weak = exact.find_exact_duplicates(docs, chunk_id=lambda c: F.xxhash64(c).bitwiseAND(F.lit(1)))
    assert key(weak) == key(exact.find_exact_duplicates(docs))


def test_shards(docs, rows):
    from pyspark.sql import functions as F

    found = sharding.shard_by_bytes(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 1, shards=4).collect()
    assert len(found) == len(rows)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((r[1] or "").encode()) + 1 for r in rows)
    assert max(abs(s - sum(sizes.values()) / 4) for s in sizes.values()) <= largest
    assert [r.shard for r in sorted(found, key=lambda r: -1 if r.doc_id is None else r.doc_id)] == sorted(r.shard for r in found)


def test_one_key_with_most_rows_is_split(spark):
    from pyspark.sql import functions as F

    docs = spark.range(400).select(F.lit(7).alias("doc_id"), F.col("id").alias("text"))
    found = sharding.shard_by_bytes(docs, F.lit(10), shards=4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in found) == [100] * 4


def test_mix(docs, rows):
    found = mixing.mix_report(docs, block_words=16).collect()
    assert len(found) == len(rows)
    assert all(r["size"] <= r["source_size"] and r.taken <= 2 * r["size"] for r in found)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    targets = {r.source_size: r.target for r in found}
    assert sum(r.taken for r in found) == pytest.approx(1.5 * sum(sizes.values()), abs=len(sizes))
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    by = lambda df: sorted(map(repr, df))
    assert by(found) == by(mixing.mix_report(docs, block_words=16).collect())
    texts = mixing.mixed_documents(docs, block_words=16)
    assert texts.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in texts.collect()) == sum(r.taken for r in found)


def test_no_link_is_lost_among_many_edits_of_one_text(spark):
    """Edits of one text, most of them too far apart to be linked, made up for this test."""
    rng, words, texts = random.Random(5), _prose(1, 150).split(), []
    for i in range(500):
        edit = list(words)
        for n, place in enumerate(rng.sample(range(150), rng.randint(2, 9))):
            edit[place] = f"edit{i}-{n}" if rng.random() < 0.5 else "the"
        texts.append(" ".join(edit))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(147)} for t in texts]
    root = list(range(500))
    for a, b in combinations(range(500), 2):
        common = len(sets[a] & sets[b])
        if root[a] != root[b] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert len(set(root)) > 20
    docs = numbered(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = neardup.find_near_duplicates(docs, width=4).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_pairs_are_found_among_thousands_of_pages_of_one_template(spark):
    """Pages that are 0.74 alike, and 150 pairs of them 0.81, made up for this test."""
    def page(i):
        shared = 8 if i < 300 else 0
        own = [f"pair{i // 2}-{n}" for n in range(shared)] + [f"page{i}-{n}" for n in range(26 - shared)]
        return " ".join([f"template{n}" for n in range(153)] + own)

    texts = [page(i) for i in range(3000)]
    sets = [_shingles(t, 4) for t in texts]
    often = {x: n for n, x in enumerate(x for x, count in Counter(x for s in sets for x in s).items() if count > 1)}
    has = np.zeros((len(sets), len(often)), np.float32)
    for i, s in enumerate(sets):
        has[i, [often[x] for x in s if x in often]] = 1
    common, sizes = has @ has.T, np.array([len(s) for s in sets])
    links = np.argwhere(np.triu(100 * common >= 80 * (sizes[:, None] + sizes - common), 1)).tolist()
    assert len(links) == 150
    docs = numbered(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = neardup.find_near_duplicates(docs, width=4).filter("NOT kept").collect()
    assert sorted([r.component_id, r.doc_id] for r in found) == links


def test_permutation(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 7, 100):
        got = [r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("key"))).collect()]
        assert sorted(got) == list(range(n))


def _shingles(text: str | None, width: int) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates(docs, rows):
    found = {r[ROW]: r for r in neardup.find_near_duplicates(numbered(docs), width=4).collect()}
    sets = [_shingles(r[1], 4) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 80 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = defaultdict(list)
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[find(i)].append(r[0])
    want = Counter((r[0], len(s), min(least[find(i)], default=None)) for i, (r, s) in enumerate(zip(rows, sets)))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.values()) == want
    assert sum(r.kept for r in found.values()) == len({find(i) for i in range(len(rows))})


def test_sketches_rule_out_only_pairs_that_cannot_be_similar_enough():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    ruled_out = {}
    for size in (1, 150, 4000):  # the largest fills its sketch
        for share in (0.5, 0.7, 0.85, 0.89, 1.0):
            one = np.unique(base[:size])
            other = np.unique(np.concatenate([one[:round(share * len(one))], rng.integers(
                0, 2**63, len(one) - round(share * len(one)), dtype=np.uint64)]))
            common = len(np.intersect1d(one, other))
            linked = 100 * common >= 80 * (len(one) + len(other) - common)
            bits = tuple(np.frombuffer(neardup.sketch(s), np.uint8)[None] for s in (one, other))
            may = bool(neardup.may_link((np.array([len(one)]), np.array([len(other)])), bits, 80)[0])
            assert may or not linked, (size, share)
            ruled_out[size, share] = not may
    assert ruled_out[150, 0.5] and ruled_out[150, 0.7]


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 200), (300, 200), (5, 5)] + [(1000, i) for i in range(1001, 1040)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 31)} | {200: 100, 300: 100} | {i: 1000 for i in range(1001, 1040)}


def test_repeated_passages(spark):
    shared = _prose(500, 60)
    texts = [f"{_prose(i, 80)} {shared if i % 2 else ''} {_prose(i + 50, 40 + i)}" for i in range(10)] + [None, "", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.find_repeats(numbered(docs)).collect()
    assert sorted((r.doc_id, r.start, r.stop) for r in found) == [(i, 80, 140) for i in range(1, 10, 2)]
    assert all(r.other_id != r.doc_id for r in found)


def test_line_rules(spark):
    common = "read more of our news on the front page of this site today"
    texts = [f"{_prose(i, 40)}\n{common}\n{_prose(i + 100, 30)}" for i in range(30)]
    texts += [f"{common}\n{common.upper()}\nfew own words {i}" for i in range(30)]  # nothing else of worth
    texts += ["\n".join(_prose(n, 12) for n in range(700, 706))] * 40  # copies of a good text
    texts += [None, "", "buy now " * 40, _prose(1, 10)]
    docs = spark.createDataFrame([(i, t, "en", "host", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in line_rules.apply_rules(docs).collect()}
    assert set(kept) == {*range(30), *range(60, 100)}
    assert not any(common in kept[i] for i in range(30))
    assert kept[60] == texts[60]
    counts = {r.doc_id: r for r in line_rules.judge(numbered(docs)).collect()}
    assert (counts[102].n_words, counts[102].n_repeat_words, counts[102].word_chars) == (80, 80, 240)


def test_lines_are_common_by_the_number_of_different_documents(spark):
    """Pages with a shared header and footer, and one of them copied many times, made up for this test."""
    page = lambda i: f"home news sport weather\n{_prose(i, 30)}\n{_prose(i + 1000, 30)}\nall rights reserved by us"
    few = lambda i: f"seldom used words\n{_prose(i + 2000, 40)}"
    texts = [page(i) for i in range(21)] + [page(0).upper().replace(" ", "  ")] * 300
    texts += [few(i) for i in range(20)] + [few(0)] * 50
    docs = spark.createDataFrame([(i, t, "en", "host", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = [r.text.lower() for r in line_rules.apply_rules(docs).collect()]
    assert len(kept) == len(texts)
    assert not any("weather" in t or "reserved" in t for t in kept)
    assert sum("seldom used words" in t for t in kept) == 70


def test_a_larger_corpus_loses_the_same_share_of_lines(spark):
    """Two hosts of one kind, with a header on every tenth page and a short line on every fortieth."""
    def page(i):
        head = "home news sport weather\n" if i % 10 == 0 else "and so on.\n" if i % 40 == 1 else ""
        return head + _prose(i, 25)

    docs = spark.createDataFrame([(i, page(i), "en", f"host of {n}", 0) for n in (400, 4000) for i in range(n)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = Counter((r.source, r.text.split("\n")[0]) for r in line_rules.apply_rules(docs).collect() if "\n" in r.text)
    assert kept == {("host of 400", "and so on."): 10, ("host of 4000", "and so on."): 100}


def test_quality_scores(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir.replace('0.001', '0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir.replace('0.001', '0.01')}/labels.parquet")
    odd = spark.createDataFrame([(None, None, "", "", 0), (-1, "", "", "", 0)], docs.schema)
    scored = quality_model.score_quality(docs.union(odd), labels)
    found = scored.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.93
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert {r.score for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_boosting_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    trees = boosting.fit(x[:2000], y[:2000])
    assert np.mean((trees.scores(x[2000:]) > 0.5) == y[2000:]) > 0.95


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact.drop_exact_duplicates(none).count() == 0
    assert neardup.drop_near_duplicates(none).count() == 0
    assert line_rules.apply_rules(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert passages.find_repeats(numbered(none)).count() == 0
    from pyspark.sql import functions as F

    assert sharding.shard_by_bytes(none, F.octet_length("text")).count() == 0


def test_the_mix_does_not_depend_on_the_files(spark):
    rows = [(i, _prose(i, 5 + i % 40), f"s{i % 3}") for i in range(400)] + [(7, _prose(900, 30), "s1"), (None, _prose(901, 30), "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [Counter(map(tuple, mixing.mix_report(docs.repartition(n), group_rows=20, block_words=16).collect())) for n in (1, 5)]
    assert taken[0] == taken[1]


def test_extra_columns_named_like_inner_ones(spark):
    rows = [(i, f"{_prose(i, 40)}\na line that all have", "s", "c", "p") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, common_lines string, pass string")
    cleaned = line_rules.apply_rules(docs).collect()
    assert len(cleaned) == 60 and not any("that all have" in r.text for r in cleaned)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r["pass"] for r in mixed.collect()} == {"p"}


def test_components_take_further_links(spark):
    links = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    roots = connected_components(links([(1, 2), (3, 4), (5, 6)]))
    assert dict(map(tuple, connected_components(links([(2, 4), (7, 8), (1, 2)]), roots).collect())) == {2: 1, 3: 1, 4: 1, 6: 5, 8: 7}
