"""Infilling, tight packing and hard negatives against plain versions of themselves. All rows are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricegrid.llm import best_fit, infill, negatives

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", " \n\t", "one", "one two", "a <P> b", "\U0001f642 é\t漢字  x\x85y\n", "<<S <", "word " * 30_000]


def test_ranks_are_reached_exactly():
    rng = random.Random(1)
    for size in [0, 1, 15, 16, 17, 255, 256, 257, 4097]:
        text = "".join(rng.choices("ab \n\té🙂", k=3 * size))
        widths = list(map(len, TOKEN.findall(text)))
        assert infill.token_widths(text).tolist() == widths
        tokens = infill.SkipList(infill.token_widths(text)) if widths else None
        for rank in range(0, len(widths) + 1 if widths else 0, 1 + size // 50):
            assert tokens.characters_before(rank) == sum(widths[:rank])


def test_rearranged_texts_can_be_restored(spark):
    rows = [(i, ODD[i % len(ODD)], "x") for i in range(200)] + [(None, "no id", "x"), (7, ODD[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    done = infill.rearrange(docs, infill.Infilling(percent=90)).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(done) == len(rows) and all(r.back == (r.text or "") for r in done)
    for r in done:
        assert r.n == len(TOKEN.findall(r.text or ""))
        assert (r.form == "plain") == (r.prefix_chars is None) == (r.middle_chars is None)
        if not r.text or "<P>" in r.text:
            assert r.form == "plain"
        if r.form == "spm":
            suffix = r.text[r.prefix_chars + r.middle_chars:]
            assert r.output == f"<S>{suffix}<P>{r.text[:r.prefix_chars]}<M>{r.text[r.prefix_chars:r.prefix_chars + r.middle_chars]}"
    assert {r.form for r in done} == {"plain", "psm", "spm"}
    assert infill.rearrange(docs.limit(0)).count() == 0


def sequences_of(plan, counts):
    """Every place of the plan, checked to be taken once."""
    taken, sequences = Counter(), defaultdict(list)
    for length, first, n, sequence, stacked, offset in plan.runs:
        assert first == taken[length]
        taken[length] += n
        for i in range(n):
            sequences[sequence + i // stacked].append((offset + i % stacked * length, length))
    assert taken == Counter({k: n for k, n in counts.items() if n})
    return sequences


def test_plans_are_gapless_and_nearly_full():
    rng = np.random.default_rng(2)
    tables = [Counter(rng.integers(1, rng.integers(2, 40), rng.integers(0, 80)).tolist()) for _ in range(200)]
    tables.append(Counter(np.clip(rng.lognormal(5.5, 1, 40_000), 1, 1024).astype(int).tolist()))
    for counts in tables:
        window = 1024 if max(counts, default=0) > 40 else 40
        plan = best_fit.Plan(counts, window)
        for places in sequences_of(plan, counts).values():
            places.sort()
            assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
            assert sum(n for _, n in places) <= window
    least = sum(k * n for k, n in tables[-1].items()) / 1024
    assert plan.sequences < 1.003 * least


def test_groups_beat_plain_best_fit_where_lengths_are_awkward():
    # Three pieces of about a third fit together only in the right mix; the longest first leave room for two.
    lengths = np.random.default_rng(3).integers(330, 360, 9000)
    plan = best_fit.Plan(Counter(lengths.tolist()), 1024)
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms[-3000:], max(0, len(rooms) - 3000)) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(1024 - length)
    assert plan.sequences < 0.95 * len(rooms)


def test_tight_packing_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    full = Tokenizer.from_file(path)
    full.encode_special_tokens = True
    texts = ODD * 3 + ["a b c"] * 50
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, part int, length int").repartition(5)
    rows = best_fit.pack_documents(docs, path, window=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(documents[i], key=lambda r: r.piece)
        ids = full.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(p.ids for p in pieces) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p.length == 64 for p in pieces[1:])
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64
    assert best_fit.pack_documents(docs.limit(0), path).count() == 0


def plain_negatives(rows, is_anchor):
    found = []
    rows = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-product(v, w), j, other) for j, other, w in rows)
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            hard = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            found += [(i, p, rank, j, -s, -t) for rank, (t, j, _) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread, scale", [(0.05, 1), (1.0, 1), (1.0, 1e5)])
def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch, spread, scale):
    # Small blocks and waves, so that zones are passed over and the driver comes back for more anchors.
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 8)
    monkeypatch.setattr(negatives, "WAVE", 12)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 5))
    vectors = [(scale * (centres[k % 6] + spread * rng.normal(size=5))).astype("f4").tolist() for k in range(300)]
    # Ties: a third of the rows are equal.
    rows = [(i, int(rng.integers(3)), vectors[0] if i % 3 == 0 else v) for i, v in enumerate(vectors)]
    odd = [(1000, 1, None), (1010, None, vectors[1]), (1020, 1, [1.0, None, 0.0, 0.0, 0.0]), (1030, 1, [float("nan")] * 5), (1040, 2, [float("inf")] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumn("block", F.lit("x")).repartition(4)
    got = negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_no_vectors_have_no_negatives(spark):
    schema = "vec_id long, label int, embedding array<float>"
    for rows in ([], [(0, 1, None)], [(0, 1, [1.0])], [(0, 1, []), (1, 2, [])]):
        assert negatives.mine(spark.createDataFrame(rows, schema), F.lit(True)).count() == 0


def test_zones_far_from_an_anchor_are_passed_over():
    keys = negatives.hilbert_keys(np.array([[x, y] for x in range(4) for y in range(4)]))
    cells = [divmod(i, 4) for _, i in sorted(zip(keys, range(16)))]
    # On the curve each cell touches the next one.
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(cells, cells[1:]))
    anchor = negatives.Anchors(np.array([0]), np.array([1]), np.array([[10, -10]]), np.array([[50]]), np.array([[90]]), False, 10)
    far, near = (np.array([-9, 0]), np.array([-5, 9])), (np.array([4, -4]), np.array([6, 0]))
    assert not anchor.can_match(*far, np.array([2]))[0] and anchor.can_match(*near, np.array([2]))[0]
    assert not anchor.can_match(*near, np.array([1]))[0]
