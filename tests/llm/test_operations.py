"""Every operation against a plain version of itself, and on odd tables. All rows are made up for the tests."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricegrid.llm import (byte_bpe, chat, components, languages, minhash, packing, quality, secrets, sharding, simhash,
                           tokens, url_filter)

DOCS = "doc_id long, text string, lang string, source string, fingerprint string, kept string, shard string"
PROSE = "The cat sat on the mat and it was warm for all of the day until the rain came over that hill."
ODD = [None, "", " \n\t", "one", PROSE, PROSE, PROSE + " Then it left.", "!!! ###", "naïve Straße 漢字 'll", "word " * 40_000]


def table(spark, texts):
    """Documents with every kind of gap, a repeated id and columns named like results."""
    return spark.createDataFrame(
        [(i // 2 * 2 if i > 5 else i, t, "en" if i % 3 else None, None if i == 2 else "a", "x", "y", "z")
         for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_counts_of_a_text():
    text = "a b c d e x a b c d e\nsame line\nsame line\n\n#tag 50%"
    got = dict(zip(quality.COUNTS, quality.count_text(text)))
    assert (got["n_words"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (17, 2, 1, 10)
    assert got["word_chars"] == sum(map(len, text.split()))


def test_votes_find_the_bad_and_never_reject_without_a_bad_vote():
    rng = np.random.default_rng(1)
    good = rng.random(4000) < 0.8
    right = np.where(good[:, None], [0.99, 0.97, 0.98], [0.9, 0.7, 0.8]) > rng.random((4000, 3))
    votes = np.where(right == good[:, None], 1, -1) * (rng.random((4000, 3)) < 0.9)
    model = quality.fit_votes(votes, np.ones(4000))
    assert ((model.p_good(votes) >= 0.5) == good).mean() > 0.95
    clean = quality.fit_votes(np.array([[1, 0, 1], [0, 1, 1]]), np.array([50.0, 50.0]))
    assert (clean.p_good(np.array([[0, 0, 0], [1, 1, 1]])) > 0.5).all()


def test_quality_of_odd_documents(odd, empty):
    rows = quality.judge(quality.with_counts(odd)).collect()
    assert len(rows) == len(ODD)
    assert {r.text: r.kept for r in rows if r.text in (None, "", PROSE)} == {None: False, "": False, PROSE: True}
    assert quality.judge(quality.with_counts(empty)).count() == 0


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark, odd, empty):
    rng = random.Random(3)
    parts = {"aa": "ka lo mi tu", "bb": "shr ptk wom gri", "cc": "éa oü îe àu"}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang].split(), k=3)) for _ in range(30))
    docs = table(spark, [make(x) for x in [*parts] * 20]).drop("lang").withColumn(
        "lang", F.element_at(F.array(*map(F.lit, parts)), (F.monotonically_increasing_id() * 0 + 1).cast("int")))
    known = spark.createDataFrame([(make(x), x) for x in [*parts] * 20], "text string, lang string")
    model = languages.train(known)
    fresh = {make(x): x for x in [*parts] * 10}
    assert all(model.decode(t)[0] == x for t, x in fresh.items())
    assert languages.identify(docs, model).count() == 60
    got = {r.text: r.lang_pred for r in languages.identify(odd, model).collect()}
    assert got[None] == got[""] == got["!!! ###"] == "und" and got[PROSE] in parts
    nothing = languages.train(empty)
    assert {r.lang_pred for r in languages.identify(odd, nothing).collect()} == {"und"}


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 6), (7, 7), (200, 201)]
    frame = spark.createDataFrame(links, "a long, b long")
    want = {n: r for n, r in groups({x for e in links for x in e}, links).items() if n != r}
    assert {r.node: r.root for r in components.components(frame).collect()} == want


@pytest.mark.parametrize("pair_rows", [10, 200_000])
def test_trie_join_equals_comparing_all(spark, monkeypatch, pair_rows):
    monkeypatch.setattr(simhash, "PAIR_ROWS", pair_rows)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in [*prints][:30] for _ in range(3)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "f long"), 2).collect()
    assert groups(signed, [(r.a, r.b) for r in found]) == groups(signed, near)


def test_simhash_of_odd_documents(odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    assert {r.component_id for r in rows if r.fingerprint == 0} == {0}
    assert {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert simhash.near_duplicates(empty).count() == 0


def test_byte_bpe_equals_merging(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own, tokens = byte_bpe.load(path), byte_bpe.load_tokens(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(path))
    rng = random.Random(7)
    made = ["".join(rng.choices("aábcdeñ 12'\n-–😀漢st", k=rng.randrange(40))) for _ in range(3000)]
    for text in [*made, *(t or "" for t in ODD)]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert byte_bpe.decode_ids(ids, tokens) == text.encode()
    rows = byte_bpe.decode(byte_bpe.encode(odd, path), path).collect()
    assert [bytes(r.decoded).decode() for r in rows] == [r.text or "" for r in rows]
    assert byte_bpe.round_trip(odd, path).collect() == rows
    assert byte_bpe.encode(empty, path).count() == 0


def test_url_rules_and_model(spark):
    rules = [url_filter.UrlRule("allow", "com"), url_filter.UrlRule("block", "bad.com", "/x/")]
    urls = [None, "", "no scheme", "http://BAD.com/x/1?q=/y", "http://a.bad.com/y", "http://notbad.com/x/", "http://bad.com",
            "https://q.org/p#://x", "https://q.org/p#://x"]
    frame = spark.createDataFrame([(u, "old", 1.0) for u in urls], "url string, verdict string, entropy double")
    labelled = spark.createDataFrame([(f"http://h.org/{'9' * 20 if i % 2 else 'news'}/{i}", bool(i % 2)) for i in range(80)],
                                     "url string, blocked boolean")
    model = url_filter.train(labelled)
    rows = url_filter.judge(frame, rules, model).collect()
    assert len(rows) == len(urls) and {r.verdict for r in rows} <= {"allow", "block"}
    assert {r.url: r.rule for r in rows if r.rule} == {urls[3]: "bad.com/x/", urls[4]: "com/", urls[5]: "com/"}
    assert {(r.host, r.path) for r in rows if r.url in (None, "", "no scheme")} == {("", "")}
    judged = url_filter.judge(labelled, [], model).collect()
    assert sum((r.verdict == "block") == r.blocked for r in judged) >= 76
    one_kind = url_filter.train(labelled.where("blocked"))
    assert {r.verdict for r in url_filter.judge(frame, [], one_kind).collect()} == {"block"}
    assert {r.verdict for r in url_filter.judge(frame, [], url_filter.train(labelled.limit(0))).collect()} == {"allow"}


def test_pages_are_labelled_by_what_they_say(spark):
    # Made-up pages: prose, the same with spam, one line again and again, and none.
    spam = f"<p>{PROSE}</p><p>Casino jackpot, click here</p>"
    pages = {f"<nav>casino</nav><p>{PROSE}</p>": False, spam: True, "<p>same old line of words</p>" * 40: True, "<script>x</script>": None, None: None}
    rows = url_filter.with_content_label(spark.createDataFrame(enumerate(pages), "page_id long, html string")).collect()
    assert {r.page_id: r.blocked for r in rows} == dict(enumerate(pages.values()))


def test_host_endings_are_counted_over_all_labelled_urls(spark):
    labelled = spark.createDataFrame([(f"http://h.e{i % 50}/{i}", i % 50 < 25) for i in range(400)], "url string, blocked boolean")
    suffixes = url_filter.train(labelled, max_rows=40).suffixes.collect()
    assert {r.suffix: r.suffix_blocked for r in suffixes} == {f"e{i}": 0.9 if i < 25 else 0.1 for i in range(50)}


def test_shards_match_the_mixture(spark, odd, empty):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(500)] + [(1, None)] * 5
    out = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string"), 8).collect()
    assert sorted((r.doc_id, r.source or "") for r in out) == sorted((i, s or "") for i, s in rows)
    slots = [sorted(r.slot for r in out if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    for source in {s for _, s in rows}:
        sizes = [sum(r.source == source and r.shard == k for r in out) for k in range(8)]
        assert max(sizes) - min(sizes) <= 2
    assert sharding.interleave(odd.drop("text"), 3).count() == len(ODD)
    assert sharding.interleave(empty, 3).count() == 0


def test_likeness_estimates_jaccard(odd, empty):
    words = [f"w{i}" for i in range(400)]
    a, b = " ".join(words), " ".join(words[:300] + ["new"] * 0 + [f"v{i}" for i in range(100)])
    sets = [set(minhash.shingle_hashes(t).tolist()) for t in (a, b)]
    true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    made = odd.limit(1).select(F.lit(a).alias("a"), F.lit(b).alias("b"))
    prints = made.select(minhash.fingerprint(F.col("a")).alias("a"), minhash.fingerprint(F.col("b")).alias("b"))
    assert abs(prints.select(minhash.likeness(F.col("a"), F.col("b"))).first()[0] - true) < 0.15
    rows = odd.select("text", minhash.fingerprint(F.col("text")).alias("f")).collect()
    assert len({r.f for r in rows if not (r.text or "").strip()}) == 1 and len({r.f for r in rows if r.text == PROSE}) == 1
    assert empty.select(minhash.fingerprint(F.col("text"))).count() == 0


def test_search_finds_what_comparing_all_texts_finds(spark, odd, empty):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 200, 600]))]
        texts.append(" ".join(words))
        for changes in (0, 1, 2, 5, 12):
            edited = list(words)
            for at in rng.sample(range(len(words)), changes):
                edited[at] = "new"
            texts.append(" ".join(edited))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, band string, part string")
    sets = [set(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    want = {(i, j) for i in range(0, len(texts), 3) for j in range(len(texts))
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    got = [(r.query_id, r.doc_id) for r in minhash.search(docs.where("doc_id % 3 = 0"), docs).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 40
    found = minhash.search(odd, odd).collect()
    assert {(r.query_id, r.doc_id) for r in found} >= {(4, 5), (5, 4), (3, 3)} and all(r.query_id not in (0, 1, 2) for r in found)
    assert minhash.search(empty, odd).count() == minhash.search(odd, empty).count() == 0


def test_pieces_hold_every_token_once(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    full = Tokenizer.from_file(path)
    full.encode_special_tokens = True
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("abcéßÉàí\xad÷ 12'\n-–😀漢ĳΣς.,İ\x85\xa0\t", k=rng.randrange(12)))
        assert tokens.load(path).encode(text).tolist() == full.encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(odd, path, window=64).collect()
    sequences, total = {}, 0
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
        total += r.length
    assert total == sum(len(full.encode(t or "", add_special_tokens=False).ids) + 1 for t in ODD)
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 1
    assert packing.pack_documents(empty, path).count() == 0


def test_neighbours_share_a_window():
    rng = np.random.default_rng(4)
    documents = [rng.integers(100 * topic, 100 * topic + 50, 10) for _ in range(8) for topic in range(4)]
    together = {}
    for d, _, _, sequence, _ in packing.pack(documents, np.ones(500, np.float32), 10.0, 80):
        together.setdefault(sequence, set()).add(d % 4)
    assert all(len(topics) == 1 for topics in together.values())


def test_neighbours_are_found_by_any_shared_term():
    # The first and the last document share their common terms only; each has many rarer ones of its own.
    documents = [np.r_[0:20, 100:140], np.arange(200, 260), np.r_[0:20, 300:340]]
    idf = np.where(np.arange(400) < 20, 1, 5).astype(np.float32)
    pieces = list(packing.pack(documents, idf, 60.0, 130))
    assert [(d, sequence) for d, _, _, sequence, _ in pieces][:2] == [(0, 0), (2, 0)]


def test_neighbours_rank_as_by_plain_bm25():
    rng = np.random.default_rng(5)
    documents = [rng.zipf(1.3, rng.integers(1, 200)) % 300 for _ in range(120)]
    held_by = np.array([sum(t in d for d in documents) for t in range(300)])
    idf = np.log1p((120 - held_by + 0.5) / (held_by + 0.5)).astype(np.float32)
    mean = float(np.mean([len(d) for d in documents]))
    index = packing.InvertedIndex(documents, idf, mean)
    for seed in range(0, 120, 7):
        plain = []
        for d in documents:
            times = {t: int((d == t).sum()) for t in set(d.tolist()) & set(documents[seed].tolist())}
            plain.append(sum(idf[t] * k * 2.2 / (k + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t, k in times.items()))
        assert np.allclose(index.scores(seed), plain, rtol=1e-4)


def test_related_documents_meet_in_a_shard(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 2000)
    rng = random.Random(6)
    words = ["".join(rng.choices("bcdfglmnprst", k=5)) for _ in range(320)]
    # Sixteen topics with words of their own, and more copies of one text than a shard holds.
    texts = [" ".join(rng.sample(words[20 * t:20 * t + 20], 16)) for _ in range(40) for t in range(16)] + [" ".join(words[:16])] * 160
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(4)
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=256).collect()
    shards, tokens = {}, {}
    for r in rows:
        shards.setdefault(r.sequence_id >> 24, set()).add(r.doc_id)
        tokens[r.sequence_id >> 24] = tokens.get(r.sequence_id >> 24, 0) + r.length
    assert sum(map(len, shards.values())) == len(texts) and max(tokens.values()) < 2 * 2000
    topics = [len({d % 16 for d in ids if d < 640}) for ids in shards.values()]
    assert len(shards) > 10 and np.mean(topics) < 5


def test_both_answers_of_a_turn_stay(spark):
    # Made-up chats: the second is a snapshot of the first, which has two answers in turn 1.
    chats = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Howdy"), (1, 1, "assistant", "Howdy"), (1, 2, "user", "Bye"),
             (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello"), (3, 0, "user", "Hi"), (3, 1, "assistant", "Howdy")]
    rows = {r.conv_id: r for r in chat.render(spark.createDataFrame(chats, "conv_id long, turn int, role string, text string")).collect()}
    assert set(rows) == {1, 3} and rows[1].n_turns == 4
    assert [t.split("<|im_end|>")[0] for t in rows[1].text.split("\n")[1::2]] == ["Hi", "Hello", "Howdy", "Bye"]


def test_secrets_are_found_and_hidden(spark, odd, empty):
    rng = random.Random(9)
    # Made-up keys, order numbers and file names.
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    keys = [key() for _ in range(30)]
    texts = [f'Set token = "{k}" and go. Order 1234567890123456{i:02} in /files/report-2024-final-version{i}.pdf' for i, k in enumerate(keys)]
    docs = spark.createDataFrame(enumerate([*texts, texts[0], None, ""]), "doc_id long, text string")
    scanned = secrets.scan(docs).cache()
    rows = scanned.collect()
    by_id = dict(enumerate([*texts, texts[0]]))
    assert all(by_id[r.doc_id][r.start:r.start + len(r.candidate)] == r.candidate for r in rows)
    assert {r.candidate for r in rows if r.is_secret} == set(keys)
    hidden = {r.doc_id: r.text for r in secrets.redact(docs, scanned).collect()}
    assert len(hidden) == 33 and hidden[31] is None and not any(k in (t or "") for k in keys for t in hidden.values())
    assert "Order 123456789012345600" in hidden[0]
    assert secrets.scan(odd).count() == 0 and secrets.scan(empty).count() == 0
    assert secrets.redact(empty, secrets.scan(empty)).count() == 0


def test_keys_with_slashes_dotted_tokens_and_passwords_are_secrets(spark):
    rng = random.Random(12)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    make = lambda n: "".join(rng.choices(signs, k=n))
    # Made-up keys, tokens and passwords.
    slashed = [f"{make(12)}/{make(15)}/{make(11)}" for _ in range(20)]
    dotted = [f"eyJ{make(17)}.{make(30)}.{make(43)}" for _ in range(20)]
    short = [f"{make(4)}7!x{make(3)}" for _ in range(20)]
    texts = [f"AWS_SECRET_KEY={a}\nAuthorization: Bearer {b}\npassword: {c}\nSee /files/report-2024-final-version{i}.pdf, order 1234567890123456{i:02}."
             for i, (a, b, c) in enumerate(zip(slashed, dotted, short))]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    scanned = secrets.scan(docs).cache()
    assert {r.candidate for r in scanned.where("is_secret").collect()} == {*slashed, *dotted, *short}
    for r in secrets.redact(docs, scanned).collect():
        assert r.text == (f"AWS_SECRET_KEY=[secret]\nAuthorization: Bearer [secret]\npassword: [secret]\n"
                          f"See /files/report-2024-final-version{r.doc_id}.pdf, order 1234567890123456{r.doc_id:02}.")


def test_only_the_longest_snapshot_is_rendered(spark):
    # Made-up chat turns.
    chats = {1: ["a", "b"], 2: ["a", "b", "c"], 3: ["a", "b", "c"], 4: ["a", "x"], 5: ["b", "a"], 6: ["a"], 7: [None, "{text}"]}
    rows = [(c, i, "user", t, "extra") for c, turns in chats.items() for i, t in enumerate(turns)]
    rows += rows[:2] + [(None, 0, "user", "lost", "x"), (9, None, "user", "lost", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string")
    got = {r.conv_id: r.text for r in chat.render(frame, template="{role}:{text};").collect()}
    assert got == {2: "user:a;user:b;user:c;", 4: "user:a;user:x;", 5: "user:b;user:a;", 7: "user:;user:{text};"}
    assert chat.render(frame.limit(0)).count() == 0


def test_long_conversations_are_hashed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 4)
    # Made-up chat turns.
    rows = [(c, i, "user", f"t{i}") for c, n in ((1, 11), (2, 10), (3, 4)) for i in range(n)]
    parts = chat.render(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.part) for r in parts} == {(1, 0), (1, 1), (1, 2)}


