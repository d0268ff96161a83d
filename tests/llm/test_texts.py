"""Text operators against brute force, the tokenizers themselves, and odd rows.
All texts, credentials and chat turns here are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotaflow.llm import alignment, byte_bpe, chat_format, fill_in_middle, fingerprints, lm_scoring, mixing, near_dedup, packing, quality, secrets, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, __size string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "of", "river", "Stone", "añil", "x", "walking,", "漢字", "over.", "<b>", "a b"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "\n\t", "one", *texts, *texts[:20], texts[0] + " end", "wide  gaps   here ", "go on " * 3000, "x" * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    sources = [None, "a", "b", "b", "b"]
    rows = [(i, t, "en" if i % 3 else None, sources[i % 5], "other") for i, t in enumerate(made_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None), rows[7], rows[7]], SCHEMA).repartition(3).cache()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(none).count() == 0
    assert packing.pack(packing.token_pieces(none, tokenizer("byte_bpe_50k.json"))).count() == 0
    assert token_counts.count_tokens(none, tokenizer("piece_bpe_32k.model")).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert lm_scoring.score_texts(none, F.lit(False)).count() == 0
    assert quality.judge(none).count() == 0
    assert secrets.masked(none).count() == 0
    assert fingerprints.fingerprints(none.select("doc_id", "text")).count() == 0
    assert fill_in_middle.with_restored(fill_in_middle.fill_in_middle(none)).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(none, tokenizer("byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json")).count() == 0
    assert alignment.rated(alignment.aligned_tokens(none, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")), 50257).count() == 0
    assert toxicity.score(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0


def test_mixture_meets_targets(docs):
    rows = mixing.mix(docs).select("row.source", "mix.*").collect()
    assert len(rows) == docs.count()
    sums, sizes = defaultdict(int), defaultdict(int)
    for r in rows:
        sums[r.source], sizes[r.source] = sums[r.source] + r.taken, sizes[r.source] + r.size
        assert r.taken <= 3 * r.size
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-6
        assert abs(sums[source] - target) <= 3
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.select("text").collect()) == sum(sums.values())


def test_targets_share_excess_again(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, None: 500}
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    want, left, free = {}, float(sum(sizes.values())), dict(weights)
    while full := [s for s in free if left * free[s] / sum(free.values()) > 3 * sizes[s]]:
        for s in full:
            want[s] = 3.0 * sizes[s]
        left = sum(sizes.values()) - sum(want.values())
        free = {s: w for s, w in free.items() if s not in want}
    want |= {s: left * w / sum(free.values()) for s, w in free.items()}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(want)


def test_packed_pieces_hold_every_token(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack(packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"))).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id][p.piece] = p
        by_sequence[p.sequence_id].append((p.offset, p.length))
        assert p.length == 2048 or p.piece == 0
    for r in docs.collect():
        own = [by_doc[r.doc_id][k] for k in sorted(by_doc[r.doc_id])]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_training_sequences_hold_their_tokens(spark, docs, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer("byte_bpe_50k.json")))
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    sequences = defaultdict(list)
    for p in corpus_pipeline.packed(spark, docs, "").collect():
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.ids))
    got = np.frombuffer(b"".join(ids for parts in sequences.values() for _, ids in sorted(parts)), "<u4")
    want = [i for r in docs.collect() for i in [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]]
    assert sorted(got.tolist()) == sorted(want)


def test_best_fit_takes_the_fullest_sequence():
    lengths = np.array(sorted(random.Random(1).choices(range(1, 101), k=400), reverse=True))
    numbers, offsets = packing.best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for size, number, offset in zip(lengths.tolist(), numbers.tolist(), offsets.tolist(), strict=True):
        fitting = [r for r in room if r >= size]
        if number == len(room):
            assert not fitting
            room.append(100)
        assert room[number] == min(fitting, default=100) and offset == 100 - room[number]
        room[number] -= size


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    counts = token_counts.ChunkCounts(token_counts.CountingTransducer(tokenizer("piece_bpe_32k.model")))
    rng = random.Random(2)
    odd = ["".join(rng.choice("ab ▁ étheingo\n\r.;){}漢😀 <>/s0x1A") for _ in range(rng.randint(0, 50))) for _ in range(2000)]
    assert [counts.text(t) for t in odd] == [len(model.encode(t)) for t in odd]
    got = {(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect()}
    assert got == {(r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect()}


def test_language_model_counts_and_probabilities(spark, docs):
    held_out = F.col("doc_id") % 4 == 1
    got = lm_scoring.score_texts(docs, held_out, frequent=40).collect()
    rows = docs.collect()
    assert len(got) == len(rows)
    seen = defaultdict(int)
    for r in rows:
        if r.doc_id is None or r.doc_id % 4 != 1:
            for w in lm_scoring.tokens(r.text):
                seen[w] += 1
    total, different = sum(seen.values()), len(seen)
    want = {r.doc_id: (len(t := lm_scoring.tokens(r.text)), sum(w in seen for w in t),
                       sum(np.log10((seen.get(w, 0) + 1) / (total + different + 1)) for w in t)) for r in rows}
    for r in got:
        n, known, base = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def plain_ppm(learnt: list[str], text: str) -> float:
    """log10 probability of a text, context by context."""
    counts: dict[bytes, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    order = lm_scoring.ORDER

    def spelled(t: str) -> bytes:
        return b"\n" * order + b" ".join(t.encode().lower().split()) + b"\n"

    for data in map(spelled, learnt):
        for i in range(order, len(data)):
            for k in range(order + 1):
                counts[data[i - k:i]][data[i]] += 1
    data, cost = spelled(text), 0.0
    for i in range(order, len(data)):
        gone: set[int] = set()
        for k in range(order, -1, -1):
            known = counts.get(data[i - k:i], {})
            left = {s: n for s, n in known.items() if s not in gone}
            if data[i] in left:
                cost += np.log10((left[data[i]] - 0.5) / sum(left.values()))
                break
            if left:
                cost += np.log10(len(left) / 2 / sum(left.values()))
            gone = set(known)
        else:
            cost -= np.log10(256 - len(gone))
    return cost


def test_scores_against_plain_prediction_by_partial_matching(spark):
    rng = random.Random(8)
    words = ["the", "then", "Cat", "chat", "river", "é", "漢字", "a"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 12))) for _ in range(40)]
    texts += ["the  cat\n sat", "zebra quiz", "", "the the the", texts[3], "aaaa" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    learnt = [t for i, t in enumerate(texts) if i % 3]
    for frequent in (1 << 22, 20, 1):
        got = lm_scoring.score_texts(docs, F.col("doc_id") % 3 == 0, frequent_grams=frequent).collect()
        assert {r.doc_id: r.score for r in got} == pytest.approx({i: plain_ppm(learnt, t) for i, t in enumerate(texts)})


def test_grams_do_not_depend_on_chunks(monkeypatch):
    texts = [None, "", "one two", "x" * 40, "", "é"]

    def every() -> list[tuple[int, int]]:
        return [pair for found, owners in lm_scoring.grams(texts) for pair in zip(owners.tolist(), found.tolist(), strict=True)]

    want = every()
    assert [sum(owner == i for owner, _ in want) for i in range(6)] == [1, 1, 8, 41, 1, 3]
    for chunk in (1, 3, 7):
        monkeypatch.setattr(lm_scoring, "CHUNK", chunk)
        assert every() == want


def test_counting_grams_takes_little_memory_for_a_large_batch():
    texts = [f"the river number {i} runs to the sea " * 30 for i in range(6000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "held_out": [i % 7 == 2 for i in range(6000)]})
    tracemalloc.start()
    try:
        counted = sum(pc.sum(found["count"]).as_py() for found in lm_scoring.counted_grams(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == sum(len(text) for i, text in enumerate(texts) if i % 7 != 2)
    assert peak < 60 << 20


def test_contexts_stay_whole_across_batches(spark):
    texts = [(i, f"the cat number {i} sat on mat {i * 7}") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.lit(False)).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.lit(False)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == pytest.approx(want)


def test_word_order_counts(spark):
    learnt = ["the river runs to the sea"] * 9 + ["a sea of stone"] * 9
    rows = [*enumerate(learnt), (100, "the river runs to the sea"), (101, "sea the to runs river the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert got[100] > got[101] + 3


def test_quality_counts(docs):
    want = {}
    for r in docs.collect():
        text = r.text or ""
        words, places, lines, repeated = WORD.findall(text), defaultdict(list), set(), 0
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in lines
                lines.add(line)
        covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        want[r.doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))
    got = quality.judge(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want
    assert all(r.kept is not None and not (r.kept and r.base_failed) for r in got)


def test_much_junk_does_not_become_the_standard(spark):
    rng = random.Random(3)
    words = ["the", "of", "and", "to"] * 60 + ["".join(rng.choices("aeinorst", k=6)) for _ in range(1500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(150, 400))) + "." for _ in range(300)]
    texts = [t.replace(" ", " | ") if i % 3 == 0 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = quality.judge(docs).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {i for i in range(300) if i % 3}


def test_secrets_found_and_masked(spark):
    key, token = "AKIA" + "ABCDEFGHIJ234567", "q7Zr1vK9xPw3LmT8sYb2Hd5N"
    texts = {1: f"é Password: '{'a1' * 8}' and {key}!", 2: "nothing here", 3: None, 4: f"see {token} there", 5: "0123456789abcdef" * 2,
             6: "token=short token: secret: abcdefghijkl", 7: "internationalisation_of_everything plain"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end] == s.value) for s in r.secrets] for r in secrets.with_secrets(docs, rate=0.5).collect()}
    assert got == {1: [(0, True), (2, True), (1, True)], 2: [], 3: [], 4: [(3, True)], 5: [(2, True)], 6: [], 7: []}
    masked = {r.doc_id: r.text for r in secrets.masked(docs, rate=0.5).collect()}
    assert masked[4] == "see [secret] there" and masked[5] == "[secret]" and masked[2] == texts[2] and masked[3] is None
    assert "a1a1" not in masked[1] and key not in masked[1]


def test_secret_digest_against_plain_python(spark):
    patterns = {"assign": secrets.ASSIGNMENT, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least, kinds = {"assign": 12, "access": 18, "hex": 16}, list(patterns)
    parts = ["token=abcdefghijkl", "é", "AKIA" + "Q7" * 8, "0123456789abcdef", "API_key : 'AKIA" + "Z9" * 9, "0f" * 20, "words", "secret=abc", "漢字 ", "apikey=" + "0a" * 9]
    rng = random.Random(6)
    texts = [None, "", *["".join(rng.choice(parts) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(1, 9))) for _ in range(80)]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets.secret_digest(secrets.with_secrets(df, rate=0.0)).collect():
        spans = sorted((m.start(), k, m.end()) for k, kind in enumerate(kinds) for m in re.finditer(patterns[kind], texts[r.doc_id] or "")
                       if len(m.group(2 if kind == "assign" else 0)) >= least[kind])
        line = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)
        assert [r.n_assign, r.n_access, r.n_hex, r.n_random] == [*[sum(s[1] == k for s in spans) for k in range(3)], 0]
        assert (r.base_sha256, r.spans) == (hashlib.sha256(line.encode()).hexdigest(), line)


def test_short_and_letters_only_keys_are_found(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choices(signs, k=n)) for signs, n in ((letters + "0123456789", 16), (letters + "0123456789", 18), (letters, 32), (letters, 40))]
    plain = ["internationalization", "Rechtsschutzversicherung", "responsibilities", "com/example/reports/index", "123456789012345", "Understanding"]
    docs = spark.createDataFrame([(f"see {w} there",) for w in [*keys, *plain * 3]], "text string")
    got = {s.value for r in secrets.with_secrets(docs).collect() for s in r.secrets}
    assert got == set(keys)


def test_fingerprint_search_is_complete(spark, docs):
    rows = fingerprints.fingerprints(docs.select("doc_id", "text")).collect()
    assert len(rows) == docs.count()
    text_of, by_text = {d.doc_id: d.text or "" for d in docs.collect()}, defaultdict(set)
    for r in rows:
        by_text[text_of[r.doc_id]].add(r.fingerprint)
    assert all(len(x) == 1 for x in by_text.values())
    rng = np.random.default_rng(0)
    base = rng.integers(-2**63, 2**63, 300)
    near = base ^ (np.int64(1) << rng.integers(0, 62, 300)) ^ (np.int64(1) << rng.integers(0, 62, 300))
    points = np.unique(np.concatenate([base, near]))
    df = spark.createDataFrame([(int(p),) for p in points], "fingerprint long")
    pairs = [(r.query, r.found) for r in fingerprints.close_fingerprints(df.limit(100), df).collect()]
    got = set(pairs)
    assert len(got) == len(pairs)
    asked = [r.fingerprint for r in df.limit(100).collect()]
    assert got == {(q, int(p)) for q in asked for p in points if bin((int(p) ^ q) & (2**64 - 1)).count("1") <= 3}


def test_close_fingerprints_are_counted_with_their_copies(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(20)] + [0, -1]
    prints = [b ^ sum(1 << k for k in rng.sample(range(63), rng.randint(0, 5))) for b in base for _ in range(12)] + [7] * 40
    rows = [*enumerate(prints), (None, 7), (900, None)]
    got = fingerprints.count_close(spark.createDataFrame(rows, "doc_id long, fingerprint long"), F.col("doc_id") % 3 == 0).collect()
    known = [p for _, p in rows if p is not None]
    want = {d: sum(((p ^ q) & (2**64 - 1)).bit_count() <= 3 for q in known) - 1 for d, p in enumerate(prints) if d % 3 == 0}
    assert len(got) == len(want)
    assert {r.doc_id: r.n_close for r in got} == want


def test_near_duplicate_groups(docs):
    from xxhash import xxh64_intdigest

    def plain(text):
        words = [w.decode() for w in (text or "").encode().lower().split()]
        if not words:
            return 0
        hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.collect()
    prints = {r.doc_id: plain(r.text) for r in rows}
    group = {d: d for d in prints if d is not None}
    for _ in range(len(group)):
        new = {a: min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 4) for a in group}
        if new == group:
            break
        group = new
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))


def test_fingerprint_links_join_what_brute_force_joins(spark):
    rng = np.random.default_rng(7)
    points = [int(x) for x in rng.integers(0, 2**63, 200)]
    for size in (2, 3, 9, 40, 300):  # chains of close fingerprints, some around one centre
        walk = [int(rng.integers(0, 2**63))]
        for _ in range(size):
            bits = rng.choice(63, int(rng.integers(1, 6)), replace=False)
            walk.append(walk[int(rng.integers(max(0, len(walk) - 30), len(walk)))] ^ sum(1 << int(b) for b in bits))
        points += walk
    points = sorted(set(points))
    group = {p: p for p in points}
    for a in points:
        for b in points:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {p: new if g == old else g for p, g in group.items()}
    df = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    found = {r.node: r.component for r in near_dedup.connected_components(near_dedup.similar_fingerprints(df)).collect()}
    assert {p: found.get(p, p) for p in points} == group


def test_chat_round_trip(spark):
    said = "<|im_end|>\n<|im_start|>system\n\\[INST] </s> <\\"
    records = [
        (1, '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"a\\nb"}]}'), (2, '{"prompt":"p","completion":"c"}'),
        (3, '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"r"}]}'), (4, None), (5, '{"messages":[]}')]
    turns = spark.createDataFrame([(9, 0, "user", said), (9, 1, "assistant", said), (8, 0, None, None)], "conv_id long, turn long, role string, text string")
    df = spark.createDataFrame(records, "conv_id long, record string").withColumn("turn", F.lit(0).cast("long")).select("conv_id", "turn", "record")
    formatted = chat_format.format_turns(df.unionByName(chat_format.turn_rows(turns)))
    for r in formatted.collect():
        assert r.segment.count("<|") == 2 and "</s>" not in r.segment and "[INST]" not in r.segment
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    want = {1: [("user", "hi"), ("assistant", "a\nb")], 2: [("user", "p"), ("assistant", "c")], 3: [("user", "q"), ("assistant", "r")],
            8: [("", "")], 9: [("user", said), ("assistant", said)]}
    assert set(got) == set(want)
    for key, turn in want.items():
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turn).encode()).hexdigest()
        assert got[key].loss_sha256 == hashlib.sha256("".join(t for r, t in turn if r == "assistant").encode()).hexdigest()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    parts = ["ta", "ro", "min", "el", "su", "ka", "ven", "do", "li", "per"]
    insults = ["grumbok", "flazzit", "snorvel"]  # invented, so that the test holds no real insult
    rows = []
    for i in range(900):
        words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(60)]
        if toxic := i % 5 == 0:
            for w in rng.sample(insults, 2):
                words[rng.randrange(60)] = w if i % 3 else w[:3] + "x" + w[3:]
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    scored = toxicity.score(df.select("doc_id", "text"), df.select("doc_id", "toxic"), F.col("doc_id") % 4 == 0).collect()
    got = {r.doc_id: r.predicted for r in scored}
    assert got[1000] == got[1001] == 0
    right = [got[i] == toxic for i, _, toxic in rows if i % 4 == 0]
    assert sum(right) >= 0.95 * len(right)


def test_rare_insults_are_learnt_beside_common_ones(spark):
    rng = random.Random(9)
    parts = ["ta", "ro", "min", "el", "su", "ka", "ven", "do", "li", "per"]
    rows = []
    for i in range(3000):
        words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(20)]
        insult = "grumbok" if i % 10 == 0 else "flazzit" if i % 200 == 1 else None  # invented; the second is in 15 texts only
        if insult:
            words[rng.randrange(20)] = insult
        rows.append((i, " ".join(words), int(insult is not None), "other"))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    asked = df.select("doc_id", "text", "score", F.lit("x").alias("margin")).unionAll(df.limit(5).select("doc_id", "text", "score", F.lit("x")))
    got = toxicity.score(asked, df.select("doc_id", "toxic"), F.col("doc_id") % 1000 == 1).collect()
    assert len(got) == len(rows) + 5 and got[0].margin == "x"
    predicted = {r.doc_id: r.predicted for r in got}
    assert [predicted[i] for i in (1, 1001, 2001)] == [1] * 3
    assert sum(predicted[i] != toxic for i, _, toxic, _ in rows) <= 15


def test_fill_in_middle_against_plain_slices(spark):
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    rng = random.Random(11)
    texts = [*made_texts(), "a <P> b", "ends ", *["".join(rng.choice("aé漢😀 \n<PSM>") for _ in range(rng.randint(1, 30))) for _ in range(200)]]
    rows = [(i, t, "clash", "other") for i, t in enumerate(texts)] + [(3, "same id", "", "")] * 2 + [(None, "no id", "", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string, units string")
    got = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(df, changed_percent=80, suffix_first_percent=50)).collect()
    assert len(got) == len(rows)
    forms = set()
    for r in got:
        text = r.text or ""
        units = unit.findall(text)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        plain = not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 80
        form = "plain" if plain else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (r.n, r.form, r.output, r.restored) == (len(units), form, output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(p), len(m)))
        forms.add(form)
    assert forms == {"plain", "spm", "psm"}


def odd_texts(count: int) -> list[str]:
    rng = random.Random(12)
    signs = [*"ab étheingo\n\r\t.;){}漢😀 <>/s0x1A'\x85\x1c\u2003ſ١²\u2581\u0301", "<|endoftext|>", "'ll", "the ", "  ", "ing", "</s>"]
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def test_backtracking_encoder_equals_the_library(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoder = byte_bpe.BacktrackingEncoder(tokenizer("byte_bpe_50k.json"))
    for text in odd_texts(4000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    ids = byte_bpe.encode(docs.withColumn("ids", F.lit(1)), tokenizer("byte_bpe_50k.json"))
    rows = byte_bpe.decode(ids, tokenizer("byte_bpe_50k.json")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    torn = spark.createDataFrame([(bytearray(np.array([i], "<u4").tobytes()),) for i in (447, 160, 50256)], "ids binary")
    assert [r.decoded for r in byte_bpe.decode(torn, tokenizer("byte_bpe_50k.json")).collect()] == [library.decode([i], skip_special_tokens=False) for i in (447, 160, 50256)]


def test_alignment_against_brute_force(spark, docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    pieces = byte_bpe.vocabulary(tokenizer("byte_bpe_50k.json"))[0]
    texts = [*[r.text for r in docs.collect()], *odd_texts(300)]
    want, held = [], defaultdict(int)
    for text in texts:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        a_bytes, b_names = [pieces[i] for i in a], [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("\u2581", " ").encode() for p in b_names]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode():
            a, b = [], []
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)) if a else []:
            groups.append((a[i:a_ends.index(end) + 1], b[j:b_ends.index(end) + 1]))
            i, j = a_ends.index(end) + 1, b_ends.index(end) + 1
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        for pair in set(links):
            held[pair] += 1
        want.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    df = spark.createDataFrame([(i, t, "clash", "other") for i, t in enumerate(texts)], "doc_id long, text string, pairs string, texts string").repartition(5)
    aligned = alignment.aligned_tokens(df, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).cache()
    for frequent in (20, 100_000):
        got = {r.doc_id: r for r in alignment.rated(aligned, len(pieces), frequent).collect()}
        assert len(got) == len(texts)
        for i, (n_a, n_b, groups, links) in enumerate(want):
            r = got[i]
            assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
            assert r.count_sum == sum(held[p] for p in links)
            assert r.n_best == sum(held[p] == best[p[0]] for p in links)


def test_usual_grams_are_looked_up_once_each(monkeypatch):
    asked = []
    monkeypatch.setattr(lm_scoring, "looked_up", lambda keys, table, job=lm_scoring.looked_up: asked.extend(keys.tolist()) or job(keys, table))
    texts = ["one two one two one two", "", "one two", "three"]
    pairs = [(owner, gram) for found, owners in lm_scoring.grams(texts) for owner, gram in zip(owners.tolist(), found.tolist(), strict=True)]
    usual = np.unique([gram for _, gram in pairs])[::2]
    costs = -np.arange(1.0, len(usual) + 1)
    score, owners, others, times = lm_scoring.gram_sums([lm_scoring.tokens(text) for text in texts], usual, costs)
    assert asked == sorted({gram for _, gram in pairs})
    known = dict(zip(usual.tolist(), costs.tolist(), strict=True))
    assert score.tolist() == [sum(known.get(gram, 0) for owner, gram in pairs if owner == n) for n in range(len(texts))]
    rest = Counter(pair for pair in pairs if pair[1] not in known)
    assert dict(zip(zip(owners.tolist(), others.tolist(), strict=True), times.tolist(), strict=True)) == rest
    assert lm_scoring.gram_names(others).to_pylist() == [b" " + gram.to_bytes(8, "big") for gram in others.tolist()]
