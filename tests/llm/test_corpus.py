"""The corpus operators against brute force, exact round trips and held-out rows.
All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcast.llm import (archives, bpe, components, language_id, mixing, quality_model, quality_rules, sharding, simhash,
                           vector_search)

ODD = [None, "", " \t\n ", "a", "a a a a a a a", "é\x85ß x", "x " * 30_000, "one two three four", "one two three four"]
WORD = r"[^\x20\x09-\x0D]+"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text, lang, source), with columns whose names the operators also use."""
    def make(rows):
        rows = [(*r, *(None,) * (4 - len(r)), 7, "x") for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, root string")

    return make


# ---------------------------------------------------------------- near-duplicates


def reachable(codes, ids, bits):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if bin((codes[i] ^ codes[j]) & (1 << 64) - 1).count("1") <= bits:
                root[max(find(i), find(j))] = min(find(i), find(j))
    least = {}
    for i in range(len(codes)):
        least[find(i)] = min(least.get(find(i), 1 << 62), ids[i])
    return {ids[i]: least[find(i)] for i in range(len(codes))}


def test_near_duplicates_equal_brute_force(docs_of):
    rng = random.Random(1)
    texts = ODD + [words(rng, "abcdef", 60) for _ in range(40)]
    for t in texts[-40:-20]:
        changed = t.split()
        changed[rng.randrange(60)] = "new"
        texts += [t.upper(), " ".join(changed)]
    ids = rng.sample(range(1000), len(texts))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs_of(list(zip(ids, texts)))).collect()}
    codes = [simhash.fingerprint(t) for t in texts]
    assert {k: v[1] for k, v in got.items()} == reachable(codes, ids, simhash.MAX_BITS)
    assert {k: v[0] for k, v in got.items()} == dict(zip(ids, codes))


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "The cat  sat on\nthe mat the cat sat on"
    w = text.lower().split()
    shingles = [(" ".join(w[i:i + 4]),) for i in range(len(w) - 3)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) & (1 << 64) - 1 == want


@pytest.mark.parametrize("count", [1, 2, 17, 700])
def test_gray_index_finds_every_link(count):
    rng = np.random.default_rng(count)
    codes = rng.integers(0, 1 << 63, count, dtype=np.uint64)
    codes[count // 2:] = codes[:count - count // 2] ^ (np.uint64(1) << rng.integers(0, 64, count - count // 2, dtype=np.uint64))
    found = {tuple(sorted(p)) for i, j in simhash.GrayIndex(codes).links(4) for p in zip(i.tolist(), j.tolist())}
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    assert found == {(i, j) for i, j in np.argwhere(near).tolist() if i < j}


def test_large_groups_are_split_without_losing_links(docs_of, monkeypatch):
    monkeypatch.setattr(simhash, "INDEX_ROWS", 8)
    rng = random.Random(4)
    texts = [words(rng, "ab", 40) for _ in range(12)]
    texts += [t + " " + str(i) for t in texts for i in range(6)]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs_of(list(enumerate(texts)))).collect()}
    assert got == reachable([simhash.fingerprint(t) for t in texts], list(range(len(texts))), simhash.MAX_BITS)


def test_one_document_of_each_group_stays(docs_of):
    rows = [(3, "same words in this text"), (1, "Same words in this text"), (None, "p q r s"), (None, "w x y z"), (5, "else " * 9), (5, "else " * 9)]
    kept = simhash.without_copies(docs_of(rows))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, "Same words in this text"), (5, "else " * 9), (None, "p q r s"), (None, "w x y z")], key=str)
    assert kept.columns == docs_of(rows).columns
    assert simhash.without_copies(docs_of(rows).limit(0)).count() == 0


def test_different_texts_of_one_doc_id_stay(docs_of):
    rows = [(5, "first words of a text"), (5, "other things are said here"), (5, "Other things are said here"), (7, "first words of a text")]
    kept = [(r.doc_id, r.text.lower()) for r in simhash.without_copies(docs_of(rows)).collect()]
    assert sorted(kept) == [(5, "first words of a text"), (5, "other things are said here")]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


# ---------------------------------------------------------------- quality rules


def counts_of(text):
    w = re.findall(WORD, text or "")
    seen = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    inside = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), len(lines))


def test_counts_equal_brute_force(docs_of):
    rng = random.Random(2)
    texts = ODD + ["\n".join(rng.choice(["a b", "a  b", "# c", "", " "]) for _ in range(rng.randint(1, 20))) for _ in range(60)]
    got = {r.doc_id: tuple(r._counts) for r in quality_rules.with_counts(docs_of(list(enumerate(texts)))).collect()}
    assert got == {i: counts_of(t) for i, t in enumerate(texts)}


def test_ranges_follow_the_group(docs_of):
    rng = random.Random(3)
    plain = [(i, words(rng, "abcdefgh", 80), "en", "a") for i in range(300)]
    marked = [(1000 + i, " ".join("#" + w for w in words(rng, "abcdefgh", 80).split()), "en", "b") for i in range(300)]
    strange = [(2000, marked[0][1], "en", "a"), (2001, None, None, None), (2002, plain[0][1], None, None)]
    judged = {r.doc_id: r.kept for r in quality_rules.judge(docs_of(plain + marked + strange)).collect()}
    assert len(judged) == 603
    assert sum(judged[i] for i, *_ in plain) >= 295 and sum(judged[i] for i, *_ in marked) >= 295
    assert not judged[2000] and not judged[2001]
    assert quality_rules.judge(docs_of(plain).limit(0)).count() == 0


def test_limits_come_from_the_rates_of_the_group(docs_of):
    rng = random.Random(20)

    def text(marks, n=100):
        return " ".join(["#" + w if i < marks else w for i, w in enumerate(words(rng, "abcdefgh", n).split())])

    rows = [(1000 * g + i, text(rng.randint(g, g + 1)), "en", f"s{g}") for g in (0, 5, 12) for i in range(300)]
    tried = [(50_000 + 100 * g + marks, text(marks), "en", f"s{g}") for g in (0, 5, 12) for marks in range(0, 60, 3)]
    judged = {r.doc_id: r.kept for r in quality_rules.judge(docs_of(rows + tried)).collect()}
    assert all(judged[i] for i, *_ in rows)
    most = [max(m for m in range(0, 60, 3) if judged[50_000 + 100 * g + m]) for g in (0, 5, 12)]
    assert most[0] < most[1] < most[2] < 57


# ---------------------------------------------------------------- mixing


def shared_out(sizes, share, most):
    """Targets by sharing the excess again and again."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        unit = (total - sum(full.values())) / (sum(rest.values()) or 1)
        over = {s: most * sizes[s] for s, w in rest.items() if unit * w > most * sizes[s]}
        if not over:
            return full | {s: unit * w for s, w in rest.items()}
        full |= over


def test_mix_meets_its_targets(docs_of):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.2) * 5)), None, rng.choice(["a", "b", "B", "é", None, "c"])) for i in range(3000)]
    rows += [(i, None, None, "empty") for i in range(5)]
    sized = docs_of(rows).drop("size").withColumn("size", F.coalesce(F.size(F.split("text", " ")), F.lit(0)).cast("long"))
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = mixing.source_targets(sized)
    want = shared_out(sizes, 1.5, 2)
    assert {r.source: pytest.approx(r.target) for r in targets.collect()} == want
    taken = defaultdict(int)
    for r in mixing.with_copies(sized, targets).collect():
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    largest = max(len((t or "").split()) for _, t, *_ in rows)
    assert all(abs(taken[s] - want[s]) <= 0.03 * want[s] + largest for s in want)
    mixed = [sorted((r.doc_id, r.text) for r in mixing.mix(docs_of(rows[:300]).repartition(n)).collect() if r.text) for n in (1, 5)]
    assert mixed[0] == mixed[1]


def test_mix_of_nothing(docs_of):
    assert mixing.mix(docs_of([(1, "a", None, None)]).limit(0)).count() == 0
    assert mixing.mix(docs_of([(1, None), (1, "")])).count() == 0


# ---------------------------------------------------------------- sharding


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_have_near_equal_bytes(spark, shards):
    rng = random.Random(6)
    rows = [(i if i % 9 else 0, rng.choice(["hot", "hot", "hot", "b", None]), rng.randint(1, 400)) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = sharding.with_slots(sharding.shards(docs, {"source": sharding.text_position("source"), "length": F.log2("size")}, shards)).collect()
    by_shard = defaultdict(list)
    for r in out:
        by_shard[r.shard].append(r)
    assert len(out) == 5000 and sorted(by_shard) == list(range(shards))
    share = sum(r[2] for r in rows) / shards
    hot = sum(r[2] for r in rows if not r[0])  # rows of one doc_id cannot be told apart by the hash
    assert all(abs(sum(r["size"] for r in g) - share) <= max(0.02 * share, hot * (shards > 1)) for g in by_shard.values())
    assert all(sorted(r.slot for r in g) == list(range(len(g))) for g in by_shard.values())


def test_texts_with_a_common_beginning_are_split(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit(100).cast("long").alias("size"),
                                   F.when(F.col("id") % 2 == 0, "https://a").otherwise("https://b").alias("source"))
    out = sharding.shards(docs, {"source": sharding.text_position("source"), "length": F.log2("size")}, 2)
    assert sorted(tuple(r) for r in out.groupBy("shard", "source").count().collect()) == [(0, "https://a", 200), (1, "https://b", 200)]


def test_no_rows_to_shard(spark):
    none = spark.createDataFrame([], "doc_id long, size long")
    assert sharding.with_slots(sharding.shards(none, {"length": F.log2("size")}, 8)).count() == 0


# ---------------------------------------------------------------- languages


def test_languages_of_held_out_texts(docs_of):
    rng = random.Random(7)
    letters = {"aa": "abcdefg", "bb": "hijklmno", "cc": "éàçùdfg"}
    rows = [(i, words(rng, letters[lang], 30), lang) for i, lang in enumerate(list(letters) * 60)]
    model = language_id.learn(docs_of(rows[:150] + [(900, None, "aa"), (901, "x", None)]))
    tested = rows[150:] + [(901, None), (902, "123 !?"), (905, "\U0001F600\U0001F680 \U0010FFFD"), (903, "中文字" * 40), (904, rows[0][1] * 50)]
    found = {r.doc_id: r for r in language_id.identify(docs_of(tested), model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected and found[i].score > 0.9 for i, _, lang in rows[150:])
    assert all(found[i].lang_pred == "und" for i in (901, 902, 905))
    assert found[903].rejected and not found[904].rejected
    assert language_id.identify(docs_of(tested), language_id.learn(docs_of(tested).limit(0))).where("lang_pred != 'und'").count() == 0


def test_probabilities_add_up(docs_of):
    model = language_id.train(docs_of([(1, "abcab cab", "x"), (2, "bbb a", "y")]).select("lang", "text"))
    context = int(language_id.grams("ab")[2]) & (1 << 48) - 1
    following = (np.uint64(context) << np.uint64(16)) | np.arange(1 << 16, dtype=np.uint64)
    assert np.exp(language_id._log_probability(model, following, 4).astype(float)).sum(axis=0) == pytest.approx([1, 1], abs=1e-3)


def test_many_languages_keep_all_their_ngrams(docs_of):
    rng = random.Random(14)
    rows = [(i, "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(100)), f"l{i:03}") for i in range(600)]
    model = language_id.learn(docs_of(rows))
    assert len(model["languages"]) == 600 and len(model["passes"]) > 1
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs_of([(i, t[20:70]) for i, t, _ in rows[::40]]), model).collect()}
    assert found == {i: lang for i, _, lang in rows[::40]}


def test_rejection_limit_covers_all_labelled_texts(spark, docs_of):
    model = language_id.train(docs_of([(1, "abcab cab", "x"), (2, "bbb a", "y")]).select("lang", "text"))
    for strange in ("mnop qrst", "uvw xyz", "klm nop", "rst uvw", "pqr stu"):
        text = F.when(F.col("id") % 100 == 0, strange).otherwise("abcab cab")
        limit = language_id.calibrated(model, spark.range(20_000).select(F.lit("x").alias("lang"), text.alias("text")))["limit"]
        assert limit == pytest.approx(1.5 * max(3, language_id.classify(model, strange)[2])) and limit > 4.5


def test_passes_add_up_to_the_whole_model(docs_of, monkeypatch):
    rng = random.Random(15)
    rows = [(i, words(rng, letters, 40), lang) for i in range(20) for lang, letters in (("x", "abcdefgh"), ("y", "efghijk"), ("z", "ab"))]
    tested = docs_of([(i, t) for i, (_, t, _) in enumerate(rows)] + [(900, None), (901, "12"), (902, "new words"), (903, "new words")])
    whole = language_id.learn(docs_of(rows))
    monkeypatch.setattr(language_id, "PASS_GRAMS", 500)
    parts = language_id.learn(docs_of(rows))
    assert "levels" in whole and len(parts["passes"]) > 3
    want, got = ({r.doc_id: r for r in language_id.identify(tested, m).collect()} for m in (whole, parts))
    assert len(got) == len(want) == 64
    for i, r in want.items():
        assert (got[i].lang_pred, got[i].rejected) == (r.lang_pred, r.rejected) and got[i].score == pytest.approx(r.score, abs=1e-3)


# ---------------------------------------------------------------- classifiers


def test_quality_without_bad_labels(docs_of, spark):
    rng = random.Random(10)
    good = [(i, words(rng, "abcdefgh", 60) + ".") for i in range(600)]
    bad = [(1000 + i, words(rng, "ABCDEFGH", 60).replace(" ", "!! ")) for i in range(200)]
    trusted = spark.createDataFrame([(i,) for i in range(300)], "doc_id long")
    model = quality_model.learn(docs_of(good + bad), trusted)
    assert abs(model["prior"] - 0.75) < 0.1
    found = {r.doc_id: r.score for r in quality_model.scored(docs_of(good[300:] + bad + [(5000, None)]), model).collect()}
    assert np.mean([found[i] >= 0.7 for i, _ in good[300:]]) > 0.95 and np.mean([found[i] < 0.7 for i, _ in bad]) > 0.95
    assert 0 <= found[5000] <= 1


def test_quality_scale_and_prior_come_from_all_texts(docs_of, spark, monkeypatch):
    monkeypatch.setattr(quality_model, "FITTED_TEXTS", 60)
    rng = random.Random(16)
    rows = [(i, words(rng, "abcdefgh", 40) + ".") for i in range(400)] + [(1000 + i, words(rng, "ABCDEFGH", 40)) for i in range(400)]
    model = quality_model.learn(docs_of(rows), spark.range(300).select(F.col("id").alias("doc_id")))
    x = np.stack([quality_model.features(t) for _, t in rows])
    assert model["centre"][:-1] == pytest.approx(x.mean(axis=0)[:-1]) and model["scale"][:-1] == pytest.approx(x.std(axis=0)[:-1] + 0.01, abs=1e-6)
    assert abs(model["prior"] - 0.5) < 0.1  # the cut-offs come from 60 good texts


# ---------------------------------------------------------------- tokens


@pytest.fixture(scope="module")
def codec():
    with open(TOKENIZER, encoding="utf-8") as f:
        return bpe.Codec(f.read())


def test_tokens_equal_the_library(codec):
    rng = random.Random(11)
    library = Tokenizer.from_file(TOKENIZER)
    texts = ODD + ["a" * 5000, "the" * 3000, "".join(rng.choices("thean", k=9000)), "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
                   "don't WE'LL 1/2 ½ ª", "ΟΔΟΣ İI é", "a\x1cb\x85c", "\U0001F600" * 40, ".!?" * 900]
    texts += ["".join(rng.choices("abé ü'.,#1 \n\t\xa0ßÀ中", k=200)) for _ in range(200)]
    for text in texts:
        want = library.encode(text or "", add_special_tokens=False).ids
        packed = codec.encode(text)
        assert list(memoryview(packed).cast("I")) == want, text
        assert "".join(codec.decode(packed)) == library.decode(want, skip_special_tokens=False)


def test_round_trip_keeps_rows(docs_of):
    out = {r.doc_id: r for r in bpe.round_trip(docs_of([(1, None), (2, "Hello there")]), TOKENIZER).collect()}
    assert out[1].token_ids == [] and out[1].decoded == "" and out[2].decoded == "hello</w> there</w>"


# ---------------------------------------------------------------- search


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    rows = [(i, [int(x) for x in rng.integers(-9, 10, 6) * (1 + 20 * (i % 7 == 0))]) for i in range(400)]
    rows += [(500 + i, rows[3][1]) for i in range(30)] + [(600, None), (None, [1] * 6), (601, [0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    valid = [(i, np.array(v)) for i, v in rows if i is not None and v is not None]
    for i, v in valid:
        if i % 20 == 0:
            assert got[i] == sorted(((j, int(v @ u)) for j, u in valid if j != i), key=lambda x: (-x[1], x[0]))[:5]
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_components_that_are_not_finite_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 0.0]), (3, [None, 1.0]), (4, None), (5, [float("inf"), 0.0])]
    out = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", vector_search.scaled("e").alias("v")).collect()
    assert {r.vec_id: r.v for r in out} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}


# ---------------------------------------------------------------- archives


def arc(version, records):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL ... Archive-length"}[version]
    about = f"{version} 0 archive\n{fields}\n".encode()
    more = b" 200 - - 0 a.arc" if version == 2 else b""
    out = b"filedesc://a.arc 0.0.0.0 20010101 text/plain" + more + b" %d\n" % len(about) + about
    for url, date, block in records:
        out += b"\n" + url + b" 192.0.2.1 " + date + b" text/html" + more + b" %d\n" % len(block) + block + b"\n"
    return out


def test_archives_are_converted(spark):
    def page(number, body):
        return b"HTTP/1.0 200 OK\r\nX-Page-Number: %d\r\nContent-Length: %d\r\n\r\n" % (number, len(body)) + body

    large, latin = b"<p>\r\n\r\nWARC/1.1\r\n" * 90, b"\xff\xfe caf\xe9"
    files = [arc(1, [(b"http://a.example/x y", b"20010203040506", page(1, large)), (b"http://b.example/", b"20010203", page(2, latin))]),
             arc(2, [(b"http://c.example/", b"20020203040506", page(9, large)), (b"http://d.example/", b"20020203040506", page(3, b"")), (b"dns:e.example", b"20020203040506", b"192.0.2.9")])]
    content = spark.createDataFrame([(f"f{i}", bytearray(f)) for i, f in enumerate(files)], "path string, content binary")
    folder = archives.convert(content)
    read = {r.url: r for r in archives.with_referred_pages(archives.read_warc(spark, folder)).collect()}
    assert len(read) == 5
    first, last = read["http://a.example/x y"], read["http://c.example/"]
    assert (first.record_type, first.refers_to, first.payload_bytes, first.date) == ("revisit", 9, len(large), "2001-02-03T04:05:06Z")
    assert (last.record_type, last.payload_digest) == ("response", first.payload_digest)
    assert read["http://b.example/"].payload_bytes == len(latin) and read["http://d.example/"].payload_bytes == 0
    assert read["dns:e.example"].record_type == "resource" and read["dns:e.example"].page is None


def test_sizes_that_records_do_not_declare(spark):
    body = b"<p>same</p>" * 200
    bare, wrong = b"HTTP/1.0 200 OK\r\n\r\n" + body, b"HTTP/1.0 200 OK\r\nContent-Length: 5\r\n\r\n" + body
    blocks = {b"http://a.example/": bare, b"http://b.example/": wrong, b"http://z.example/": bare, b"ftp://a.example/": body, b"dns:a.example": b""}
    content = spark.createDataFrame([("f", bytearray(arc(1, [(url, b"2001", block) for url, block in blocks.items()])))], "path string, content binary")
    read = archives.with_referred_pages(archives.read_warc(spark, archives.convert(content))).collect()
    assert {(r.url, r.record_type, r.payload_bytes) for r in read} == {
        ("http://a.example/", "revisit", len(body)), ("http://b.example/", "revisit", len(body)), ("http://z.example/", "response", len(body)),
        ("ftp://a.example/", "revisit", len(body)), ("dns:a.example", "resource", 0)}


def test_damaged_archives_are_refused():
    good = arc(1, [(b"http://a.example/", b"20010203040506", b"0123456789")])
    assert [r["block"] for r in archives.arc_records(good)] == [b"0123456789"]
    for damaged in (good[:-5], good.replace(b"\n1 0 ", b"\n7 0 "), good + b"\nno header\n"):
        with pytest.raises(archives.BadArchive):
            list(archives.arc_records(damaged))


def test_held_out_rows_follow_the_checksum(spark):
    from fleetcast.llm.queries import fold

    got = spark.range(50).select(F.col("id").alias("doc_id")).withColumn("f", fold(5)).collect()
    assert all(r.f == zlib.crc32(str(r.doc_id).encode()) % 5 for r in got)
