"""Each operator against a brute-force version, on small made-up texts with odd rows."""

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfprice.llm import (
    byte_bpe, hidden_markov, line_dedup, multiset_hash, packing, quality, repeated_text, simhash, vector_search,
)
from shelfprice.llm.frames import likely_in

DRAW = random.Random(4)
WORDS = ["".join(DRAW.choices("abcdeé", k=DRAW.randrange(1, 9))) for _ in range(300)]


def prose(words: int) -> str:
    return "".join(DRAW.choice(WORDS) + DRAW.choice([" ", " ", " ", ", ", ". ", ".\n"]) for _ in range(words))


def odd_texts() -> dict[int, str | None]:
    long = prose(400)
    texts = [prose(n) for n in range(1, 200, 9)] + [long, long, long[:1500] + prose(60), "x" + long[300:], None, "", " ", "\n\n"]
    texts += ["a" * 1300, "Σ İ ß 日本語 𝒳\t\x1c z", "The end", "the END ", "one\ntwo\none", prose(2500)]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("code", F.lit("own")).repartition(3)


def components(ids, near):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(ids), 2):
        if near(a, b):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_bpe_matches_the_reference_encoder_and_decodes(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = byte_bpe.read_ranks(path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = documents.select("doc_id", byte_bpe.encode("text", path).alias("ids"))
    for row in rows.select("*", byte_bpe.decode("ids", path).alias("bytes")).collect():
        assert row["ids"] == known.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["bytes"] == (texts[row["doc_id"]] or "").encode()
    digests = documents.select("doc_id", byte_bpe.round_trip("text", path).alias("found")).select("doc_id", "found.*")
    for row in digests.collect():
        text = texts[row["doc_id"]] or ""
        ids = known.encode_ordinary(text)
        packed = np.array(ids, "<u4").tobytes()
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_full_caches_start_anew():
    cache = byte_bpe.StretchCache(lambda stretches: [s.encode() for s in stretches], limit=1000)
    for i in range(50):
        assert cache.encode([[f"{i}", "same"], ["same"]]) == [f"{i}same".encode(), b"same"]
    assert len(cache) < 10


def test_stretches_that_keep_occurring_are_encoded_once():
    encoded = []
    cache = byte_bpe.StretchCache(lambda stretches: encoded.extend(stretches) or [s.encode() for s in stretches], limit=1000)
    for i in range(50):
        cache.encode([[f"{i}", "same"]])
    assert encoded.count("same") == 1 and len(cache) + len(cache.before) < 10


def test_scalar_and_joint_merges_agree():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    codec = byte_bpe.codec(path)
    pieces = ["".join(DRAW.choices("theinrs é", k=DRAW.randrange(1, 33))).encode() for _ in range(500)]
    joint = byte_bpe.merge_pieces(pieces, codec.byte_ids, codec.pairs)
    for piece, packed in zip(pieces, joint):
        if piece not in codec.ranks:
            assert np.frombuffer(packed, "<u4").tolist() == byte_bpe.merge_piece(piece, codec.ranks)


def test_search_is_exact(spark):
    draw = np.random.default_rng(3)
    vectors = [draw.normal(size=6).tolist() for _ in range(400)] + [[1.0, *[0.0] * 5]] * 60
    odd = [None, [1.0, None, *[0.0] * 4], [float("nan")] * 6, [float("inf")] * 6, []]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    rows = vector_search.top_k(
        frame.select("vec_id", vector_search.quantized("embedding").alias("vector")), F.col("vec_id") % 20 == 0, 7
    ).collect()
    stored = np.floor(64 * np.array(vectors + [[0.0] * 6])).astype("int64")
    ids = np.r_[np.arange(len(vectors)), len(vectors) + 4]
    for query in range(0, len(vectors), 20):
        scores = stored @ stored[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert found == [(k, ids[i], scores[i]) for k, i in enumerate(best, 1)]


def test_simhash_groups(documents, texts):
    def plain(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {i: plain(t) for i, t in texts.items()}
    groups = components(codes, lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2)
    rows = simhash.near_duplicates(documents).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {
        i: (codes[i], groups[i]) for i in codes
    }


def test_gray_tree_finds_all_near_codes():
    centres = [DRAW.getrandbits(64) for _ in range(40)]
    codes = {c ^ sum(1 << b for b in DRAW.sample(range(64), DRAW.randrange(4))) for c in centres for _ in range(60)}
    codes = np.array(sorted(codes), "u8")
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    found = {(i, j) for a, b in simhash.near_pairs(codes, 2) for i, j in zip(a.tolist(), b.tolist())}
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    assert found == {(i, j) for i, j in zip(*np.nonzero(apart <= 2)) if i < j}


def test_similar_lines_keep_the_first(documents, spark):
    line = prose(60).replace("\n", " ")
    changed = line[:100] + "#" + line[101:]
    texts = {1: f"{line}\nshort\n\n", 2: f"other\n{changed}", 3: f"short\n{line}\n{line}", 4: None, 5: "", 6: line[::-1]}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.without_repeated_lines(frame).collect()}
    assert rows == {
        1: (texts[1], []), 2: ("other", [1]), 3: ("", [0, 1, 2]), 4: (None, []), 5: ("", []), 6: (texts[6], [])
    }
    assert line_dedup.without_repeated_lines(frame.limit(0)).count() == 0


def test_rows_that_may_be_wanted_are_found_where_they_lie(spark):
    frame = spark.createDataFrame([(i, i % 7) for i in range(3000)] + [(None, 1)], "doc_id long, line int")
    wanted = frame.filter("doc_id % 10 = 3")
    near = {tuple(r) for r in likely_in(frame, wanted, ["doc_id", "line"]).collect()}
    rest = {tuple(r) for r in likely_in(frame, wanted, ["doc_id", "line"], "left_anti").collect()}
    assert {tuple(r) for r in wanted.collect()} <= near and len(near) < 310
    assert not near & rest and len(near) + len(rest) == 3001


def test_passes_over_many_partitions_send_few_sums(spark, monkeypatch):
    summed, partitions = hidden_markov._summed, []

    def counted(frame, *rest):
        partitions.append(frame.rdd.getNumPartitions())
        return summed(frame, *rest)

    monkeypatch.setattr(hidden_markov, "_summed", counted)
    monkeypatch.setattr(hidden_markov, "PASSES", 1)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    frame = spark.createDataFrame([(i, prose(20), i % 5 == 1) for i in range(50)], "doc_id long, text string, held_out boolean")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert hidden_markov.score_texts(frame).count() == 50
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(partitions) <= max(5, spark.sparkContext.defaultParallelism)


def test_markov_model_beats_word_counts_on_held_out_texts(spark):
    topics = [WORDS[:40], WORDS[40:80]]
    rows = [(i, " ".join(DRAW.choices(topics[i % 2], k=DRAW.randrange(150)))) for i in range(300)] + [(300, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 5 == 1)
    found = hidden_markov.score_texts(frame).toPandas().set_index("doc_id")
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in hidden_markov.words(t))
    total = sum(counts.values())
    for i, text in rows:
        own = hidden_markov.words(text)
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert found.loc[i, "base_score"] == pytest.approx(base)
        assert (found.loc[i, "n_tokens"], found.loc[i, "train_tokens"]) == (len(own), total)
    unseen = found[found["held_out"]]
    assert unseen["score"].sum() > unseen["base_score"].sum()


def test_recursions_sum_over_all_paths():
    draw = np.random.default_rng(2)
    states, span = hidden_markov.STATES, hidden_markov.SPAN
    share = np.zeros(hidden_markov.CLASSES)
    share[:3], share[hidden_markov.UNSEEN] = 0.3, 0.1
    counts = np.zeros(hidden_markov.COUNTS)
    counts[: states + states**2] = draw.random(states + states**2)
    counts[states + states**2 :][: 3 * states] = 500 * draw.random(3 * states)
    model = hidden_markov.Model.from_counts(counts, share)
    text = draw.integers(0, 3, 2 * span + 5)
    spans = [text[i : i + span] for i in range(0, len(text), span)]
    drawn = [model.draw[own].prod(axis=0) for own in spans]
    total, start, follow, draws = 0.0, np.zeros(states), np.zeros((states, states)), np.zeros((hidden_markov.CLASSES, states))
    for path in product(range(states), repeat=3):
        a, b, c = path
        chance = model.start[a] * drawn[0][a] * model.follow[a, b] * drawn[1][b] * model.follow[b, c] * drawn[2][c]
        total += chance
        start[a] += chance
        follow[a, b] += chance
        follow[b, c] += chance
        for state, own in zip(path, spans):
            np.add.at(draws[:, state], own, chance)
    packed = text.astype("<u2").tobytes()
    assert model.log_likelihood([b"\0\0", packed])[1] == pytest.approx(np.log(total))
    expected = np.concatenate([start, follow.ravel(), draws.ravel()]) / total
    assert model.expected_counts([packed]) == pytest.approx(expected)


def test_texts_of_all_lengths_count_as_if_alone():
    draw = np.random.default_rng(3)
    share = np.full(hidden_markov.CLASSES, 1 / hidden_markov.CLASSES)
    model = hidden_markov.Model.from_counts(draw.random(hidden_markov.COUNTS), share)
    texts = [draw.integers(0, hidden_markov.CLASSES, n).astype("<u2").tobytes() for n in (1, 15, 16, 17, 50, 3)]
    alone = sum(model.expected_counts([text]) for text in texts)
    assert model.expected_counts(texts) == pytest.approx(alone)
    assert alone[-hidden_markov.CLASSES * hidden_markov.STATES :].sum() == pytest.approx(102)


def test_kneser_ney_probabilities_add_up(spark):
    texts = [(i, prose(80)) for i in range(30)]
    counts = quality.count_grams(spark.createDataFrame(texts, "doc_id long, text string"))
    tables = [t.toPandas() for t in quality.kneser_ney(counts)]
    model = quality.CharacterModel(tables)
    codes = np.arange(1 << quality.CODE_BITS, dtype="u8")
    for context in ("abc", "zzz", " a"):
        packed = quality.grams(context)[len(context) - 1]
        following = (packed << np.uint64(quality.CODE_BITS)) | codes
        assert np.exp(-model.surprise(following)).sum() == pytest.approx(1.0, abs=1e-6)


def test_noise_is_rejected_and_prose_kept(spark):
    noise = "".join(DRAW.choices("#$%&*!", k=400))
    rows = [(i, prose(60), "xx") for i in range(120)] + [(200, noise, "xx"), (201, noise, None), (202, None, None), (203, "", "yy")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)] + [(200, 0)], "doc_id long, quality int")
    verdicts = {r["doc_id"]: r["keep"] for r in quality.classify(documents, labels).collect()}
    assert {i for i, keep in verdicts.items() if not keep} == {200, 201} and len(verdicts) == len(rows)
    assert all(r["keep"] for r in quality.classify(documents, labels.limit(0)).collect())


def test_a_word_said_over_and_over_is_rejected(spark):
    word = next(w for w in WORDS if len(w) == 6)
    rows = [(i, prose(60 + i), "xx") for i in range(120)] + [(200, f"{word} " * 400, "xx"), (201, prose(20) + f"{word} " * 90, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.classify(documents, labels).collect() if not r["keep"]} == {200, 201}


def test_the_model_learns_from_every_trusted_text(spark):
    rows = [(i, chr(0x4E00 + i) * 30, "xx") for i in range(4400)]  # texts without a common character
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = documents.select("doc_id", F.lit(1).alias("quality"))
    found = quality.classify(documents, labels).agg(F.min("log_perplexity"), F.max("log_perplexity"), F.count("*")).first()
    assert found[0] == pytest.approx(found[1], abs=1e-9) and found[2] == len(rows)


def test_a_distributed_model_gives_the_same_figures(spark, monkeypatch):
    rows = [(i, prose(30), "xx") for i in range(40)] + [(50, "qq#\u4e00" * 30, None), (50, None, "xx"), (None, "", "yy")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")

    def figures():
        found = quality.classify(documents, labels).select("log_perplexity", "remembering", "upper_limit", "lower_limit").collect()
        return np.array(sorted(map(tuple, found)))

    shared = figures()
    monkeypatch.setattr(quality, "SHARED_GRAMS", 0)
    assert shared.shape == (len(rows), 4) and np.allclose(figures(), shared, atol=1e-9)


def test_packing_is_whole_and_tight(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.cut(packing.tokenize(documents, path), 64).select("doc_id", "piece", "start", "length", "ids")
    rows = packing.pack(pieces, 64).toPandas().sort_values(["doc_id", "piece"])
    measured = packing.measured_pieces(documents, path, 64).toPandas().sort_values(["doc_id", "piece"], ignore_index=True)
    same = ["doc_id", "piece", "start", "length"]
    assert measured[same].equals(rows[same].reset_index(drop=True).astype(measured[same].dtypes))
    assert measured["ids_crc32"].tolist() == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in rows["ids"]]
    for i, text in texts.items():
        ids = np.concatenate(rows.loc[rows["doc_id"] == i, "ids"].to_list()).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    placed = rows.sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id")["length"]
    assert (filled.cumsum() - placed["length"] == placed["offset"]).all() and filled.sum().max() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 3


def test_bin_completion_beats_best_fit():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # best fit needs more than the two full bins of 15
    assert sorted(i for b in packing.complete_bins(lengths, 15) for i in b) == list(range(7))
    assert len(packing.complete_bins(lengths, 15)) == 2


def assert_without_repeats(rows, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[p : p + 400] for b in data.values() for p in range(len(b) - 399))
    for row in rows:
        own = data[row["doc_id"]]
        gone = np.zeros(len(own), bool)
        for p in range(len(own) - 399):
            gone[p : p + 400] |= seen[own[p : p + 400]] > 1
        assert row["kept"] == np.frombuffer(own, "u1")[~gone].tobytes()
        assert len(row["removed"]) == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()


def test_pieces_of_new_words_are_encoded_once():
    vocabulary = packing.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    merge, merged = vocabulary.pieces.encode_all, []
    vocabulary.pieces.encode_all = lambda pieces: merged.extend(pieces) or merge(pieces)
    # made up for the test: elisions, a special token, characters that change with case or normal form
    texts = ["zorvel brinté", "Zorvel, (BRINTÉ)! zorvel's", "l'été n\u2019est 12½ <|endoftext|>x İ e\u0301 Å σς 日本\x1cz\xa0y", ""]
    for text in texts:
        expected = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(vocabulary.encode([text])[0], "<u4").tolist() == expected
    assert merged.count("zorvel") == merged.count("brinté") == 1


def test_texts_without_repeats_stay_where_they_are(spark, tmp_path):
    texts = [(i, " ".join(f"{i}w{n}" for n in range(200))) for i in range(40)]
    frame = spark.createDataFrame([*texts, (40, texts[0][1])], "doc_id long, text string").repartition(8, "doc_id")
    frame.withColumn("part", F.spark_partition_id()).write.parquet(str(tmp_path / "texts"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))  # a partition for every file
    try:
        found = repeated_text.without_repeats(spark.read.parquet(str(tmp_path / "texts")))
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert {r["doc_id"] for r in rows if r["removed"]} == {0, 40} and len(rows) == 41
    parts = {(r["task"], r["part"]) for r in rows if not r["removed"]}
    assert len(parts) == len({part for _, part in parts})


def test_repeated_passages(documents, texts):
    assert_without_repeats(repeated_text.without_repeats(documents).collect(), texts)


def test_passages_of_an_anchor_that_many_share(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", 3)
    common, longer = prose(200)[:350], prose(200)[:420]
    texts = {i: prose(40) + (common if i % 2 else longer) + prose(40) for i in range(40)}
    compare = repeated_text._meeting_runs

    def compare_few(frames, length):
        frames = list(frames)
        assert all(f["anchor"].value_counts().max() <= 3 for f in frames if len(f))
        return compare(iter(frames), length)

    monkeypatch.setattr(repeated_text, "_meeting_runs", compare_few)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert_without_repeats(repeated_text.without_repeats(frame).collect(), texts)


def test_repeated_passages_by_words(spark):
    short, passage = ([f"{c}{i}" for i in range(n)] for c, n in (("s", 50), ("p", 51)))
    chinese = "".join(chr(0x4E00 + i) for i in range(51))
    texts = [f"a {' '.join(passage)} b {' '.join(short)} c", "\n".join(["d", *passage, "e", *short, "f"]), f"x{chinese}y", f"{chinese} z", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["kept"].decode() for r in repeated_text.without_repeats(frame, words=51).collect()}
    assert rows == {0: f"a  b {' '.join(short)} c", 1: "\n".join(["d", "", "e", *short, "f"]), 2: "xy", 3: " z", 4: ""}


def test_merged_transforms_find_what_one_finds():
    parts = [bytes(DRAW.choices(b"ab", k=900)) for _ in range(3)]
    texts = [parts[0], parts[1][:500], parts[0][50:700], b"a" * 1200, parts[2], parts[2][200:] + parts[1], parts[1][30:450]]
    whole = repeated_text.repeated_starts(texts).tolist()
    assert whole and all(repeated_text.repeated_starts(texts, n).tolist() == whole for n in (300, 900, 2000))


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = [("b. a. c. a", "a. a. b. c", "b. c", "a. a"), (None, "", "", ""), ("x!" * 40000, "x!" * 40000, "x!" * 39999, "x")]
    frame = spark.createDataFrame(rows, "whole string, mixed string, one string, other string")
    for name in frame.columns:
        frame = multiset_hash.with_vector(frame, name, f"v_{name}")
    one, other, whole = F.col("v_one"), F.col("v_other"), F.col("v_whole")
    checks = frame.select(
        whole == F.col("v_mixed"), multiset_hash.add_vectors(one, other) == whole,
        multiset_hash.subtract_vectors(whole, one) == other, multiset_hash.likeness(whole, F.col("v_mixed")) == 1,
    )
    assert all(all(row) for row in checks.collect())


def test_likeness_of_a_very_long_text_and_its_half(spark):
    half, rest = (". ".join(map(str, range(a, a + 20_000))) for a in (0, 20_000))
    frame = spark.createDataFrame([(f"{half}. {rest}", half)], "whole string, half string")
    for name in frame.columns:
        frame = multiset_hash.with_vector(frame, name, f"v_{name}")
    row = frame.select(multiset_hash.likeness("v_whole", "v_half"), multiset_hash.likeness("v_half", "v_whole")).first()
    assert row[0] == row[1] == pytest.approx(2 / 3, abs=0.1)


def test_lines_of_a_band_are_joined_as_pairwise_comparison_joins_them():
    rng = random.Random(3)
    base = "".join(rng.choice("abcdefgh ") for _ in range(300))
    lines = ["", "short", "short"]
    for _ in range(60):  # made-up copies with up to six letters changed
        copy = list(rng.choice([base, base[::-1]]))
        for at in rng.sample(range(len(copy)), rng.randrange(7)):
            copy[at] = "z"
        lines.append("".join(copy))

    def groups(links):
        group = list(range(len(lines)))
        for a, b in links:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        return group

    sets = [line_dedup.shingles(x) for x in lines]
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links = line_dedup.similar_links(lines)
    assert groups(links) == groups(pairs) and len(links) == len(lines) - len(set(groups(pairs)))
