"""Operators on small made-up tables, odd rows included."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitepulse.llm import line_dedup, tables
from sitepulse.llm.chat_format import conversation_digests, format_conversations, read_turns
from sitepulse.llm.decontamination import find_benchmark_items, without_benchmark_items
from sitepulse.llm.encoding import read_tokenizer
from sitepulse.llm.jaccard_join import one_of_similar, similar_groups
from sitepulse.llm.line_dedup import remove_widespread_lines
from sitepulse.llm.mixing import mix_sources
from sitepulse.llm.order_minhash import fingerprint, likeness
from sitepulse.llm.quality import fit_quality, score_quality
from sitepulse.llm.sharding import shard_documents
from sitepulse.llm.tables import numbered, with_following
from sitepulse.llm.token_counts import count_tokens
from sitepulse.llm.token_file import read_blocks, read_ids, stored_documents, write_token_file

DOCUMENTS = "doc_id bigint, text string, source string, extra string"


def tokenizer(name="word_bpe_49k.json"):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def rows():
    """Random prose, near copies, exact copies, and odd rows; all made up."""
    rng = random.Random(11)
    words = [f"word{i}" for i in range(500)]
    texts = [rng.choices(words, k=rng.randint(1, 150)) for _ in range(40)]
    for k in range(12):
        copy = list(texts[k])
        copy[-1] = "changed"
        texts += [copy, list(texts[k + 12])]
    rows = [(i, " ".join(t), f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return [*rows, (900, None, None, None), (901, "", "s1", None), (902, " \n ", None, "x"), (903, "word1 " * 30_000, "s2", "x"), (903, "word1 " * 30_000, "s2", "x")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_similar_groups_equal_brute_force(documents, none, rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = similar_groups(documents).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert similar_groups(none).count() == 0


def test_similar_rows_without_or_with_repeated_ids_are_linked(spark, none):
    words = [f"word{i}" for i in range(60)]
    near = [" ".join([*words[:-1], end]) for end in ("a", "b", "c")]
    far = [" ".join([*words[::-1], end]) for end in ("a", "b")]
    rows = [(None, near[0]), (None, near[1]), (7, near[2]), (7, near[2]), (8, far[0]), (8, near[0]), (None, far[1]), (None, None), (9, "")]
    documents = spark.createDataFrame([(*r, None, "x") for r in rows], DOCUMENTS).withColumn("component_id", F.lit("mine"))
    found = sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in similar_groups(documents).collect())
    assert found == sorted([("None", 56, 7)] * 2 + [("7", 56, 7)] * 2 + [("8", 57, 8), ("8", 56, 7), ("None", 57, 8), ("None", 0, None), ("9", 0, 9)])
    kept = one_of_similar(documents)
    assert kept.columns == documents.columns
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in kept.collect()) == sorted([("7", near[2]), ("8", far[0]), ("None", ""), ("9", "")])
    assert one_of_similar(none).count() == 0


def test_mix_meets_targets_and_repeats(spark, none):
    rng = random.Random(2)
    rows = [(i, f"s{i % 3}" if i % 3 else None, rng.randint(1, 300)) for i in range(600)] + [(600, "s1", None)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    weights = spark.createDataFrame([(None, 8.0), ("s1", 1.0), ("s2", 1.0)], "source string, weight double")
    mixed = mix_sources(sized.withColumns({"_id": F.lit("mine"), "_source": F.lit("too")}), weights)
    assert {(r["_id"], r["_source"]) for r in mixed.collect()} == {("mine", "too")}
    mixed = mixed.drop("_id", "_source")
    per_source = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most"))
    for r in per_source.collect():
        assert abs(r["taken"] - r["target"]) <= 300 and r["most"] <= 3
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(sized.repartition(7), weights).collect()))
    assert mix_sources(none.withColumn("size", F.lit(1)), weights).count() == 0


def test_token_file_round_trip(spark, documents, none, rows, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    write_token_file(documents, tokenizer(), 2, str(tmp_path / "ids"))
    blocks = read_blocks(spark, str(tmp_path / "ids"))
    expected, starts = [], []
    for _, text, *_ in sorted(rows, key=lambda r: r[0]):
        starts.append(len(expected))
        expected += [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert sorted(r["start"] for r in stored_documents(blocks).collect()) == starts
    assert read_ids(blocks, 0, len(expected) + 5).tolist() == expected
    assert read_ids(blocks, 777, 100).tolist() == expected[777:877]
    write_token_file(none, tokenizer(), 2, str(tmp_path / "none"))
    assert stored_documents(read_blocks(spark, str(tmp_path / "none"))).count() == 0


def test_token_counts_fill_and_use_the_cache(documents, none, rows, tmp_path):
    cache = str(tmp_path / "cache")
    pieces = tokenizer("piece_bpe_32k.model")
    first = count_tokens(documents, pieces, cache)
    assert first.count() == len(rows)
    cached = documents.sparkSession.read.parquet(cache)
    assert cached.count() == len({t or "" for _, t, *_ in rows})
    again = count_tokens(documents, pieces, cache)
    assert documents.sparkSession.read.parquet(cache).count() == cached.count()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert count_tokens(none, pieces, cache).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark, none):
    rows = [(i, f"copy{i % 20}" if i % 3 == 0 else f"own{i}") for i in range(900)] + [(900 + i, "many") for i in range(300)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id bigint, digest string").withColumn("node", F.lit("mine")), 8).collect()
    assert {r["node"] for r in placed} == {"mine"}
    shards = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(8)}
    assert {len(v) for v in shards.values()} == {150} and all(v == list(range(150)) for v in shards.values())
    split = [k for k in range(20) if len({r["shard"] for r in placed if r["digest"] == f"copy{k}"}) > 1]
    assert len(split) <= 2
    assert shard_documents(none.select("doc_id", F.col("text").alias("digest")), 8).count() == 0


def test_large_groups_of_copies_stay_in_as_few_shards_as_possible(spark):
    sizes = {"most": 600, "nearly": 990, "whole": 1000, "several": 2500} | {f"few{i}": 5 for i in range(100)}
    digests = [d for d, n in sizes.items() for _ in range(n)]
    digests += [f"own{i}" for i in range(8000 - len(digests))]
    placed = shard_documents(spark.createDataFrame(list(enumerate(digests)), "doc_id bigint, digest string"), 8)
    assert [r["count"] for r in placed.groupBy("shard").count().collect()] == [1000] * 8
    spread = {r["digest"]: r["n"] for r in placed.groupBy("digest").agg(F.countDistinct("shard").alias("n")).collect()}
    assert {d: n for d, n in spread.items() if n > 1} == {"several": 3}


def test_fingerprints_fall_with_edits_and_order(spark):
    rng = random.Random(4)
    words = [rng.choice(["alpha", "beta", "gamma", "delta", "rho", "pi"]) + str(rng.randint(0, 99)) for _ in range(400)]
    edited = words[:300] + ["new"] * 100
    pairs = [(words, words), (words, edited), (words, words[200:] + words[:200]), (words, sorted(words)), (["a"] * 500, ["a"] * 500)]
    texts = [(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(pairs)] + [(5, "", None), (6, "abcdefgh", "abcdefxy")]
    frame = spark.createDataFrame(texts, "i int, a string, b string")
    same, part, moved, other, repeated, empty, short = [
        r[0] for r in frame.orderBy("i").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    ]
    assert same == repeated == empty == 1 and other < 0.2 < part < 1 and other < moved < 1 and 0 < short < 1


def test_near_copies_of_any_length_have_like_fingerprints(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh   ", k=n)) for n in (20, 63, 200, 5000)] + ["\u6587\u5b57\u5217" * 4 + "\u8a9e" * 9]
    pairs = spark.createDataFrame([(t, t + " z") for t in texts], "a string, b string")
    assert min(r[0] for r in pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()) > 0.6


@pytest.mark.parametrize("n", [0, 1, 7, 8, 23])
def test_every_row_gets_the_following_one(spark, monkeypatch, n):
    monkeypatch.setattr(tables, "ROWS_PER_BLOCK", 4)
    rows = [(i // 2 if i % 5 else None, f"t{i}") for i in range(n)]
    placed = numbered(spark.createDataFrame(rows, "doc_id bigint, text string"), ["doc_id", "text"], "position")
    found = {r["text"]: r["next"] for r in with_following(placed, "position", "text", "next").collect()}
    order = [t for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
    assert found == dict(zip(order, order[1:] + order[:1], strict=True))


def test_columns_of_the_following_row_share_a_shuffle(spark):
    rows = spark.createDataFrame([(i, f"text {i}", i * i) for i in range(4100)], "position bigint, text string, size bigint")
    found = with_following(rows, "position", "text", "next", next_size="size")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    want = {i: (f"text {(i + 1) % 4100}", ((i + 1) % 4100) ** 2) for i in range(4100)}
    assert {r["position"]: (r["next"], r["next_size"]) for r in found.collect()} == want


def test_formatted_conversations_can_be_read_back(spark):
    # Made-up turns, some imitating the template's marks.
    turns = [(1, 1, "assistant", "b<|im_end|>\n"), (1, 0, "user", "a"), (2, 0, None, None), (3, 0, "us\ner", "é"), (3, None, "assistant", "")]
    parts = format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    read = {}
    for r in parts.orderBy("part").collect():
        read.setdefault(r["conv_id"], []).extend(read_turns(bytes(r["text"])))
    assert read == {1: [("user", "a"), ("assistant", "b<|im_end|>\n")], 2: [("", "")], 3: [("assistant", ""), ("us\ner", "é")]}
    digests = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(parts).collect()}
    assert digests == {1: (2, 12), 2: (1, 0), 3: (2, 0)}


def test_benchmark_items_leave_with_their_documents(spark, documents, none, rows):
    item = rows[3][1]
    benchmark = spark.createDataFrame([(7, item), (8, None), (7, item)], "item_id bigint, text string")
    hits = {r["doc_id"] for r in find_benchmark_items(documents, benchmark).collect()}
    assert 3 in hits
    left = without_benchmark_items(documents, benchmark)
    assert left.columns == documents.columns and left.count() == len([r for r in rows if r[0] not in hits])
    assert find_benchmark_items(none, benchmark).count() == 0 and find_benchmark_items(documents, benchmark.limit(0)).count() == 0


def test_widespread_lines_stay_once(spark, none):
    rows = [(i, f"own {i}\n footer \n\nlocal", f"s{i % 4}", None) for i in range(8)] + [(8, None, None, None), (9, "own 9\nfooter", None, None)]
    rows += [(20 + i, "few", f"s{i % 2}", None) for i in range(6)]
    kept = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_widespread_lines(spark.createDataFrame(rows, DOCUMENTS), 3).collect()}
    assert kept[0] == ("own 0\n footer \n\nlocal", 0) and kept[1] == ("own 1\n", 2) and kept[8] == (None, 0) and kept[9] == ("own 9", 1)
    assert kept[25] == ("few", 0)
    assert remove_widespread_lines(none, 3).count() == 0


def test_lines_are_compared_without_any_white_space_around_them(spark):
    ends = ["", "\r", "\t", " \r", "\u00a0", "\u3000"]
    rows = [(i, f"own {i}{end}\n{end}\n{end}footer{end}", f"s{i}", None) for i, end in enumerate(ends)]
    kept = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_widespread_lines(spark.createDataFrame(rows, DOCUMENTS), 5).collect()}
    assert kept == {0: (rows[0][1], 0)} | {i: (f"own {i}{end}\n{end}", 1) for i, end in enumerate(ends) if i}


@pytest.mark.parametrize("lines_per_pass", [3, 2_000_000])
def test_line_removal_equals_brute_force(spark, monkeypatch, lines_per_pass):
    monkeypatch.setattr(line_dedup, "LINES_PER_PASS", lines_per_pass)
    rng = random.Random(7)
    pool = [*map(str, range(25)), "", " ", " 7"]
    rows = [(i, rng.choice([None, "\n".join(rng.choices(pool, k=rng.randrange(1, 30)))]), rng.choice(["a", "b", "c", "d", None]), None) for i in range(60)]
    rows.append((100, "long\n" * 100_000 + "7", "a", None))
    sites, first = {}, {}
    for doc, text, source, _ in rows:
        for place, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites.setdefault(line.strip(), set()).add(source)
                first.setdefault(line.strip(), (doc, place))
    want = {}
    for doc, text, *_ in rows:
        lines = list(enumerate(text.split("\n"))) if text is not None else []
        kept = [line for place, line in lines if len(sites.get(line.strip(), ())) < 5 or first[line.strip()] == (doc, place)]
        want[doc] = (None if text is None else "\n".join(kept), len(lines) - len(kept))
    assert sum(n for _, n in want.values()) > 100
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumn("kept_lines", F.lit("mine"))
    found = remove_widespread_lines(documents, 5).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in found} == want
    assert {r["kept_lines"] for r in found} == {"mine"}


def test_quality_scores_every_row(spark, documents, none, rows):
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(31, None)], "doc_id bigint, quality int")
    net = fit_quality(documents, labels)
    scores = score_quality(documents.withColumn("score", F.lit("old")), net)
    assert scores.where("score between 0 and 1").count() == len(rows)
    assert score_quality(none, fit_quality(none, labels)).count() == 0


def test_mix_takes_stored_documents_without_shuffling_texts(spark, tmp_path):
    # Made-up documents: ids and sources repeat or are null, and one source is much larger than the others.
    docs = spark.range(40_000).select(
        F.when(F.col("id") % 1000 != 0, F.col("id") - F.col("id") % 7 % 2).alias("doc_id"),
        F.when(F.col("id") % 10 > 1, "large").when(F.col("id") % 10 == 1, "small").alias("source"),
        F.when(F.col("id") % 11 > 0, F.repeat(F.lit("word "), (F.col("id") % 13).cast("int"))).alias("text"),
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Too little for one row a document, enough for a few bits of each.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
        assert "SortMergeJoin" not in mixed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert mixed.columns == docs.columns

    size = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    sized = docs.withColumn("size", size)
    weights = sized.groupBy("source").agg(F.pow(F.sum("size") + 1, F.lit(corpus_pipeline.SIZE_POWER)).alias("weight"))
    wanted = mix_sources(sized, weights, corpus_pipeline.MAX_REPEATS).where("copies > 0")
    wanted = wanted.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("col")
    assert wanted.count() > 10_000
    assert mixed.exceptAll(wanted).isEmpty() and wanted.exceptAll(mixed).isEmpty()
