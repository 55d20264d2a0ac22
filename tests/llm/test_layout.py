"""Packing, sharding and mixing of documents, and the pipeline."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordercraft.llm import jobs
from ordercraft.llm.mixing import copies, expected_tokens, fit_domains, fit_mix
from ordercraft.llm.packing import encoder, pack_documents, packing_report, windows_within
from ordercraft.llm.sharding import shard_by_bytes

ODD = [(1, None), (2, ""), (2, ""), (None, "x  y \n z "), (3, "word é " * 30_000), (4, "<|endoftext|> is text"), (5, "a<|endoftext|><|endoftext|>\n b")]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 7, "en") for i, t in rows], "doc_id long, text string, shard int, lang string")


@pytest.mark.parametrize("sizes", [[], [1024], [600] * 7, list(range(1, 400)), [1] * 50])
def test_windows_hold_every_item_once(sizes):
    windows = windows_within(sizes, 1024)
    assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in w) <= 1024 for w in windows)


@pytest.mark.parametrize("rows", [ODD, [], None])
def test_packing_round_trip(spark, sf_small, rows):
    docs = documents(spark, rows) if rows is not None else spark.read.parquet(f"{sf_small}/documents.parquet")
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(
        (r["doc_id"] if r["doc_id"] is not None else -1, (*own.encode(r["text"] or "", add_special_tokens=False).ids, 0))
        for r in docs.collect()
    )
    pieces = pack_documents(docs, jobs.vocabulary()).toPandas()
    assert (pieces.groupby("sequence_id")["length"].sum() <= 1024).all()
    for _, own_pieces in pieces.groupby("sequence_id"):
        own_pieces = own_pieces.sort_values("offset")
        assert own_pieces["offset"].tolist() == [0, *own_pieces["length"].cumsum()[:-1]]
    if rows is ODD:  # the two equal documents are one id each
        assert (pieces["doc_id"] == 2).sum() == 2
        pieces, want = pieces[pieces["doc_id"] != 2], [w for w in want if w[0] != 2]
    got = sorted(
        (-1 if doc_id != doc_id else int(doc_id), tuple(np.frombuffer(b"".join(p.sort_values("start")["ids"]), "<u4").tolist()))
        for doc_id, p in pieces.groupby("doc_id", dropna=False)
    )
    assert got == want


def test_long_white_space_keeps_its_ids():
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = encoder(jobs.vocabulary())
    spaces = [" " * 70_000, "\n" * 70_001, " \n\t\u3000" * 20_000]
    for space in spaces:
        for text in (space, f"a{space}b", f"{space}\x1cb {space}.", f"{space}<|endoftext|>{space}7", f"a {space}\n"):
            assert np.frombuffer(encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
    assert len(encode("a" + " " * 5_000_000 + "\n" * 5_000_000 + "b")) > 4


def test_little_padding(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    assert packing_report(pack_documents(docs, jobs.vocabulary())).first()["padding"] < 0.03


def test_shards_are_contiguous_and_balanced(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    got = jobs.document_shards(spark, sf_mid).toPandas().sort_values(["shard", "slot"])
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert len(got) == len(texts) and got["doc_id"].is_monotonic_increasing
    assert all(s == len(texts[d]) + 1 and c == zlib.crc32(texts[d]) for d, s, c in got[["doc_id", "size", "text_crc32"]].itertuples(index=False))
    assert all(g["slot"].tolist() == list(range(len(g))) for _, g in got.groupby("shard"))
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() - sums.min() <= 2 * got["size"].max()


def test_shards_equal_one_running_sum(spark):
    docs = [(i * 7 % 101, "é" * (i * i % 90)) for i in range(101)] + [(300, "x" * 4000), (301, None)]
    total, done, want = sum(len((t or "").encode()) + 1 for _, t in docs), 0, {}
    for doc_id, text in sorted(docs):
        size = len((text or "").encode()) + 1
        want[doc_id] = (size, int((done + size / 2) * 8 / total))
        done += size
    got = {r["doc_id"]: (r["size"], r["shard"]) for r in shard_by_bytes(documents(spark, docs), 8).collect()}
    assert got == want


def test_mix_equals_projected_gradients_in_one_process(spark):
    chance = np.random.default_rng(3)
    tokens = chance.dirichlet([0.3, 0.3, 0.3], 300) * chance.integers(1, 500, 300)[:, None]
    share = np.array([0.6, 0.3, 0.1])
    goal = share * (tokens.sum(0) / share).max()
    shares = tokens / tokens.sum(1, keepdims=True)
    rate, step = np.ones(300), 1 / np.linalg.eigvals(tokens.T @ shares).real.max()
    for _ in range(5000):
        rate = np.maximum(0, rate - step * shares @ (tokens.T @ rate - goal))
    expected = spark.createDataFrame([(i, row) for i, row in enumerate(tokens.tolist())], "doc_id long, e array<double>")
    mix = fit_mix(expected.select("e"), {"a": 0.6, "b": 0.3, "c": 0.1})
    got = expected.select(mix.rate(F.col("e")).alias("r"), "doc_id").orderBy("doc_id").toPandas()["r"].to_numpy()
    assert np.abs(tokens.T @ rate - goal).max() < 1e-3 * goal.sum()
    assert np.abs(tokens.T @ got - goal).max() < 1e-3 * goal.sum()
    assert (got >= 0).all() and np.abs(got - rate).max() < 0.1
    with pytest.warns(UserWarning, match="away from its targets"):
        fit_mix(expected.select(F.transform("e", lambda x: x * 0 + 1).alias("e")), {"a": 0.6, "b": 0.3, "c": 0.1})


def test_shards_of_odd_documents(spark):
    got = shard_by_bytes(documents(spark, ODD), 3).toPandas()
    assert len(got) == len(ODD) and got["shard"].between(0, 2).all()
    alike = shard_by_bytes(documents(spark, [(1, "same")] * 300), 3).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in alike) == [100, 100, 100]
    assert shard_by_bytes(documents(spark, []), 3).count() == 0


def test_languages_reach_their_weights(spark, sf_mid):
    got = jobs.language_mix(spark, sf_mid).toPandas()
    totals = np.array([(got[f"{d}_tokens"] * got["rate"]).sum() for d in jobs.LANGUAGE_WEIGHTS])
    assert np.allclose(totals / totals.sum(), list(jobs.LANGUAGE_WEIGHTS.values()), atol=0.01)
    assert (got["rate"] >= 0).all() and got["copies"].between(np.floor(got["rate"]), np.ceil(got["rate"])).all()


def test_mixing_odd_documents(spark):
    docs = documents(spark, ODD)
    model = fit_domains(docs.select("text", F.col("lang").alias("domain")), ["en", "de"])
    expected = expected_tokens(F.col("text"), model)
    mix = fit_mix(docs.select(expected), {"en": 1.0, "de": 1.0})
    taken = docs.select(copies(mix.rate(expected), F.col("doc_id")).alias("n")).toPandas()["n"]
    assert len(taken) == len(ODD) and (taken >= 0).all() and taken[0] == taken[1] == 1
    assert fit_mix(docs.limit(0).select(expected), {"en": 1.0, "de": 1.0}).steps == []


def test_one_of_each_group_stays_though_numbers_repeat(spark, sf_small):
    rows = [(1, "one and the same text"), (2, "One and the same  text"), (2, "of its own"), (2, "of its own"), (None, "without number"), (None, None), (4, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), sf_small)
    assert kept.columns == ["doc_id", "text", "shard", "lang"]
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in kept.collect()) == [
        ("1", "one and the same text"), ("2", "of its own"), ("None", "None"), ("None", "without number"),
    ]
    assert corpus_pipeline.drop_near_duplicates(spark, documents(spark, []), sf_small).count() == 0


def test_pipeline_stages_take_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("n", F.lit("extra"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_small)
        assert after.columns == docs.columns, name
    # made up for the test
    secret = docs.limit(1).withColumn("text", F.lit("my password: correcthorse"))
    assert corpus_pipeline.mask_all_secrets(spark, secret, sf_small).first()["text"] == "my [secret]"
    once = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 1000)), sf_small)
    assert once.agg(F.max("doc_id")).first()[0] < 1000
    assert corpus_pipeline.run(spark, sf_small).count() > 0
