import os
import random
import tracemalloc

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from groupstats.llm import piece_encoding
from groupstats.llm.piece_encoding import DEFAULT_MODEL, PieceVocabulary, _Words


def test_ids_equal_the_original_library_and_decode_back(spark, data_root):
    rng = random.Random(3)
    docs = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    texts = docs + ["", " ", "   a  b\n\n  c ", "日本語 ñ 🙂 x²... m².", "<s> </s> <0x41>\x00", "x" * 20000, None, docs[0]]
    texts += ["".join(rng.choices("abcdefghij    \n\t.,'é²_1(", k=120)) for _ in range(200)]
    vocabulary = PieceVocabulary.load()
    rows = (spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(3)
            .withColumn("ids", vocabulary.encode(F.col("text"))).withColumn("back", vocabulary.decode(F.col("ids")))
            .orderBy("i").collect())
    original = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    assert [r.back for r in rows] == texts
    assert [r.ids for r in rows] == [None if t is None else original.encode(t) for t in texts]


def test_literal_marks_come_back(spark):
    vocabulary = PieceVocabulary.load()
    texts = spark.createDataFrame([("▁a ▁▁ b▁",)], "text string")
    encoded = texts.withColumn("ids", vocabulary.encode(F.col("text")))
    assert encoded.select(vocabulary.decode(F.col("ids"))).first()[0] == "▁a ▁▁ b▁"
    assert encoded.limit(0).count() == 0


def test_repeated_words_take_little_memory():
    words = [f"word{i}" for i in range(500)]
    texts = pa.array([" ".join(words)] * 1000)
    encoder = _Words(PieceVocabulary.load())
    encoder.encode(texts.slice(0, 1))
    tracemalloc.start()
    encoded = encoder.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(encoded) == 1000
    # A number of four bytes for each word and each of its ids, not a string; the ids are held twice while they are joined.
    assert peak < 4 * (1000 * len(words) + 2 * len(encoded.flatten())) + 2_000_000


def test_decoding_needs_no_python_workers(spark):
    vocabulary = PieceVocabulary.load()
    texts = spark.createDataFrame([("a b",)], "text string").withColumn("ids", vocabulary.encode(F.col("text")))
    plan = texts.select("ids", vocabulary.decode(F.col("ids")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_forgetting_does_not_change_ids(monkeypatch):
    rng = random.Random(5)
    texts = pa.array([" ".join("".join(rng.choices("aeinrst", k=7)) for _ in range(20)) for _ in range(3000)])
    whole = _Words(PieceVocabulary.load()).encode(texts)
    monkeypatch.setattr(piece_encoding, "_KNOWN_WORDS", 10)
    monkeypatch.setattr(piece_encoding, "_KNOWN_PAIRS", 50)
    assert _Words(PieceVocabulary.load()).encode(texts).equals(whole)
