"""Search for benchmark items inside documents, in DataFrame functions only.

An item is a small set of five-word shingles and a document a large one, so
their Jaccard similarity says little; what counts is the share of the item that
the document contains. Items are partitioned by size. In each partition the
items keep as many of their smallest shingle hashes as a document can miss while
it still contains enough, plus one: a document that contains the item therefore
meets this sketch for certain. Documents that meet a sketch are then compared
with the item shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from groupstats.llm import tables

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BROADCAST_ITEMS, BROADCAST_CHARS = 50_000, 16_000_000


def shingles(text: Column, lengths: list[int]) -> Column:
    """Overlapping word sequences of each length, in lower case and without punctuation.

    In scripts that put no blanks between words every character counts as one.
    """
    # All these scripts start at U+0E00; the plain range spares other letters the lookup of their script.
    spaced = F.regexp_replace(F.lower(text), r"([\x{0E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
                              r"\p{IsLao}\p{IsKhmer}]])", " $1 ")
    plain = F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " "))
    parts = [F.regexp_extract_all(plain, F.lit(rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{n - 1}}}))"), F.lit(1))
             for n in lengths]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _item_parts(text: Column, words: int) -> Column:
    """An item's distinct shingles; a shorter item is one shingle of its own length."""
    whole = F.array_join(shingles(text, [1]), " ")
    return F.when(F.size(shingles(text, [words])) > 0, F.array_distinct(shingles(text, [words]))).when(
        whole != "", F.array(whole)).otherwise(F.array().cast("array<string>"))


def item_sketches(items: DataFrame, item_id: str, text_col: str, words: int, containment: float) -> DataFrame:
    """Each item's shingles and the hashes that a document with enough of them can't all miss."""
    sized = (items.select(F.col(item_id).alias("item"), _item_parts(F.col(text_col), words).alias("parts"))
             .withColumn("size", F.size("parts")).where("size > 0")
             .withColumn("largest", (F.pow(F.lit(2.0), F.floor(F.log2("size")) + 1) - 1).cast("int")))
    kept = F.least("size", F.floor((1 - containment) * F.col("largest") + 1e-9).cast("int") + 1)
    hashes = F.array_sort(F.transform("parts", lambda s: F.xxhash64(s)))
    return sized.select("item", "parts", "size", F.slice(hashes, F.lit(1), kept).alias("sketch"))


def find_contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id: str = "item_id", item_text: str = "text", words: int = SHINGLE_WORDS,
                         containment: float = CONTAINMENT) -> DataFrame:
    """Documents that contain at least ``containment`` of an item's distinct shingles.

    Returns one row for each such document and item: the document's id,
    ``key_id`` and ``key_text`` (which name the row by id and content), the
    item's id, ``n_shingles``, ``n_found`` and ``containment``. Case and
    punctuation don't matter. An item with fewer words than a shingle is found
    where all of it stands. Null and empty texts match nothing; equal document
    rows give one row; an empty table gives an empty result.
    """
    key = tables.row_key(F.col(id_col), F.col(text_col))
    sketches = tables.written(item_sketches(items, item_id, item_text, words, containment), "benchmark")
    probes = sketches.select(F.explode("sketch").alias("hash"), "item").distinct()
    # At most ``words`` lengths: the usual one and those of shorter items.
    lengths = sorted({words} | {row.n for row in sketches.where("size = 1").select(
        F.size(F.split(F.element_at("parts", 1), " ")).alias("n")).distinct().collect()})
    extent = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(item_text)), F.lit(0))).first()
    if extent[0] <= BROADCAST_ITEMS and extent[1] <= BROADCAST_CHARS:
        probes = F.broadcast(probes)
    candidates = tables.written(
        docs.select(*key, F.explode(shingles(F.col(text_col), lengths)).alias("part"))
        .select("key_id", "key_text", F.xxhash64("part").alias("hash"))
        .join(probes, "hash").select("key_id", "key_text", "item").distinct(), "benchmark")
    met = candidates.select("key_id", "key_text").distinct()
    texts = (docs.select(F.col(id_col).alias("__id"), *key, F.col(text_col).alias("__text"))
             .join(met, ["key_id", "key_text"]).withColumn("own", F.array_distinct(shingles(F.col("__text"), lengths))))
    return (texts.select("__id", "key_id", "key_text", "own")
            .join(candidates, ["key_id", "key_text"]).join(sketches.drop("sketch"), "item")
            .select(F.col("__id").alias(id_col), "key_id", "key_text", F.col("item").alias(item_id),
                    F.col("size").alias("n_shingles"), F.size(F.array_intersect("parts", "own")).alias("n_found"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("containment") >= containment).distinct())


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **search) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Items of one or two common words stand in most documents; leave such items
    out of ``items`` if they shouldn't remove those.
    """
    gone = (find_contained_items(docs, items, id_col, text_col, **search)
            .select("key_id", "key_text").distinct())
    return tables.keyed_rows(docs, id_col, text_col).join(gone, ["key_id", "key_text"], "left_anti").select("row.*")
