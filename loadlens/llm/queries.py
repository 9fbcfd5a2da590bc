"""The corpus operators applied to stored tables, each a function of (spark, tables folder)."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm import (alignment, chat, collocations, decontaminate, simhash, substring_dedup, subwords,
                          suffix_dedup, topk, toxicity, url_filter, warc)
from loadlens.sources.tables import read_table


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 3 bits)."""
    out = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), usable=~held_out)
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs, respace=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, with the place."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))


def subword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    vocabulary = subwords.load_vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return subwords.decode(subwords.encode(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        F.col("text").eqNullSafe(F.col("decoded")).alias("lossless"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five with the highest integer inner product."""
    rows = read_table(spark, tables_dir, "embeddings")
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(parts, lambda x: F.floor(x * 256).cast("long")).alias("vector"))
    return topk.top_k(rows.where("vec_id % 50 = 0"), rows, k=5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into WARC bundles and list what the bundles hold."""
    bundles = warc.write_bundles(read_table(spark, tables_dir, "pages"))
    return warc.read_bundles(bundles).select("page_id", "payload_bytes", "payload_digest",
                                             "record_type", "refers_to")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest turns and loss texts per conversation."""

    def run(batches):
        held, state = None, None

        def row():
            return (held[0], state["n"], state["turns"].hexdigest(), state["loss_n"],
                    state["loss"].hexdigest(), state["chars"])

        for batch in batches:
            rows = []
            for conv_id, formatted, spans in zip(*[batch.column(c).to_pylist()
                                                   for c in ("conv_id", "formatted", "loss_spans")]):
                if held != (conv_id,):
                    if held:
                        rows.append(row())
                    held = (conv_id,)
                    state = {"n": 0, "loss_n": 0, "chars": 0, "turns": hashlib.sha256(), "loss": hashlib.sha256()}
                state["chars"] += len(formatted)
                for role, text in chat.parse_turns(formatted):
                    state["n"] += 1
                    state["turns"].update(f"{role}\n{text}\n".encode())
                for text in chat.loss_texts(formatted, spans):
                    state["loss_n"] += len(text)
                    state["loss"].update(text.encode())
            yield as_batch(rows)
        if held:
            yield as_batch([row()])

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def as_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)],
                                          names=columns)

    return chat.format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by five rules and by its words."""
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")], "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones."""
    return suffix_dedup.remove_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual their links are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    documents, index = alignment.build_index(docs, alignment.load_files())
    return alignment.score_documents(documents, index, alignment.pair_counts(index)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def top_collocations(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language, of those that occur 100 times or more."""
    found = collocations.collocations(read_table(spark, tables_dir, "documents"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
