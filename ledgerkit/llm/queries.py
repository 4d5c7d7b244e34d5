"""The corpus operators applied to a folder of tables, each over all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import (centroids, decontamination, infilling, language_model, ngram_join, packing, pii, quality, quality_rules,
                           repeats, toxicity, url_filter, vector_search)
from ledgerkit.llm.linear import remainder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a third of the ids is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.filter(remainder("doc_id", 3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the ids is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    seen = remainder("doc_id", 5) != 0
    trained = toxicity.fit_toxicity(docs.filter(seen), labels.filter(seen))
    return toxicity.score_toxicity(docs, trained).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row a piece, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with up to a fifth of its words replaced."""
    return decontamination.find_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the certain ones."""
    docs = table(spark, data_dir, "documents")
    kinds = list(pii.PATTERNS)
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", F.concat_ws(":", "kind", "start", "end").alias("span"))
    listed = lambda name: F.array_join(F.transform(F.array_sort(name), lambda s: s["span"]), ",")
    found = pii.find_spans(docs).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        *(F.count_if((F.col("kind") == k) & F.col("certain")).alias(f"n_{k}") for k in pii.BASE_PATTERNS),
        F.collect_list(F.when(F.col("certain"), span)).alias("base"), F.collect_list(span).alias("every"))
    rows = docs.select("doc_id", pii.text_hash().alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(found, same, "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in pii.BASE_PATTERNS),
        F.sha2(F.coalesce(listed("base"), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(listed("every"), F.lit("")).alias("spans"))


# Hosts, beginnings of paths, and what becomes of pages there.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules, followed through redirects and canonical links, block."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES))))
    return url_filter.judge_pages(table(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return ngram_join.group_documents(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.best_matches(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document; a seventh of the ids is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 7) == 2
    return language_model.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes and more that occur again."""
    return repeats.remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules, fitted to the labelled documents, keep it."""
    docs = table(spark, data_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, table(spark, data_dir, "labels")))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among forty, with how tight the clusters are and a digest of each centroid."""
    members, clusters = centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
    summary = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(clusters.agg(F.sum("inertia")).first()[0]).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after the fill-in-the-middle transformation, as digests of the result and of the text rebuilt from it."""
    return infilling.fill_in_middle(table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"))
