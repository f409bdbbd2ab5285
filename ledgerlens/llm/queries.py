"""Corpus jobs over one data folder: each applies one operator to a whole table and reports its result in short form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints, language, license_scan, line_dedup, mixing, near_duplicates, neighbours, ngram_join, packing, quality, url_rules
from ledgerlens.llm.common import settled
from ledgerlens.sources.tables import read_table

# Hosts (with subdomains) and path starts that are always allowed or blocked.
URL_RULES = [
    url_rules.host_rule("org", "/", "allow"),
    url_rules.host_rule("example.org", "/es/", "block"),
    url_rules.host_rule("example.org", "/en/1", "block"),
    url_rules.host_rule("com", "/fr/", "allow"),
    url_rules.host_rule("com", "/de/", "block"),
    *map(url_rules.word_rule, url_rules.UNWANTED_HOST_WORDS),
]

# Phrases that every license report must count.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; token ids are reported as a checksum."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"))
    short = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(settled(short))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses and rights statements of every document.

    The score is the share of detections that name a definite license rather
    than a family or a bare reservation of rights; 0 without detections.
    """
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"), LICENSE_PHRASES)
    phrases = F.filter("detections", lambda d: d.phrase)
    definite = F.filter("detections", lambda d: ~d.label.isin("gpl", "lgpl", "agpl", "bsd", "apache", "reserved", "proprietary"))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases.first_word).alias("first_word"), F.array_max(phrases.first_word).alias("last_word"),
        _labels(phrases).alias("base_labels"), _labels(F.col("detections")).alias("labels"),
        (F.size(definite) / F.greatest(F.size("detections"), F.lit(1))).cast("double").alias("score"))


def _labels(detections):
    return F.array_join(F.array_sort(F.array_distinct(detections.label)), ",")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, searched among all vectors."""
    vectors = neighbours.usable_vectors(read_table(spark, data_dir, "embeddings"))
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(language.training_sample(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents share; the remaining text is reported as a checksum."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, an edited version of it and the next document, and compare them.

    The edited text replaces the last third by the start of the next
    document, by descending doc_id; the last is followed by the first.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = fingerprints.with_next_text(docs.withColumn("passages", fingerprints.passage_digests(F.col("text"))))
    n_chars = F.char_length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_text", F.lit(1), third))
    versions = settled(
        paired.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "passages", "next_passages")
        .select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            "passages", fingerprints.passage_digests(F.col("edited")).alias("edited_passages"), "next_passages"))
    rows = versions.select("row", "passages", "edited_passages", "next_passages").repartition("row")
    versions_of = F.array(
        F.struct(F.lit("edited").alias("other"), F.col("edited_passages").alias("new")),
        F.struct(F.lit("next").alias("other"), F.col("next_passages").alias("new")))
    pairs = rows.select("row", F.col("passages").alias("old"), F.explode(versions_of).alias("p")).select("row", "old", "p.*")
    differing = fingerprints.compare_versions(pairs, ["row", "other"])
    by_document = differing.groupBy("row").agg(
        F.max(F.when(F.col("other") == "edited", F.col("n_different"))).alias("edited_differs"),
        F.max(F.when(F.col("other") == "next", F.col("n_different"))).alias("next_differs"))
    own = fingerprints.fingerprint_texts(rows.select("row", "passages"), ["row"])
    changed = fingerprints.fingerprint_texts(rows.select("row", F.col("edited_passages").alias("passages")), ["row"])
    sizes = {f"n_{c}": F.size(c) for c in ("passages", "edited_passages", "next_passages")}
    short = versions.withColumns(sizes).drop("passages", "edited_passages", "next_passages")
    joined = short.join(by_document, "row", "left").join(own, "row", "left").join(changed.withColumnRenamed("fingerprint", "edited_fingerprint"), "row", "left")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256",
        *(F.coalesce(c, fingerprints.no_passages()).alias(c) for c in ("fingerprint", "edited_fingerprint")),
        fingerprints.likeness(F.col("n_passages"), F.col("n_edited_passages"), F.col("edited_differs")).alias("near_edited"),
        fingerprints.likeness(F.col("n_passages"), F.col("n_next_passages"), F.col("next_differs")).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from weak labels."""
    return quality.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by three-word sequences that overlap by nine tenths or more."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
