"""Jobs of the form ``(spark, data_dir) -> DataFrame`` that run each operator over a full corpus.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding). The jobs
return digests instead of texts and token ids, so that their results are small enough to audit and
to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    trim,
    unhex,
    xxhash64,
)

from cohortlab.llm.bpe import ByteBpe
from cohortlab.llm.filter_audit import audit_filters
from cohortlab.llm.fingerprints import fingerprint
from cohortlab.llm.language import fit_language_model
from cohortlab.llm.licence_templates import LICENCE_NAMES
from cohortlab.llm.licences import scan_licences
from cohortlab.llm.manifest import leaf_digest, build_merkle_manifest
from cohortlab.llm.mixing import Mix, mix_sources, round_robin_weights
from cohortlab.llm.neighbours import nearest_neighbours
from cohortlab.llm.packing import pack_pieces
from cohortlab.llm.quality import document_statistics, fit_quality_model, quality_score
from cohortlab.llm.sequences import build_training_sequences
from cohortlab.llm.sharding import assign_shards, links_by_value
from cohortlab.llm.simhash import find_near_duplicate_groups
from cohortlab.llm.substrings import remove_repeated_passages
from cohortlab.llm.texts import text_bytes, word_counts
from cohortlab.llm.tokens import tokenize_documents
from cohortlab.operators.joins import split_join
from cohortlab.sources.workspace import materialize

QUALITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    docs = read_table(spark, data_dir)
    features = materialize(
        docs.select("doc_id", document_statistics().alias("statistics"))
    )
    held_out = _assign_fold(5).eqNullSafe(0)
    model = fit_quality_model(
        features, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return features.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    ).withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    irregular_whitespace = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(regexp_replace("dedup.text", irregular_whitespace, " "))
    digest = sha2(text_bytes(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "dedup.n_words", "dedup.n_removed", digest)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    path = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_documents(
        read_table(spark, data_dir), path, end_id=END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def build_standard_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build sequences of up to 1024 token ids from ``docs`` using the standard tokenizer."""
    path = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return build_training_sequences(docs, path, end_id=END_OF_DOCUMENT)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate MIT, Apache and GPL licence names in each document and list all matching licences."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(LICENCE_NAMES)
    )
    scanned = scan_licences(read_table(spark, data_dir)).withColumn(
        "names", name_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.start").alias("first_word"),
        array_max("names.start").alias("last_word"),
        format_labels("names").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def build_standard_mixture(docs: DataFrame) -> Mix:
    """Mix sources with round-robin weights 3, 1, 2 and a budget of 1.5x the total word count."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS), budget=MIX_BUDGET)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``build_standard_mixture`` samples from each document."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix = build_standard_mixture(read_table(spark, data_dir)).decisions()
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because assignments depend on the
    whole corpus, so a document has no guaranteed shard if the shard count increases by one.
    """
    text = text_bytes("text")
    docs = materialize(
        read_table(spark, data_dir).select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
        )
    )
    content_key = struct("size", "text_crc32", "text_hash").alias("identity")
    links = links_by_value(docs.select("doc_id", content_key), "identity")
    return assign_shards(docs.drop("text_hash"), links, shards=shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint, to be stored and compared against a later crawl."""
    return read_table(spark, data_dir).select(
        "doc_id", fingerprint().alias("fingerprint")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir)
    held_out = _assign_fold(4).eqNullSafe(2)
    predictions = fit_language_model(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    language = col("found.language").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), language, "found.score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    bpe = ByteBpe(spark, tokenizer_path(RANKS_FILE, tokenizer_dir))
    round_trips = read_table(spark, data_dir).select(
        "doc_id", bpe.round_trip().alias("trip")
    )
    # Strip the brackets with substring; trim would use eight bytes of heap per input byte.
    ids_csv = substring("json", 2, octet_length("json") - 2)
    return round_trips.withColumn("json", to_json("trip.ids")).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five standard filters remove per source, at each step of every filter order.

    A text fails A with under 200 words, B if under half of them are distinct, C if over 2% of its
    characters are A to Z, D with any of ``#$%&*|``, and E if a smaller id has the same text by
    SHA-256. A null text or source is treated as empty. A row with a null id is never a duplicate
    and has no label. A document with several labels is good, or toxic, if any label marks it so.
    """
    text = coalesce("text", lit(""))
    counts = word_counts()
    text_filters = {
        "A": counts["words"] < 200,
        "B": 100 * counts["distinct"] < 50 * counts["words"],
        "C": 50 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    flagged = materialize(
        read_table(spark, data_dir).select(
            "doc_id",
            coalesce("source", lit("")).alias("source"),
            unhex(sha2(text, 256)).alias("digest"),
            *(fails.alias(name) for name, fails in text_filters.items()),
        )
    )
    digests = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    joined = split_join(
        flagged, materialize(digests.filter("rows > 1")), ["digest"], "rows", "left"
    )
    flag_counts = joined.groupBy(
        "doc_id", "source", *text_filters, expr("doc_id > first AS E")
    ).count()

    loss_labels = {"good_lost": "quality", "toxic_lost": "toxic"}
    by_id = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = by_id.agg(
        *(bool_or(col(label) == 1).alias(name) for name, label in loss_labels.items())
    )
    filters, losses = (
        {name: col(name) for name in names} for names in ("ABCDE", loss_labels)
    )
    labelled = flag_counts.join(labels, "doc_id", "left")
    return audit_filters(labelled, filters, losses=losses, weight="count").steps()


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest, language and corpus Merkle roots, and inclusion proof."""
    docs = read_table(spark, data_dir)
    return build_merkle_manifest(
        docs.select("doc_id", "lang", leaf_digest().alias("leaf"))
    )


JOBS = {
    job.__name__: job
    for job in (
        balanced_shards,
        bpe_round_trip,
        corpus_manifest,
        document_fingerprints,
        filter_interactions,
        language_predictions,
        licence_scan,
        nearest_embeddings,
        packed_sequences,
        quality_scores,
        simhash_groups,
        source_mix,
        substring_dedup,
    )
}
