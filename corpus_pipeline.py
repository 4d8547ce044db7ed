"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the full output of the
previous stage. All but the last preserve the columns of ``docs``, including extra columns of any
name. Every stage returns an empty DataFrame for empty input. This module is part of
``cohortlab.llm``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from cohortlab.llm.frames import unique_column_name
from cohortlab.llm.language import fit_language_model
from cohortlab.llm.queries import (
    read_table,
    build_standard_mixture,
    build_standard_sequences,
)
from cohortlab.llm.simhash import drop_near_duplicates
from cohortlab.llm.substrings import remove_repeated_passages
from cohortlab.sources.workspace import ScratchScope, save_table

logger = logging.getLogger(__name__)

# Below this score, almost none of a text's n-grams match a language in the corpus.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents detected as one of ``languages``, by default any labelled in ``docs``.

    Detection uses the full text and ignores the row's own ``lang``, which is filled in if null.
    Null texts and texts with no letters are dropped. Duplicate rows are kept or dropped together,
    and ties go to the first language in code point order. Requesting a language with no labelled
    documents raises ``ValueError``. If there are no labels at all, a warning is logged and every
    text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if (unknown := model.unknown(languages or ())) and not docs.isEmpty():
        raise ValueError(
            f"no document is labelled with {', '.join(unknown)}, so none can be found"
        )
    if model.profiles.isEmpty():
        logger.warning(
            "no language can be learned, so only texts without a letter are dropped"
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "found")
    language = col(temp_col)["language"]
    score = col(temp_col)["score"]
    is_requested = lit(True) if languages is None else language.isin(*languages)
    # Filter via explode: a predicate on the struct would be pushed down and run detection twice.
    accepted_language = when(
        is_requested & (score >= MIN_LANGUAGE_SCORE), array(language)
    )
    filtered_df = model.identify(docs, name=temp_col).withColumn(
        temp_col, explode(accepted_language)
    )
    return filtered_df.withColumn("lang", coalesce("lang", temp_col)).drop(temp_col)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates by full-text SimHash, keeping the first document of each group.

    Null texts and texts with no words form one group. Ties on ID, including duplicate rows, are
    resolved by keeping the text that sorts first. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, from texts of any length.

    Documents with all their words removed are dropped. Those with none removed, including null or
    empty texts, are unchanged. Rows sharing an ID, including duplicate rows, are not deduplicated
    against each other, and rows with a null ID are excluded from matching.
    """
    temp_col = unique_column_name(docs, "dedup")
    result = col(temp_col)
    is_unchanged = result["n_removed"] == 0
    updates = {"text": result["text"]}
    if "n_chars" in docs.columns:
        length = F.length(result["text"]).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_unchanged, col("n_chars")).otherwise(length)
    # Filter via explode: a predicate on the struct would be pushed down and run the automata twice.
    accepted_result = when(
        is_unchanged | (result["n_removed"] < result["n_words"]), array(result)
    )
    deduped_df = remove_repeated_passages(docs, name=temp_col).withColumn(
        temp_col, explode(accepted_result)
    )
    return deduped_df.withColumns(updates).drop(temp_col)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample (up to 2x) documents so each source has its target share of words.

    Texts are never truncated, and an upsampled copy keeps its ``doc_id``. Rows with no words are
    dropped. Null is treated as its own source. Duplicate rows are sampled equally often, and ties
    are broken by hash.
    """
    return build_standard_mixture(docs).take(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence of up to 1024 token IDs, with its source documents.

    Long texts are split into chunks, and a null or empty text yields only its end token. Rows with
    a shared or null ID get a copy number and are packed separately. Ties are broken by hash.
    """
    return build_standard_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    languages: Collection[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` in ``sf_dir``, optionally filtered to ``languages``.

    Each stage's output is written as Parquet to the shared folder and read back, so losing an
    executor recomputes at most part of one stage. It is deleted as soon as the next is written. If
    ``out_dir`` is set, the final output is saved there permanently as a new ``sequences`` table.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    with ScratchScope() as pipeline_scope:
        docs, previous_outputs = read_table(spark, sf_dir), []
        for stage in (partial(first_stage, languages=languages), *remaining_stages):
            with ScratchScope() as stage_scope:
                stage_df = stage(spark, docs, sf_dir)
                if out_dir and stage is remaining_stages[-1]:
                    return save_table(stage_df, f"{out_dir}/sequences")
                docs = stage_scope.keep(stage_df)
            pipeline_scope.release(*previous_outputs)
            previous_outputs = [docs]
        return pipeline_scope.keep(docs)
