"""Build packed token sequences from documents for model training.

Texts are tokenized once into a table of pieces. Packing is planned on the metadata columns alone.
The token ids are then shuffled once to join their placements, and once more for short pieces.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from cohortlab.llm.packing import assemble_sequences, pack_pieces
from cohortlab.llm.tokens import narrowest_id_type, tokenize_documents
from cohortlab.operators.ordering import running_total
from cohortlab.sources.workspace import ScratchScope, materialize

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def build_training_sequences(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 1_024
) -> DataFrame:
    """Return one row per ``sequence_id`` (contiguous from 0) with up to ``capacity`` token ``ids``.

    Read the ids with ``numpy.frombuffer(row.ids, row.id_type)``. The arrays ``doc_ids``,
    ``copies``, ``starts`` and ``offsets`` give each piece's source document, copy index, token
    offset in the document and token offset in the sequence.

    Every row is packed in full and followed by ``end_id``; null or empty text yields only that id.
    Rows with the same id, including null, are numbered as copies from 0 and placed independently.
    Ties between pieces are broken by a hash, so the output is deterministic. Other columns are
    ignored, and empty input produces no sequences.
    """
    id_type = narrowest_id_type(tokenizer_file, end_id)
    tokenized = tokenize_documents(
        docs, tokenizer_file, end_id=end_id, max_tokens=capacity, id_type=id_type
    )
    pieces = materialize(
        tokenized.withColumn("serial", monotonically_increasing_id()), codec="zstd"
    )
    with ScratchScope() as scratch:
        is_first_piece = (col("piece") == 0).cast("int")
        copy_counts = running_total(
            pieces.drop("ids"), ["doc_id"], ["serial"], None, is_first_piece
        )
        numbered = copy_counts.withColumn("copy", col("running") - 1).drop(
            "running", "group_total"
        )
        packed = pack_pieces(
            numbered, capacity=capacity, identity=("doc_id", "copy", "piece")
        )
        placements = materialize(
            packed.select("serial", "copy", "sequence_id", "offset")
        )
        placements = scratch.keep(_permute_sequence_ids(placements))
    placed_pieces = pieces.join(placements.hint("shuffle_hash"), "serial")
    sequences = assemble_sequences(
        placed_pieces, capacity, copies="copy", starts="start"
    )
    return sequences.withColumn("id_type", lit(id_type.str))


def _permute_sequence_ids(placements: DataFrame) -> DataFrame:
    """Permute sequence ids to spread out adjacent sequences, whose pieces have similar lengths."""
    n_sequences = (placements.agg(F.max("sequence_id")).first()[0] or 0) + 1
    strides = count(round(_GOLDEN_SECTION * n_sequences))
    stride = next(stride for stride in strides if math.gcd(stride, n_sequences) == 1)
    permuted_id = col("sequence_id").cast("decimal(19, 0)") * stride % n_sequences
    return placements.withColumn("sequence_id", permuted_id.cast("long"))
