"""Test the pipeline stages and the invariants shared by all corpus jobs."""

import io
import pickle
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlab.llm import queries
from cohortlab.sources.workspace import save_table
from tests.checks import collect_sorted
from tests.llm.corpora import make_documents, generate_text, with_conflicting_columns

COLUMNS = {
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.packed_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,"
    "ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.licence_scan: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
    "copies:int,rate:double",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.document_fingerprints: "doc_id:bigint,fingerprint:binary",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.filter_interactions: "part:string,filter_order:string,step:int,kept:bigint,"
    "removed:bigint,redundant:bigint,unique_fails:bigint,good_lost:bigint,toxic_lost:bigint,"
    "shapley:bigint",
    queries.corpus_manifest: "doc_id:bigint,lang:string,leaf:string,subroot:string,root:string,"
    "proof:array<struct<left:string,right:string>>",
}


@pytest.fixture
def executors_without_the_library(monkeypatch):
    """Fail if serialised task code would require the library to be installed on executors."""
    original_dumps = CloudPickleSerializer.dumps

    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith(
                "cohortlab"
            ), f"{module}.{name} was sent by name"
            return (
                int
                if module.endswith("broadcast")
                else super().find_class(module, name)
            )

    def validating_dumps(serializer, obj):
        RestrictedUnpickler(
            io.BytesIO(payload := original_dumps(serializer, obj))
        ).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", validating_dumps)


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
@pytest.mark.usefixtures("executors_without_the_library")
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus_dir, job
):
    result = job(spark, empty_corpus_dir)
    assert (result.schema.simpleString(), result.collect()) == (
        f"struct<{COLUMNS[job]}>",
        [],
    )


def decode_documents(sequences) -> dict[tuple, str]:
    """Reassemble and decode the text of each (doc_id, copy) from the packed sequences."""
    pieces = defaultdict(dict)
    for row in sequences.collect():
        parts = np.split(np.frombuffer(row.ids, row.id_type), row.offsets[1:])
        for *key, start, ids in zip(
            row.doc_ids, row.copies, row.starts, parts, strict=True
        ):
            pieces[tuple(key)][start] = ids.tolist()
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.TOKENIZER_FILE))
    doc_tokens = {
        key: [n for pos in sorted(by_start) for n in by_start[pos]]
        for key, by_start in pieces.items()
    }
    assert all(ids[-1] == queries.END_OF_DOCUMENT for ids in doc_tokens.values())
    return {key: tokenizer.decode(ids[:-1]) for key, ids in doc_tokens.items()}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    first = generate_text(300, 1)
    second = generate_text(200, 2)
    texts = {
        1: first,
        2: f"{second}\n",
        3: first.upper().replace("É", "é"),
        4: f"{generate_text(20, 4)}\n{generate_text(60, 1)} {generate_text(9, 5)}",
        5: generate_text(70, 2),
        6: "404 404",
        7: None,
        8: "漢字だけ",
    }
    rows = [
        (n, text, None if n in (2, 8) else "xx", "a", -1) for n, text in texts.items()
    ]
    docs = make_documents(
        spark, [*rows, rows[0]], ", lang string, source string, n_chars long"
    )
    docs = with_conflicting_columns(docs, "dedup copies place score fingerprint size")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage_input = results[-1] if results else docs
        results.append(
            save_table(stage(spark, stage_input, str(tmp_path)), str(tmp_path / name))
        )
    language_filtered, doc_deduped, substring_deduped, mixed, packed = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert collect_sorted(language_filtered, "doc_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted(doc_deduped, "doc_id") == [(1,), (2,), (4,), (5,)]
    remaining_text = f"{generate_text(20, 4)}\n{generate_text(9, 5)}"
    expected = [
        (1, first, -1),
        (2, texts[2], -1),
        (4, remaining_text, len(remaining_text)),
    ]
    assert collect_sorted(substring_deduped, "doc_id", "text", "n_chars") == expected
    assert set(collect_sorted(mixed)) == set(collect_sorted(substring_deduped))
    assert abs(sum(len(row.text.split()) for row in mixed.collect()) - 1.5 * 529) <= 150
    assert {row.lang for row in language_filtered.collect()} == {"xx"}
    decoded = sorted(
        (doc_id, text) for (doc_id, _), text in decode_documents(packed).items()
    )
    assert decoded == collect_sorted(mixed, "doc_id", "text")


def test_pipeline_preserves_long_texts_and_null_id_rows(spark, tmp_path):
    texts = {1: generate_text(60_000, 1), None: generate_text(99, 2)}
    rows = [(n, text, "xx", None, None) for n, text in texts.items()] + [(None,) * 5]
    docs = make_documents(
        spark, [*rows, rows[1]], ", lang string, source string, n_chars long"
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = save_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
    decoded = decode_documents(docs)
    assert decoded.keys() >= {(1, 0), (None, 0), (None, 1)}
    assert all(text == texts[doc_id] for (doc_id, _), text in decoded.items())


def test_language_stage_filters_by_detected_language_and_reports_missing_labels(
    spark, caplog
):
    english = "the other one and then the dog"
    greek = "πάνω από τον σκύλο"
    rows = [
        (1, english, "en"),
        (2, greek, "el"),
        (3, "then the other", None),
        (4, "42", "en"),
    ]
    docs = make_documents(spark, [*rows, (5, "από τον", "en")], ", lang string")
    stage = corpus_pipeline.keep_known_languages
    english_docs = stage(spark, docs, "", languages=["en"])
    assert collect_sorted(english_docs, "doc_id", "lang") == [(1, "en"), (3, "en")]
    with pytest.raises(ValueError, match="labelled with fr,"):
        stage(spark, docs, "", languages=["en", "fr"])
    unlabelled = docs.selectExpr("doc_id", "text", "string(NULL) AS lang")
    assert collect_sorted(stage(spark, unlabelled, ""), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert "no language can be learned" in caplog.text


def test_run_writes_full_shuffled_sequences_and_cleans_up(
    spark, corpus_dir, out_dir, monkeypatch
):
    shared_dir = out_dir.with_name("shared")
    monkeypatch.setattr(
        "cohortlab.sources.workspace.shared_folder", lambda _: str(shared_dir)
    )
    corpus_pipeline.run(spark, corpus_dir, out_dir=out_dir)
    assert list(shared_dir.iterdir()) == []
    token_counts = Counter()
    sequences_by_piece = defaultdict(list)
    for row in spark.read.parquet(str(out_dir / "sequences")).collect():
        token_counts[row.sequence_id] += len(np.frombuffer(row.ids, row.id_type))
        for piece in zip(row.doc_ids, row.starts, strict=True):
            sequences_by_piece[piece].append(row.sequence_id)
    assert sorted(token_counts) == list(range(len(token_counts)))
    assert max(
        token_counts.values()
    ) == 1_024 and token_counts.total() > 0.98 * 1_024 * len(token_counts)
    gaps = [
        abs(ids[0] - ids[1]) for ids in sequences_by_piece.values() if len(ids) == 2
    ]
    assert len(gaps) > 300 and sum(gap <= 1 for gap in gaps) < 0.03 * len(gaps)


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
