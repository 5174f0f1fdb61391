from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error

from corpus_pipeline import STAGES, run
from tests.build import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, replace_words
from wattline.llm.frames import read_table


def write_corpus(spark, folder, docs, labels, items) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    item = prose(500, 30)
    clean = {n: prose(n, 1_500 if n == 1 else 150) for n in range(40)}
    # Deliberately corrupted prose.
    spam = {n: prose(n).replace(" ", "### ") for n in range(40, 60)}
    duplicates = {60: clean[0], 61: replace_words(clean[1], 700)}
    contaminated = {62: f"{prose(62)} {item} {prose(63)}"}
    rows = [*(clean | spam | duplicates | contaminated).items(), (2, clean[2])]
    rows += [(None, text) for text in EDGE_CASE_TEXTS]
    conflicting_cols = dict.fromkeys(
        ["score", "fingerprint", "item_id", "token_ids", "a.b"], lit("x")
    )
    docs = documents(spark, rows).withColumns(conflicting_cols)
    labels = [(n, int(n in clean)) for n in range(0, 60, 2)]

    result = run(
        spark,
        write_corpus(spark, tmp_path, docs, labels, [(1, item)]),
        f"{tmp_path}/out",
    )
    expected_ids_by_stage = [
        [*clean, 2, *duplicates, *contaminated],
        [*clean, *contaminated],
        [*clean],
    ]
    for (name, _), expected in zip(STAGES, expected_ids_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == docs.dtypes
        assert [
            n for (n,) in collect_sorted(stage_df, "doc_id") if n is not None
        ] == sorted(expected)
    digests = [(n, sha256(text.encode()).hexdigest()) for n, text in clean.items()]
    assert (
        collect_sorted(result.dropna(subset="doc_id"), "doc_id", "decoded_sha256")
        == digests
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                return docs.withColumn(
                    "text", raise_error("stopped by the test").cast("string")
                )
            return docs.filter(col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [make_drop_stage(n) for n in range(3)]
    )
    corpus_dir = write_corpus(
        spark, tmp_path, documents(spark, enumerate("abcd")), [], []
    )
    output_dir = tmp_path / "out"
    with pytest.raises(Exception, match="stopped by the test"):
        run(spark, corpus_dir, str(output_dir))
    (output_dir / "without_1").mkdir(exist_ok=True)
    (output_dir / "without_1" / "half.parquet").write_bytes(b"PAR1")

    assert collect_sorted(run(spark, corpus_dir, str(output_dir), resume=True)) == [
        (3, "d")
    ]
    assert started_stages == [0, 1, 1, 2]
    assert len(list(output_dir.glob("_unfinished/*/half.parquet"))) == 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(spark, corpus_dir, str(output_dir))


def test_empty_corpus_produces_empty_result(spark, tmp_path):
    assert run(
        spark, write_corpus(spark, tmp_path, documents(spark, []), [], [])
    ).isEmpty()


def test_retains_most_sample_documents_and_removes_duplicates(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    digests = collect_sorted(run(spark, corpus_dir), "decoded_sha256")
    assert len(digests) == len(set(digests))
    input_count = read_table(spark, corpus_dir, "documents").count()
    assert len(digests) / input_count == pytest.approx(0.78, abs=0.1)
