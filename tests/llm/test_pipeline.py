from collections import Counter

import corpus_pipeline
from tableferry.llm.frames import materialize
from tests.llm.samples import generate_text, table, with_conflicting_columns

DOCUMENTS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int"


def test_each_stage_removes_only_the_expected_rows(spark, tmp_path):
    clean = [
        (n, generate_text(n, 120), "aa" if n % 9 else None, ["a", "b", None][n % 3])
        for n in range(90)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted = [
        (n, generate_text(n, 120).upper().replace(" ", "!! "), "aa", "a")
        for n in range(100, 140)
    ]
    duplicates = [
        (200, clean[1][1], "aa", "b"),
        (201, clean[2][1] + " ko", "aa", "b"),
        clean[3],
    ]
    invalid = [
        (300, None, "aa", "a"),
        (301, "", None, None),
        (None, "1234 %", "aa", "b"),
    ]
    labels = [(row[0], int(row in clean)) for row in clean + corrupted]
    table(spark, labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    docs = input_docs = with_conflicting_columns(
        table(spark, clean + corrupted + duplicates + invalid, DOCUMENTS)
    )
    stage_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert stage_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + corrupted + duplicates, clean + duplicates, clean)
    ]
    assert stage_counts[3] == stage_counts[4] and set(stage_counts[3]) <= set(
        stage_counts[2]
    )
    assert (stage_counts[3].total(), max(stage_counts[3].values())) == (135, 2)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, ddl in (("documents", DOCUMENTS), ("labels", LABELS)):
        table(spark, [], ddl).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
