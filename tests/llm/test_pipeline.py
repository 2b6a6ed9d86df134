"""End-to-end tests that each pipeline stage's changes propagate to the packed sequences."""

import subprocess
import sys
from itertools import count

import numpy as np
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

import corpus_pipeline
from sluicebox.llm import jobs
from sluicebox.sources.scratch import materialize
from tests.llm.documents import (
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

OTHER_PYTHON_JOBS = (
    jobs.page_main_texts,
    jobs.source_fingerprints,
    jobs.token_round_trip,
    jobs.document_token_counts,
)


def test_each_stage_drops_or_modifies_only_targeted_rows(spark, word_tokenizer):
    clean_rows = [
        (n, generate_text(80, n, lang), lang)
        for n, lang in enumerate(["en", "de"] * 60)
    ]
    # The email address is synthetic test data.
    pii_row = (200, generate_text(80, "private") + " kim@example.org", None, None)
    dropped_by_stage = {
        "language": [(300, None), (301, "1 2 3 4 5 6 7 8 9 10 11")],
        "quality": [
            (302, generate_text(5)),
            (303, generate_text(80).replace(" ", "### ")),
        ],
        "near_duplicates": [
            clean_rows[0],
            (304, clean_rows[1][1] + " ver", "de"),
            (None, clean_rows[2][1]),
        ],
    }
    rows = [
        *clean_rows,
        pii_row,
        *(row for cases in dropped_by_stage.values() for row in cases),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs = with_conflicting_columns(docs)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result = materialize(stage(spark, docs, ""))
        for row in dropped_by_stage.get(name, []):
            rows.remove(row)
        assert result.dtypes == docs.dtypes
        assert to_multiset(result.select("doc_id").collect()) == to_multiset(
            row[:1] for row in rows
        )
        docs = result

    assert docs.filter("n_chars != length(text)").isEmpty()
    expected_texts = {
        row[0]: row[1].replace("kim@example.org", "[EMAIL]") for row in rows
    }
    reference_tokenizer = word_tokenizer[1]
    packed = packing_stage(spark, docs, "").collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed} == {
        doc_id: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }


def test_handles_empty_input_and_tasks_unpickle_without_package_installed(
    spark, no_docs, sample_dir, tmp_path, monkeypatch
):
    def serialize_and_save(
        serializer, task, original_dumps=CloudPickleSerializer.dumps, task_ids=count()
    ):
        pickled = original_dumps(serializer, task)
        if not isinstance(task, Broadcast):
            (tmp_path / f"{next(task_ids)}.task").write_bytes(pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_save)
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    for job in OTHER_PYTHON_JOBS:
        job(spark, sample_dir)
    task_files = list(tmp_path.glob("*.task"))
    unpickle_script = (
        "import pickle, sys; [pickle.load(open(task, 'rb')) for task in sys.argv[1:]]"
    )
    assert len(task_files) > 10
    subprocess.run(
        [sys.executable, "-I", "-c", unpickle_script, *task_files],
        cwd=tmp_path,
        check=True,
    )
