"""Test that held-out data does not leak into model training. The corpus and its labels are synthetic."""

import zlib

import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import rows
from tierhouse.llm import jobs


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def corpora(spark, tmp_path_factory) -> list[str]:
    """Write two corpora and return their paths: one with correct labels, one with all held-out labels corrupted."""
    folders = [str(tmp_path_factory.mktemp("corpus")) for _ in range(2)]
    texts = [
        generate_text(n, 30, ("ba ko ri", "κα λο μι")[n % 2])
        + " zorg zorgs" * (n % 5 == 0)
        for n in range(120)
    ]
    for folder, is_corrupted in zip(folders, (False, True)):
        docs = [
            (n, text, "zz" if is_corrupted and is_held_out(n) else "ab"[n % 2])
            for n, text in enumerate(texts)
        ]
        labels = [
            (n, int((n % 5 == 0) != (is_corrupted and is_held_out(n))))
            for n in range(len(texts))
        ]
        documents(spark, docs, "doc_id bigint, text string, lang string").write.parquet(
            f"{folder}/documents.parquet"
        )
        documents(spark, labels, "doc_id bigint, toxic bigint").write.parquet(
            f"{folder}/labels.parquet"
        )
    return folders


@pytest.mark.parametrize(
    "job",
    [jobs.language_predictions, jobs.toxicity_scores],
    ids=lambda job: job.__name__,
)
def test_held_out_labels_do_not_affect_predictions(spark, corpora, job):
    baseline_rows, corrupted_rows = (rows(job(spark, folder)) for folder in corpora)
    assert baseline_rows == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in corrupted_rows
    ]
    assert [row[:2] for row in baseline_rows] == [
        (n, is_held_out(n)) for n in range(120)
    ]
