"""Test that retrying partially completed tasks produces identical files and results."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from tests.llm.corpus import documents, mutate_words, random_words, text
from tests.llm.test_warc import read_warc_files, pages
from wheelsdown.llm.near_duplicates import drop_near_duplicates
from wheelsdown.llm.queries import BYTE_PAIR_MODEL, tokenizer_file
from wheelsdown.llm.substrings import remove_duplicate_substrings
from wheelsdown.llm.token_store import read_tokens, write_tokens
from wheelsdown.llm.warc import read_manifest, write_archive


@pytest.fixture
def dying_tasks(spark, monkeypatch, tmp_path):
    """Return a context manager that fails each mapInArrow's partition 0 once, after one batch."""
    df_class = type(spark.range(0))
    failure_marker = tmp_path / "died"
    map_in_arrow = df_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            task_context = TaskContext.get()
            for batch in func(batches):
                yield batch
                if task_context.partitionId() == task_context.attemptNumber() == 0:
                    failure_marker.touch()
                    raise OSError("A failure made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    @contextmanager
    def inject_failures():
        with monkeypatch.context() as patch:
            patch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
            yield
        assert failure_marker.exists()

    return inject_failures


def test_archive_is_byte_identical_after_retry(spark, tmp_path, dying_tasks):
    baseline_dir = tmp_path / "calm"
    retried_dir = tmp_path / "troubled"
    write_archive(pages(spark), str(baseline_dir), file_bytes=5000, ranges=2)
    with dying_tasks():
        write_archive(pages(spark), str(retried_dir), file_bytes=5000, ranges=2)
    assert read_warc_files(retried_dir) == read_warc_files(baseline_dir)
    manifests = [
        read_manifest(spark, str(path)).collect()
        for path in (retried_dir, baseline_dir)
    ]
    assert manifests[0] == manifests[1]


def test_token_store_excludes_partially_written_parts(spark, tmp_path, dying_tasks):
    docs_df = documents(
        spark, [(doc_id, text(random_words(doc_id, 30))) for doc_id in range(40)]
    )

    def write_and_read_store(name):
        store_dir = str(tmp_path / name)
        manifest = write_tokens(
            docs_df, store_dir, tokenizer_file(BYTE_PAIR_MODEL), 2, parts=2
        )
        return manifest, sorted(read_tokens(spark, store_dir).collect())

    with dying_tasks():
        retried_result = write_and_read_store("troubled")
    assert retried_result == write_and_read_store("calm")


def test_retry_does_not_flag_reprocessed_documents_as_duplicates(spark, dying_tasks):
    texts = [random_words(seed, 200) for seed in range(20)]
    texts += [mutate_words(texts[0], 0, 1), texts[1][:40] + random_words(50, 200)]
    with dying_tasks():
        deduplicated_df = drop_near_duplicates(
            documents(spark, enumerate(map(text, texts)))
        )
        removed_counts = dict(
            remove_duplicate_substrings(deduplicated_df)
            .select("doc_id", "n_removed")
            .collect()
        )
    assert removed_counts == dict.fromkeys(range(20), 0) | {1: 40, 21: 40}
