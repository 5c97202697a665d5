"""Test each stage of the corpus pipeline. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from listpanel.llm.bpe import Tokenizer
from tests.building import make_df
from tests.llm.corpora import documents, random_words

EXTRA_COLUMNS = ", lang STRING, source STRING, n_chars LONG"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a pipeline runner that returns the collected output of each stage."""

    def run_pipeline(rows, labels):
        docs = documents(spark, rows, EXTRA_COLUMNS)
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        make_df(spark, "doc_id LONG, toxic INT", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        stage_inputs = []

        def capture_input(stage):
            def wrapper(session, input_df, data_dir):
                assert input_df.dtypes == docs.dtypes
                stage_inputs.append(input_df.collect())
                return stage(session, input_df, data_dir)

            return wrapper

        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
        return *stage_inputs[1:], encoded

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run):
    rng = random.Random(10)
    words = [random_words(rng, 60) for _ in range(100)]
    texts = [
        " ".join(doc + ["zwurstyvox"] * (2 * (n % 4 == 3)))
        for n, doc in enumerate(words)
    ]
    rewrapped = "\n".join(" ".join(words[1][n : n + 10]) for n in range(0, 60, 10))
    texts += [texts[0], f"{texts[0]}!\nsomething new", rewrapped, None, ""]
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 == 3)) for n in range(80)]
    long_without_id = (None, " ".join(random_words(rng, 20_000)), "xx", "c", -1)
    filtered, line_deduped, doc_deduped, mixed, encoded = run(
        [*rows, rows[2], long_without_id], labels
    )

    def count_ids(stage_rows) -> Counter:
        return Counter(row.doc_id for row in stage_rows)

    assert set(range(105)) - set(count_ids(filtered)) == set(range(3, 100, 4))
    assert count_ids(filtered) - count_ids(line_deduped) == {100: 1}
    assert [(r.text, r.n_chars) for r in line_deduped if r.doc_id == 101] == [
        ("something new", 13)
    ]
    assert count_ids(line_deduped) - count_ids(doc_deduped) == {2: 1, 102: 1}
    # The long text makes the budget so large that the small sources reach their epoch cap.
    capped_counts = Counter(
        dict.fromkeys(set(count_ids(doc_deduped)) - {103, 104, None}, 2)
    )
    assert count_ids(mixed) in (
        capped_counts + Counter([None]),
        capped_counts + Counter([None, None]),
    )
    assert count_ids(encoded) == count_ids(mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_each_stage_handles_edge_case_rows_without_upstream_filtering(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (4, "a copy"),
        (4, "a copy"),
    ]
    docs = documents(spark, [(*row, None, None, None) for row in rows], EXTRA_COLUMNS)
    make_df(spark, "doc_id LONG, toxic INT", [(1, 0), (4, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    outputs = {
        name: stage(spark, docs, str(tmp_path))
        for name, stage in corpus_pipeline.STAGES
    }
    assert [result.count() for result in outputs.values()][:3] == [6, 6, 5]
    assert {row.doc_id for row in outputs["source_mix"].collect()} == {None, 4}
    encoded = {
        row.doc_id: (row.n_tokens, row.round_trips)
        for row in outputs["byte_bpe"].collect()
    }
    assert encoded[1] == encoded[2] == (0, True) and len(encoded) == 5


def test_tokenizer_batch_size_is_bounded(spark, tmp_path, monkeypatch):
    @arrow_udf("token_ids array<int>, decoded binary")
    def measure_batch_bytes(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"token_ids": pa.list_(pa.int32()), "decoded": pa.binary()}
        )
        return pa.array([([texts.nbytes], b"")] * len(texts), result_type)

    monkeypatch.setattr(
        Tokenizer, "round_trip", lambda _, text: measure_batch_bytes(text)
    )
    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "'a' AS source", "repeat(string(id % 10), 100000) AS text"
    )
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert len(encoded) == 200
    assert max(row.token_ids[0] for row in encoded) < 3 << 20


def test_empty_corpus(run):
    assert run([], []) == ([],) * 5
