"""The insults and PII in these tests are synthetic."""

import random

import corpus_pipeline
from tablepulse.runtime import materialize
from tests.llm.corpus import documents, random_words, table
from tests.llm.test_toxicity import INSULTS, make_text_with_insults

LEAKED_BENCHMARK_TEXT = "which of these ten plain words comes first in line"


def write_tables(spark, data_dir, document_rows, label_rows, benchmark_rows):
    documents(spark, document_rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        n: make_text_with_insults(rng, rng.sample(INSULTS, 2 * (n < 40)))
        for n in range(120)
    }
    texts |= {
        200: texts[50].upper(),
        201: texts[51] + " more",
        202: f"{make_text_with_insults(rng, [])} {LEAKED_BENCHMARK_TEXT}",
    }
    texts |= {
        203: "ba ke someone@example.com",
        204: None,
        205: "",
        None: " ".join(random_words(rng, 20_000)),
    }
    labels = [(n, int(n < 40)) for n in range(120)]
    write_tables(
        spark,
        tmp_path,
        [*texts.items(), (60, texts[60])],
        labels,
        [(1, LEAKED_BENCHMARK_TEXT)],
    )

    results = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, decontaminated, redacted = (
        result.select("doc_id", "text").collect() for result in results[:-1]
    )
    assert (
        dict(raw).keys() - dict(non_toxic) == set(range(40))
        and len(non_toxic) == len(raw) - 40
    )
    assert (
        dict(non_toxic).keys() - dict(deduplicated) == {200, 201, 205}
        and len(deduplicated) == len(non_toxic) - 4
    )
    assert dict(deduplicated).keys() - dict(decontaminated) == {202}
    assert dict(redacted) == dict(decontaminated) | {203: "ba ke [EMAIL]"}
    assert {chunk.doc_id for chunk in results[-1].collect()} == dict(redacted).keys()


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
