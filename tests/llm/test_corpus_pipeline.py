"""End-to-end pipeline tests on synthetic documents, with a case injected for each stage."""

import random

import corpus_pipeline
from tests.llm.support import random_text, with_conflicting_columns
from varietal.llm.corpus import SCHEMAS, read_corpus
from varietal.sources.folders import save_table
from varietal.sources.tables import create_local_table


def write_corpus(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        create_local_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)

    def make_junk():
        return random_text(rng, 80).replace(" ", "### ")

    def make_toxic():
        # 'zorgwyx' is a placeholder for a toxic word.
        return f"{random_text(rng, 40)} zorgwyx {random_text(rng, 20)} zorgwyx {random_text(rng, 20)}"

    benchmark_text = random_text(rng, 15)
    texts = {
        n: make_junk() if n < 40 else make_toxic() if n < 140 else random_text(rng, 80)
        for n in range(400)
    }
    texts |= dict.fromkeys(range(400, 410), "")
    labels = [(n, int(n >= 40), int(40 <= n < 140)) for n in texts]
    texts |= {
        500: make_junk(),
        501: make_toxic(),
        502: texts[200] + " ba",
        503: f"{texts[201][:200]} {benchmark_text}",
    }
    texts |= {
        504: None,
        None: random_text(rng, 80),
        505: " ".join([texts[202][:250]] * 500),
    }
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), None) for n, text in texts.items()
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[300]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = with_conflicting_columns(
        read_corpus(spark, folder, "documents"), "score", "doc_key"
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    expected_drops = [{*range(40), 500}, {*range(40, 140), 501}, {502}, {503}]
    for (name, stage), dropped_ids in zip(filter_stages, expected_drops, strict=True):
        filtered = save_table(stage(spark, docs, folder), str(tmp_path / name))
        remaining_ids -= dropped_ids
        assert (
            filtered.columns == docs.columns
            and {row.doc_id for row in filtered.collect()} == remaining_ids
        )
        docs = filtered
    assert docs.count() == len(remaining_ids)
    segments = mix_stage(spark, docs, folder).collect()
    total_words = sum(len((texts[n] or "").split()) for n in remaining_ids)
    assert (
        abs(sum(len(segment.text.split()) for segment in segments) - total_words) <= 1
    )
    assert all(segment.text in texts[segment.doc_id] for segment in segments)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, folder).isEmpty()
