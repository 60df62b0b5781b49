"""The chained stages and the queries over whole tables, on small invented corpora."""

import random
from zlib import crc32

import pytest

import corpus_pipeline
from stratocast.llm import queries
from stratocast.sources.storage import work_dir


@pytest.fixture(scope="module")
def tables(spark, documents):
    draw = random.Random(2)
    prose = lambda n=90: " ".join("".join(draw.choice("abcdefghijkl") for _ in range(5)) for _ in range(n))
    texts, item = [prose() for _ in range(40)], prose(12)
    rows = [(i, text, "en", "ab"[i % 2], 0) for i, text in enumerate(texts)]
    # A near copy, a document with a benchmark item, a poor one and odd ones.
    rows += [(100, texts[3] + " end", "en", "a", 0), (101, f"{prose()} {item} {prose()}", "en", "a", 0), (102, "too short", "en", "a", 0)]
    rows += [(103, None, "en", "a", 0), (104, "", None, None, None)]
    out = work_dir(spark, "test-corpus")
    documents(rows).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_stages_keep_clean_documents_and_their_columns(spark, tables):
    out = work_dir(spark, "test-stages")
    shards = corpus_pipeline.run(spark, tables, out).collect()
    kept = lambda stage: spark.read.parquet(f"{out}/{stage}/*")
    ids = lambda stage: sorted(r.doc_id for r in kept(stage).collect())
    assert ids("1-quality_rules") == [*range(40), 100, 101]
    assert ids("2-near_duplicates") == [*range(40), 101]
    assert ids("3-decontamination") == [*range(40)]
    assert all(kept(s).columns == ["doc_id", "text", "lang", "source", "n_chars"] for s in ("1-quality_rules", "2-near_duplicates", "3-decontamination", "4-source_mix"))
    assert len(shards) == 60 and {r.shard for r in shards} == set(range(8))


def test_a_stopped_run_goes_on_from_its_last_finished_stage(spark, tables, monkeypatch):
    out, ran, stages = work_dir(spark, "test-stopped"), [], corpus_pipeline.STAGES

    def watched(name, stage, fails=False):
        def run(*given):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*given)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(name, stage, fails=name == "decontamination") for name, stage in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, out)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(name, stage) for name, stage in stages])
    assert corpus_pipeline.run(spark, tables, out).count() == 60
    assert ran == ["quality_rules", "near_duplicates", "decontamination", "decontamination", "source_mix", "shards"]


def test_shard_plan_and_mix_carry_sizes(spark, tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    plan = queries.shard_plan(spark, tables).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in plan} == {i: (len(t.encode()) + 1, crc32(t.encode())) for i, t in texts.items()}
    mixed = queries.source_mix(spark, tables).collect()
    assert {r.doc_id: r["size"] for r in mixed} == {i: len(t.split()) for i, t in texts.items()}
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in mixed)
