"""The corpus pipeline's stages on documents with missing and repeated ids and extra columns."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, time string, times int, row int"


def _text(seed, n=60):
    return " ".join(f"word{(seed * 131 + i * i * 7 + i) % 997}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for made-up toxic and clean documents with ids from 1000 on."""
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(1000 + i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _labelled():
    return [(1000 + i, f"{_text(i)} idiot {_text(i + 500, 5)} idiot" if i % 2 else _text(i)) for i in range(200)]


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 0, "noon", 7, 9) for i, t in rows], SCHEMA)


def test_decisions_fall_on_single_rows(spark, folder):
    toxic, clean = f"{_text(901)} idiot and idiot", _text(902)
    near = _text(903, 200)
    docs = _documents(spark, [*_labelled(), (1, toxic), (1, clean), (None, toxic), (None, _text(904)), (2, near), (None, near + " end"), (2, near)])
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    few = lambda df: sorted((r.doc_id or 0, r.text) for r in df.where("doc_id is null or doc_id < 1000").collect())
    assert few(kept) == sorted([(1, clean), (0, _text(904)), (2, near), (0, near + " end"), (2, near)])
    kept = corpus_pipeline.drop_exact_copies(spark, kept.coalesce(1), folder)
    assert few(kept) == sorted([(1, clean), (0, _text(904)), (2, near), (0, near + " end")])
    kept = corpus_pipeline.drop_near_copies(spark, kept.coalesce(1), folder)
    assert few(kept) in (sorted([(1, clean), (0, _text(904)), copy]) for copy in [(2, near), (0, near + " end")])
    mixed = corpus_pipeline.mix(spark, kept, folder)
    assert mixed.schema == docs.schema and {r.time for r in mixed.collect()} == {"noon"} and mixed.count() > kept.count()
    encoded = corpus_pipeline.encode(spark, mixed, folder)
    assert sorted(r.text for r in encoded.collect()) == sorted(r.text for r in mixed.collect())


def test_an_empty_table_stays_empty(spark, folder):
    docs = _documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
