"""The corpus pipeline as a whole, on small documents made up for the test."""

import pytest

import corpus_pipeline

CLEAN = ["the garden has {} roses and many old trees that grow along the quiet river {}", "a train leaves station {} every morning before the long journey north number {}"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, ids string, row int, doc string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Forty clean documents, ten toxic ones, copies, a passage in two
    documents, a benchmark item and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: CLEAN[i % 2].format(i, i * 7) for i in range(40)}
    texts |= {40 + i: f"you filthy wretched scum number {i} nobody wants you here" for i in range(10)}
    passage = " ".join(f"p{i}" for i in range(40))
    item = " ".join(f"q{i}" for i in range(20))
    first, second = (" ".join(f"{c}{i}" for i in range(30)) for c in "fs")
    texts |= {60: " ".join(f"c{i}" for i in range(30)), 61: f"{first} {passage}", 62: f"{passage} {second}", 63: f"asked {item}", 64: None, 65: ""}
    texts[59] = texts[60] + " more"
    rows = [(i, t, "en", "web", len(t or ""), f"r{i}", "x", i, "d") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[3], (None, None, None, None, None, None, None, None, None)], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(40 <= i < 50)) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", item), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert sorted(out.columns) == sorted(SCHEMA.replace(",", "").split()[::2])
    rows = {r.doc_id: r for r in out.collect()}
    assert set(rows) == {None, *range(40), 59, 61, 62, 64, 65} and out.count() == len(rows)
    assert (rows[61].text, rows[62].text) == tuple(" ".join(f"{c}{i}" for i in range(30)) for c in "fs")
    assert rows[3].text == CLEAN[1].format(3, 21) and rows[3].ids
    assert (rows[3]._row, rows[3].row, rows[3].doc) == ("r3", 3, "d")  # other columns stay
    assert not rows[64].ids and not rows[65].ids


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs, folder).count() == 0
