"""The corpus pipeline, stage by stage, on a small corpus made up for the test."""

import os
import random

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

# Names that the stages use inside stand for clashing columns of a caller.
COLUMNS = "doc_id long, text string, n_chars long, key string, document string, carried int, kept boolean, _dropped int, _row_key int"


def made_up_corpus():
    rng = random.Random(11)
    words = [f"word{i}" for i in range(4000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(60)
    texts = {i: prose(rng.randint(100, 200)) for i in range(30)}
    texts |= {30: texts[3], 31: texts[3].replace(" ", "  "), 32: texts[4] + " and more", 33: "new " + texts[4]}
    texts |= {34: f"{prose(80)}\n{shared}\n{prose(80)}", 35: f"{prose(90)} {shared}"}
    texts |= {40: None, 41: "", 42: "too short", 43: "again and again " * 60, 44: " \t\n"}
    return texts, shared


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, len(t or ""), "k", "d", 1, False, 2, 3) for i, t in made_up_corpus()[0].items()]
    spark.createDataFrame([*rows, rows[7]], COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(36)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder):
    texts, shared = made_up_corpus()
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        found[name] = {r.doc_id: r for r in docs.collect()}
        assert all((r.key, r.document, r.carried, r._dropped, r._row_key) == ("k", "d", 1, 2, 3) for r in found[name].values())
    assert set(found["quality rules"]) == set(range(36))
    assert set(found["exact dedup"]) == set(range(36)) - {30, 31}
    near = set(found["near dedup"])
    assert near == set(range(36)) - {30, 31} - {4, 32, 33} | (near & {4, 32, 33}) and len(near & {4, 32, 33}) == 1
    last = found["substring dedup"]
    assert set(last) == near and all(last[i].text == texts[i] for i in range(30) if i in near)
    for i in (34, 35):
        assert last[i].text.split() == texts[i].replace(shared, "").split() and last[i].n_chars == len(last[i].text)
    assert docs.count() == len(last)

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).orderBy("start").collect()
    for i, row in last.items():
        ids = np.concatenate([np.frombuffer(bytes(p.ids), "<u4") for p in pieces if p.doc_id == i])
        assert ids.tolist() == [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]


def test_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("doc_id < 0").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
