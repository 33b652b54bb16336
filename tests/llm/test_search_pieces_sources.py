"""Piece encoding, ranked search and source differences on small odd tables, against the library or reference SQL."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from kerbside.llm import piece_merge, ranked_search, source_divergence

LLM = Path(piece_merge.__file__).parent
PROSE = "The river runs past the old mill and the river bends"
ROWS = [
    (1, PROSE, "en", "a"), (2, PROSE, "en", "a"), (3, PROSE.upper() + "!?", "en", "b"), (4, None, "en", "b"), (5, "", None, "b"),
    (6, " \n\t ", "en", None), (7, "river " * 30_000 + "mill", "en", "c"), (8, "rivers-river_river2 É é 日本語 river", "", "a"),
    *[(20 + i, f"mill river{i} word the bends É", "en", "abc"[i % 3]) for i in range(24)],
    *[(60 + i, f"der Fluss {i} Mühle", "de", "only") for i in range(12)],
]
ITEMS = [(1, "the river, the MILL"), (2, None), (3, ""), (4, "É 日本語 nowhere"), (5, "river"), (5, "bends")]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns whose names also occur inside the operators.
    return spark.createDataFrame(
        [(*r, 1, "x") for r in ROWS], "doc_id long, text string, lang string, source string, found int, ids string"
    )


def duck(docs, items=None):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    if items is not None:
        con.register("benchmark", items.toPandas())
    return con


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=path), piece_merge.PieceModel(path)
    rng = random.Random(1)
    parts = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000, 7)]
    parts += [" ", "  ", " " * 15, " " * 47, "\n", "\x00", "▁", "<s>", "é", "é", "\U0001f600", "日本語", "=-=-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += [None, "a" * 40_001, " " * 40_015 + "x", "ab " * 9_000]
    coded = pieces.encode(texts)
    assert [c.tolist() for c in coded] == library.encode([t or "" for t in texts])
    assert [pieces.decode(c) for c in coded] == [library.decode(c.tolist()) for c in coded]
    for ids in ([0], [1, 264], [3, 264], [198, 1, 166], [200, 260, 2, 260]):
        assert pieces.decode(np.array(ids)) == library.decode(ids)


def test_pieces_of_a_table(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    named = docs.drop("ids")
    rows = piece_merge.decode(piece_merge.encode(named, path), path).collect()
    assert [(r.doc_id, r.decoded) for r in rows] == [(i, t or "") for i, t, *_ in ROWS]
    assert piece_merge.encode(named.where("false"), path).count() == 0


def test_search_equals_reference_sql(spark, docs):
    items = spark.createDataFrame(ITEMS[:5], "item_id long, text string")
    expected = duck(docs, items).execute((LLM / "ranked_search.sql").read_text()).fetchall()
    found = ranked_search.search(docs, items)
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == sorted(expected)
    assert {r[0] for r in expected} == {1, 4, 5}


def test_search_in_blocks_and_without_rows(spark, docs, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.search(docs, items, limit=3).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_CHARACTERS", 10)
    assert sorted(map(tuple, ranked_search.search(docs, items, limit=3).collect())) == whole
    assert ranked_search.search(docs.where("false"), items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0


def test_source_differences_equal_reference_sql(docs):
    expected = duck(docs).execute((LLM / "source_divergence.sql").read_text()).fetchall()
    found = source_divergence.divergence(docs)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {r[2] for r in expected} == {"pair", "term"}
    assert source_divergence.divergence(docs.where("false")).count() == 0


def test_counts_may_be_passed_on_in_parts(monkeypatch):
    rows = [(lang or "", source or "", text or "") for _, text, lang, source in ROWS]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + 5], strict=True)], ["l", "s", "t"]) for i in range(0, len(rows), 5)]

    def sums():
        found, parts = Counter(), 0
        for part in source_divergence._count(batches):
            parts += 1
            for lang, source, term, uses, docs in zip(*(c.to_pylist() for c in part.columns), strict=True):
                found.update({(lang, source, term, "uses"): uses, (lang, source, term, "docs"): docs})
        return found, parts

    whole, few = sums()
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 3)
    again, many = sums()
    assert again == whole and many > few
