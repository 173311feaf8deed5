"""Corpus operators on small made-up texts, against brute force or exact expectations."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, cut_repeated_passages, pack_sequences
from tablework.llm import passages
from tablework.llm.decontamination import with_leaks, without_leaks
from tablework.llm.labelled import fold
from tablework.llm.language_model import fit_language_model, with_log_probability
from tablework.llm.licenses import license_notices, license_texts
from tablework.llm.minhash import near_duplicates, without_near_duplicates
from tablework.llm.packing import encoder, pack, plan
from tablework.llm.passages import _shingles, repeated_passages, shared_spans, without_repeated_passages
from tablework.llm.quality import fit_quality, with_quality
from tablework.llm.toxicity import SpellingModels, fit_toxicity, with_toxicity

SCHEMA = "doc_id bigint, text string, id bigint, component string"


def made_up_text(seed: int, n: int) -> str:
    """n made-up words."""
    some = random.Random(seed)
    return " ".join("".join(some.choice("abcdefgh") for _ in range(some.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "own") for i, t in texts], SCHEMA)


ODD = [(90, None), (91, ""), (92, " \t\n"), (93, "one"), (None, "no id"), (94, "w" * 300_000)]


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    base = made_up_text(1, 120).split()
    texts = [(i, made_up_text(100 + i, 60)) for i in range(10)]
    for i in range(10, 50):
        words = list(base)
        for j in random.Random(i).sample(range(120), i % 8):
            words[j] = f"new{i}"
        texts.append((i, " ".join(words)))
    texts += [(50, texts[3][1].upper()), (51, "one"), *ODD]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts), shingle_words=4).collect()}
    sets = {i: shingles(t, 4) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    kept = without_near_duplicates(documents(spark, texts[:3] + [(50, texts[1][1]), (None, "x")]))
    assert kept.columns == ["doc_id", "text", "id", "component"]
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, None}


def test_leaks_match_every_window(spark):
    item, short = made_up_text(5, 25), "tiny item here"
    benchmark = spark.createDataFrame([(3, item), (20, item), (4, short), (5, None), (None, item)], "item_id int, text string")
    words = item.split()
    texts = [
        (1, "before " + " ".join(words[4:16]).upper() + "! after"), (2, " ".join(words[:9])),
        (3, "a Tiny, item - here."), (4, made_up_text(6, 40)), *ODD,
    ]
    docs = documents(spark, texts)
    for at_once in (1_000_000, 4):
        got = {r.doc_id: r.leaks for r in with_leaks(docs, benchmark, at_once=at_once).collect()}
        assert [(s.first, s.stop) for s in got[1].spans] == [(1, 13)] and got[1]["items"] == ["20", "3"]
        assert [(s.first, s.stop) for s in got[3].spans] == [(1, 4)] and got[3]["items"] == ["4"]
        assert got[2]["items"] == got[4]["items"] == got[90]["items"] == []
        assert (got[90].n_words, got[93].n_words, got[1].n_words) == (0, 1, 14)
    assert without_leaks(docs, benchmark).count() == len(texts) - 2


def test_repeated_passages_are_cut_once(spark):
    passage = made_up_text(8, 60)
    changed = passage.split()
    changed[30] = "other"
    texts = [
        (1, f"{made_up_text(11, 30)} {passage} {made_up_text(12, 30)}"),
        (2, f"{made_up_text(13, 20)} {passage.upper()} {made_up_text(14, 9)}"),
        (3, f"{' '.join(changed)} {made_up_text(15, 40)}"),
        (4, passage), (5, made_up_text(16, 200)), (6, " ".join(passage.split()[:40])), *ODD,
    ]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.source_id, r.first_word, r.stop_word) for r in repeated_passages(docs).collect()}
    assert got == {2: (1, 20, 80), 3: (1, 0, 60), 4: (1, 0, 60)}
    left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert left[2] == f"{made_up_text(13, 20)} {made_up_text(14, 9)}"
    assert left[3] == made_up_text(15, 40)
    assert 4 not in left and all(left[i] == t for i, t in texts if i not in (2, 3, 4))


def test_passages_that_an_earlier_document_quotes_in_part(spark):
    texts = []
    for i in range(40):
        passage = made_up_text(300 + i, 55)
        part = " ".join(passage.split()[3:48])
        for j, shared in enumerate((part, passage, passage)):
            texts.append((3 * i + j, f"{made_up_text(1000 + 3 * i + j, 40)} {shared} {made_up_text(2000 + 3 * i + j, 40)}"))
    got = {(r.doc_id, r.source_id, r.first_word, r.stop_word) for r in repeated_passages(documents(spark, texts)).collect()}
    assert got == {(3 * i + 2, 3 * i + 1, 40, 95) for i in range(40)}


@pytest.fixture
def n_pairs(monkeypatch):
    """The numbers of pairs of texts that are compared for passages."""
    compared, numbers = passages._compared, []

    def counted(texts, pairs, *more):
        numbers.append(pairs.count())
        return compared(texts, pairs, *more)

    monkeypatch.setattr(passages, "_compared", counted)
    return numbers


def texts_with_a_common_line() -> list[tuple[int, str]]:
    """60 made-up texts with 40 words in common; the last two share 20 more."""
    line, more = made_up_text(30, 40), made_up_text(31, 20)
    texts = [(i, f"{made_up_text(4000 + i, 60)} {line} {made_up_text(5000 + i, 60)}") for i in range(58)]
    return texts + [(i, f"{made_up_text(4000 + i, 60)} {line} {more} {made_up_text(5000 + i, 60)}") for i in (58, 59)]


def test_a_common_line_does_not_make_all_pairs(spark, n_pairs):
    texts = texts_with_a_common_line()
    assert [tuple(r) for r in repeated_passages(documents(spark, texts)).collect()] == [(59, 58, 60, 120)]
    assert sum(n_pairs) <= 2 * len(texts)


def test_cutting_passages_beside_a_common_line(spark, n_pairs):
    texts = dict(texts_with_a_common_line())
    left = {r.doc_id: r.text for r in cut_repeated_passages(spark, documents(spark, list(texts.items())), "").collect()}
    assert left == texts | {59: f"{made_up_text(4059, 60)} {made_up_text(5059, 60)}"}
    assert sum(n_pairs) <= 2 * len(texts)


def test_near_copy_beside_a_rewritten_part():
    words = made_up_text(20, 150).split()
    changed = list(words)
    for i in [47, *range(98, 150, 8)]:
        changed[i] = f"new{i}"
    one, other = _shingles(pa.array([" ".join(changed), " ".join(words)]))
    ((first, stop),) = shared_spans(one, other)
    assert first == 0 and 95 <= stop < 125


def test_packing_keeps_every_token(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    texts = [(i, made_up_text(i, 3 + 13 * i % 140)) for i in range(80)] + ODD[:5] + [(95, made_up_text(9, 900))]
    pieces = pack(documents(spark, texts), tokenizer, capacity=256, with_ids=True).toPandas()
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(tokenizer)
    for i, text in texts:
        if i is not None:
            own = pieces[pieces.doc_id == i].sort_values("piece")
            ids = exact.encode(text or "", add_special_tokens=False).ids + [0]
            assert np.concatenate(list(own.ids)).tolist() == ids
            assert (own.length.iloc[1:] == 256).all() and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 256
    for row in pieces.itertuples():
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())


def test_pipeline_ends_with_token_ids(spark):
    pieces = pack_sequences(spark, documents(spark, [(1, made_up_text(1, 30)), (2, None)]), "").collect()
    assert len(pieces) == 2 and all(len(p.ids) == p.length for p in pieces)


def test_plan_places_every_piece():
    some = random.Random(2)
    counts = {size: some.randint(1, 500) for size in some.sample(range(1, 101), 60)}
    groups = plan(counts, 100)
    placed = dict.fromkeys(counts, 0)
    for n, lengths in groups:
        assert sum(lengths) <= 100
        for size in lengths:
            placed[size] += n
    assert placed == counts
    assert sum(n for n, _ in groups) <= 1.05 * max(sum(s * n for s, n in counts.items()) / 100, sum(n for s, n in counts.items() if s > 50))


def test_tokenizer_ids_agree():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        fast = encoder(file.read())
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(path)
    for text in ["", "It's  Ünder\n\n 12x", " 　 tab\t", "😀é", "don't  stop \n", "x <|endoftext|> y", "a<|endoftext"]:
        assert fast(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_pipeline_on_documents_with_clashing_columns(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    more = ["label", "leaks", "cut", "cut_id", "toxicity_score", "spans", "hash", "n"]
    docs.select("*", *(F.lit(i).alias(c) for i, c in enumerate(more))).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns + more, name
        kept = kept.checkpoint()
        assert 0 < kept.count() <= docs.count()
        assert kept.where("leaks = 1 and toxicity_score = 4").count() == kept.count()
    packed = STAGES[-1][1](spark, kept, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_license_notices(spark):
    texts = [
        (1, "Some code.\nReleased under the MIT License.\nMore."), (2, "licensed UNDER the apache license, version 2.0"),
        (3, "the license of the version"), *ODD,
    ]
    got = {(r.doc_id, r.license, r.coverage, r.first_word, r.stop_word) for r in license_notices(documents(spark, texts)).collect()}
    assert got == {(1, "MIT", 1.0, 2, 7), (2, "Apache-2.0", 1.0, 0, 8)}


def test_notices_of_similar_names(spark):
    texts = [
        "Licensed under CC BY-NC-SA 4.0", "licensed under the GNU Lesser General Public License, version 3",
        "Licensed under CC BY-SA 3.0", "Licensed under the terms of the MIT License", "Licensed under CC BY 9.0",
        "Licensed under the MIT License or the Apache License, Version 2.0",
    ]
    got = {(r.doc_id, r.license) for r in license_notices(documents(spark, enumerate(texts))).collect()}
    assert got == {(0, "CC-BY-NC-SA-4.0"), (1, "LGPL-3.0"), (2, "CC-BY-SA-3.0"), (3, "MIT"), (5, "MIT"), (5, "Apache-2.0")}


def test_whole_license_texts(spark):
    known = license_texts()
    texts = [(i, f"{made_up_text(i, 30)} {text} {made_up_text(50 + i, 30)}") for i, (_, text) in enumerate(known)]
    texts.append((99, f"{texts[0][1]} {made_up_text(99, 9)} {dict(known)['MIT'].replace('Software', 'Library')}"))
    got = {}
    for r in license_notices(documents(spark, texts)).collect():
        got.setdefault(r.doc_id, []).append((r.license, r.coverage, r.first_word))
    assert {i: got[i] for i in range(len(known))} == {i: [(name, 1.0, 30)] for i, (name, _) in enumerate(known)}
    assert sorted(x[0] for x in got[99]) == sorted([known[0][0], "MIT"])


def test_word_probabilities_sum_exactly(spark):
    docs = documents(spark, [(i, made_up_text(i % 7, 50)) for i in range(30)] + ODD)
    model, counts = fit_language_model(docs)
    got = {r.doc_id: r for r in with_log_probability(docs, model, counts).collect()}
    words = [w for r in docs.collect() for w in [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None]]
    n, v = len(words), len(set(words))
    for i in (4, 90, 93):
        own = [*(docs.where(F.col("doc_id") == i).first().text or "").split(), None]
        expected = sum(np.log10((words.count(w) + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert got[i].base_score == pytest.approx(expected)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), len(own), n)
    assert got[4].score > got[4].base_score


@pytest.mark.parametrize("label, fit, scored, cut", [
    ("toxic", fit_toxicity, with_toxicity, 0.7), ("quality", fit_quality, with_quality, 0.5),
])
def test_classifiers_on_held_out_labels(spark, data_root, label, fit, scored, cut):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = fit(docs, labels.where(fold("doc_id", 3) != 1))
    rows = scored(docs, model, "score").join(labels.where(fold("doc_id", 3) == 1), "doc_id").toPandas()
    said, true = rows.score >= cut, rows[label] == 1
    assert (said == true).mean() > 0.95
    assert (said & true).sum() / said.sum() > 0.9
    odd = scored(documents(spark, ODD), model, "component").collect()
    assert len(odd) == len(ODD) and all(0 <= r.component <= 1 for r in odd)


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert near_duplicates(none).count() == repeated_passages(none).count() == license_notices(none).count() == 0
    assert with_toxicity(none, fit_toxicity(none, labels)).count() == 0
    assert with_quality(none, fit_quality(none, labels)).count() == 0


def test_spelling_models_need_little_memory():
    # made-up words
    words = pa.array([f"{a}{b}{c}" for a in range(100, 400, 3) for b in range(20) for c in range(20)])
    counts = np.random.default_rng(3).integers(0, 3, (len(words), 2))
    symbols = sum(len(word) + 2 for word in words.to_pylist())
    tracemalloc.start()
    SpellingModels.fit(words, counts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 55 * symbols
