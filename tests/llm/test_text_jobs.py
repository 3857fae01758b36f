"""Licences, decontamination, sharding, tokens and the whole pipeline."""

import itertools
import os
import random
import re
from importlib.resources import files

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import decontamination, licenses, pieces, sharding

ODD = [(1, None), (2, ""), (2, ""), (None, "short")]


def test_licences_in_other_clothes(spark):
    mit = licenses.KNOWN[0][1].replace("\n", "  ").replace("sublicense", "sub-licence").upper()
    rows = [(10, f"Copyright (c) 2021 Jane Doe\n\n{mit}"), (11, "Text.\n\nLICENSED under the Apache Licence, version 2.0!\nMore."),
            (12, "Copyright (c) 2021 Jane Doe"), (13, "Licensed under the Apache License, Version 2.0 or later."), *ODD]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, license string, digest int")
    out = {(r.doc_id, r.license, r.whole_text, r.notices) for r in licenses.find_licences(docs, licenses.known_licences(spark)).collect()}
    assert out == {(10, "MIT", True, 1), (11, "Apache-2.0", False, 1)}


def test_whole_licences_are_found(spark):
    texts = {name: (files("starmart.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8")
             for name in licenses.NAMES if name != "BSD-2-Clause"}
    rows = list(texts.items())
    rows += [("GPL-2.0", re.sub(r"51 Franklin.*USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA", texts["GPL-2.0"])),
             ("Apache-2.0", texts["Apache-2.0"].split("   APPENDIX")[0]),
             ("BSD-2-Clause", "BSD 2-Clause License\n\nCopyright (c) 2020, Jane Doe\n\n" + re.sub(
                 r"(?s)3\. Neither.*?permission\.", "", texts["BSD-3-Clause"].split("reserved.")[1]).replace(
                 "BY THE REGENTS", "BY THE COPYRIGHT HOLDERS").replace("THE REGENTS", "THE COPYRIGHT HOLDER"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)] + [(99, "Text.\nAll rights reserved.")], "doc_id long, text string")
    found = licenses.find_licences(docs, licenses.known_licences(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found if r.whole_text) == [(i, name) for i, (name, _) in enumerate(rows)]
    assert [(r.license, r.notices) for r in found if r.doc_id == 99] == [("Proprietary", 1)]


def test_reserved_rights_belong_to_an_open_licence(spark):
    bsd = (files("starmart.llm") / "licence_texts" / "BSD-3-Clause.txt").read_text("utf-8")
    docs = spark.createDataFrame([(1, f"Text.\nAll rights reserved.\nReleased under the MIT License.\n{bsd}"), (2, "All rights reserved.")],
                                 "doc_id long, text string")
    found = licenses.find_licences(docs, licenses.known_licences(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "Proprietary")]


ITEM = "when the seven old ships came home from the north they carried amber salt and a letter for the king"


def test_passages_with_replaced_words_are_found(spark):
    words = ITEM.split()
    changed = " ".join("other" if i in (6, 14) else w for i, w in enumerate(words))
    half = " ".join(words[:13])
    rows = [(10, f"A b c, {ITEM.upper()}. And on"), (11, f"x y {changed} z"), (12, f"{half} and nothing more of it"),
            (13, " ".join(reversed(words))), (14, " ".join(words[:8])), (15, ITEM), *ODD]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, words string, item_id int")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short for any passage"), (None, ITEM)], "item_id long, text string")
    out = {(r.doc_id, r.item_id): (r.shared_words, r.item_words) for r in decontamination.benchmark_overlaps(docs, items).collect()}
    assert out == {(10, 1): (20, 20), (11, 1): (18, 20), (12, 1): (13, 20), (15, 1): (20, 20)}
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.count() == len(rows) - 4 and clean.columns == docs.columns


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "who sank the last grey ship?"), (2, "one two three four five six seven eight")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Asked: WHO sank the last, grey ship - he"), (2, "who sank the last red ship"), (3, "who sank the last grey"),
                                  (4, "zero one two three four five six seven eight nine"), (5, "one two three four five six other eight")],
                                 "doc_id long, text string")
    found = decontamination.benchmark_overlaps(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.shared_words) for r in found) == [(1, 1, 6), (4, 2, 8)]


def test_no_accepted_replacement_hides_a_passage(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (9, 10, 11, 12, 13, 50)}
    docs = []
    for n in (9, 10, 11, 12, 13):
        for gone in itertools.combinations(range(n), 1 if n == 9 else 2):
            docs.append((n, " ".join("other" if i in gone else w for i, w in enumerate(items[n]))))
    docs += [(50, " ".join("other" if i % 5 == k else w for i, w in enumerate(items[50]))) for k in range(5)]
    docs += [(9, " ".join(items[9][1:])), (10, " ".join(items[10][1:-1])), (13, " ".join(items[13][2:]))]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, n) for i, (n, _) in enumerate(docs)]


def test_passages_without_spaces_are_found(spark):
    items = ["从前有七艘旧船从北方回到家乡带来了琥珀和盐", "昔々七隻の古い船が北から琥珀と塩を運んで帰ってきた", "เรือเก่าเจ็ดลำกลับบ้านจากทางเหนือพร้อมอำพันและเกลือ"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(i, f"abc{item[:9]}x{item[10:]}。") for i, item in enumerate(items)] + [(3, items[0][::-1])]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2)]
    mixed = spark.createDataFrame([("Élan 2 北方kg ที่",)], "text string").select(decontamination.words(F.col("text")).alias("w"))
    assert mixed.first().w == ["élan", "2", "北", "方", "kg", "ที่"]


def test_all_planted_items_are_found(spark, sf_mid):
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(spark, sf_mid).collect()}
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()]
    assert found == {(d, i) for d, text in docs for i, item in items if item in text}


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 40, 1_001])
def test_shuffle_is_a_permutation(spark, rows):
    places = spark.range(rows).select(sharding.shuffled_place(F.col("id"), rows, 5).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(rows))


def test_shards_are_even_and_do_not_depend_on_the_input_order(spark):
    rows = [(i, f"text {i}", i) for i in range(500)] + [(i, t, 0) for i, t in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    first, second = (sharding.assign_shards(d).collect() for d in (docs, docs.repartition(7)))
    assert sorted(map(str, first)) == sorted(map(str, second))
    for shard in range(8):
        assert sorted(r.slot for r in first if r.shard == shard) == list(range(504 // 8))
    assert sharding.assign_shards(docs.where("false")).count() == 0


def test_tokens_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(2)
    texts = ["".join(rng.choice(" ▁ab\n\té漢<s>/🙂.1") for _ in range(rng.randint(0, 30))) for _ in range(500)] + ["long " * 50_000, None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _input string")
    coded = pieces.encode(docs, model)
    for row in pieces.decode(coded, model).collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids)
    both = pieces.encode_and_decode(docs, model).select("doc_id", "tokens.ids").exceptAll(coded.select("doc_id", "ids"))
    assert both.count() == 0 and coded.where("false").count() == 0


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    docs, sizes = spark.read.parquet(f"{odd_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns, name
        sizes.append(kept.count())
    assert min(sizes) > 0.7 * docs.count()
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0.7 * docs.count() < out.count() <= min(sizes) and out.where("not lossless").count() == 0
