"""The corpus jobs and the stages of the pipeline on small tables. All texts and labels are made up for the tests."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dormant.llm import jobs
from dormant.llm.tokenizing import tokenizer_file

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(300)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with insults, copies and near copies; labels for most of them."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = []
    for number in range(400):
        words = RNG.choices(WORDS, k=50)
        texts.append(" ".join([*words[:25], "dreadfools", *words[25:]] if number % 5 == 0 else words))
    near = texts[1] + " end"
    texts += [None, "", texts[1], near, texts[0]]
    docs = [(number, text, "en", "web", len(text or "")) for number, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(number, 1, int(number % 5 == 0)) for number in range(400) if number % 9]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_what_the_one_before_kept(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept.append(spark.createDataFrame(stage(spark, kept[-1], folder).collect(), docs.schema))
        assert kept[-1].columns == docs.columns
    ids = [{row.doc_id for row in some.collect()} for some in kept]
    assert ids[0] - ids[1] == {*range(0, 400, 5), 404}  # insults, labelled or not
    assert ids[1] - ids[2] == {1, 400}  # of equal texts the last stays; null equals empty
    assert ids[2] - ids[3] == {403}
    pieces = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == ids[3]


def test_token_files_and_packing_agree_on_checksums(spark, folder):
    texts = {row.doc_id: row.text or "" for row in jobs.table(spark, folder, "documents").collect()}
    for job, name in ((jobs.token_files, jobs.BYTE_TOKENIZER), (jobs.packed_sequences, jobs.WORD_TOKENIZER)):
        library = Tokenizer.from_file(tokenizer_file(name))
        for row in job(spark, folder).collect():
            ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids + [jobs.END_ID]
            part = ids if job is jobs.token_files else ids[row.start : row.start + row.length]
            assert row.ids_crc32 == crc32(np.array(part, "<u4").tobytes())


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id")).withColumn("fold", jobs.fold(7)).collect()
    assert all(row.fold == crc32(str(row.doc_id).encode()) % 7 for row in rows)


def test_addresses_take_the_labels_of_their_documents(spark, folder, tmp_path):
    """Bad documents are shown below one address pattern, which new pages share."""
    pages = [(n, f"http://x.example/{'shop?sale=1&id=' + '9' * 9 if n % 2 else 'read'}/{n}", "") for n in range(300)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(n, int(n % 2 == 0), 0) for n in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    verdicts = {row.page_id: row.verdict for row in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert verdicts == {n: "block" if n % 2 else "allow" for n in range(300)}
