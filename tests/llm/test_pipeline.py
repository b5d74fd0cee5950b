"""The whole corpus pipeline on a small table of made-up texts."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from plantflux.llm import tokens


def test_pipeline(spark, tmp_path):
    rnd = random.Random(6)
    words = [f"word{i}" for i in range(500)]
    docs, labels = [], []
    for i in range(500):  # an insult marks the toxic ones
        toxic = i % 5 == 0
        text = " ".join([*rnd.choices(words, k=40), *(["blockhead"] * 4 if toxic else []), *rnd.choices(words, k=40)])
        docs.append((i, text, "en", "web", len(text)))
        labels.append((i, 1, int(toxic)))
    clean = docs[7][1]
    docs += [(600, clean.upper(), "en", "web", 1), (601, clean + " end", "en", "web", 1), (602, None, None, None, None),
             (603, "write to a.person@example.com", "en", "mail", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in pieces}
    assert len(kept & {7, 600, 601}) == 1 and {602, 603} <= kept
    assert len({i for i in kept if i < 500 and i % 5 == 0}) <= 5
    assert len({i for i in range(500) if i % 5 and i != 7} - kept) <= 5
    encoding = tokens.load_encoding(tokens.default_file())
    mail = b"".join(r["ids"] for r in sorted(pieces, key=lambda r: r["start"]) if r["doc_id"] == 603)
    text = encoding.decode(np.frombuffer(mail, "<u4")[:-1].tolist())
    assert text.startswith("write to u") and text.endswith("@example.com") and "person" not in text
