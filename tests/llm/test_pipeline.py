import itertools
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import in_known_language, not_toxic, run
from ledgerlens.llm.queries import tokenizer_file
from ledgerlens.llm.tables import read_table

LONG = "lang " * 5_000  # more than models learn from


@pytest.mark.parametrize("text, lang, toxic", [("some text", None, None), (LONG, "en", 1), ("some text", None, "no labels")])
def test_stages_without_anything_to_learn_from_keep_texts(spark, tmp_path, text, lang, toxic):
    docs = spark.createDataFrame([(1, text, lang), (2, text + "é", lang), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    labels = [] if toxic == "no labels" else [(i, toxic) for i in (1, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = in_known_language(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert sorted(r.doc_id for r in not_toxic(spark, kept, str(tmp_path)).collect()) == [1, 2]


def test_all_stages_end_in_sequences_to_train_on(spark, sf0001):
    pieces = run(spark, sf0001).collect()
    docs = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    sequences, whole = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        whole[p.doc_id].append((p.start, p.ids))
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 1024 or ends[-1].bit_count() == 1)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {i: tokenizer.decode(np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4")[:-1].tolist(), skip_special_tokens=False) for i, parts in whole.items()}
    assert len(docs) / 2 < len(texts) < len(docs)
    # Clean texts come through as they were; personal data does not.
    assert sum(texts[i] == docs[i] for i in texts) > len(texts) / 2
    assert not any(re.search(r"[a-z]@[a-z]+\.[a-z]", t) for t in texts.values()) and any("[email]" in t for t in texts.values())
    # One of each group of equal texts is left.
    left = [t for i, t in docs.items() if i in texts]
    assert len(left) == len(set(left))
