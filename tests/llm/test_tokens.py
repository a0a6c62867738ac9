"""Token counts against the tokenizer run on each whole text."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from paintflow.llm.tokens import token_counts


def test_counts_match_the_tokenizer_on_whole_texts(spark):
    texts = [None, "", " ", "a\x0bb \x85c\x1cd", "x<|endoftext|>y <|startoftext|>", "e ́á İ ΑΣ.", "don't I'll 12 345", "a  b\n\n\tc", "🙂 ab🙂"]
    texts += ["word%d, " % i * 400 for i in range(20)] + ["x" * 300_000, "lorem ipsum " * 20_000]
    rows = [(i // 2, text, 1) for i, text in enumerate(texts)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), max_tokens=1000).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sizes = [len(plain.encode(text or "", add_special_tokens=False)) for text in texts]
    want = [(i // 2, len((text or "").encode()), n, n > 1000) for i, (text, n) in enumerate(zip(texts, sizes, strict=True))]
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
