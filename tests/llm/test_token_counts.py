"""Token counts against the tokenizer and against sums over all documents. Texts are made up for the test."""

import os
import random

import tiktoken

from lunchlens.llm.jobs import RANKS_FILE
from lunchlens.llm.token_counts import PATTERN, TokenCounter, length_histogram, read_ranks, token_lengths


def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def test_counts_equal_the_tokenizers():
    rng, counter = random.Random(1), TokenCounter(ranks())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks(), special_tokens={})
    texts = ["", " ", "a" * 5000]
    for _ in range(60):
        space = "".join(rng.choices(" \n\t\xa0　", k=rng.choice([999, 1000, 3000])))
        texts.append("".join(rng.choice(["", "kala", ".", " ja"]) + rng.choice(["", space, " " * 2000, "\n" * 1500]) for _ in range(4)))
    assert [counter.count(t) for t in texts] == [len(library.encode_ordinary(t)) for t in texts]
    assert counter.count("a" + " " * 5_000_000 + "b") == 1 + 4_999_999 + 1


def test_histogram_equals_sums_over_all_documents(spark):
    rng = random.Random(2)
    texts = [" kala" * rng.randrange(6) for _ in range(50)] + [None, ""]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int")
    sizes = [r.n_tokens for r in token_lengths(docs, ranks()).collect()]
    rows = length_histogram(token_lengths(docs, ranks())).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(sizes))
    for r in rows:
        fit = [s for s in sizes if s <= r.n_tokens]
        assert (r.n_documents, r.n_up_to, r.n_longer) == (sizes.count(r.n_tokens), len(fit), len(sizes) - len(fit))
        assert (r.tokens_up_to, r.tokens_truncated) == (sum(fit), sum(min(s, r.n_tokens) for s in sizes))
    assert length_histogram(token_lengths(docs.limit(0), ranks())).count() == 0
