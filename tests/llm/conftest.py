import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: missing values, repeats, very long and blank texts, and columns whose names operators use."""
    long_text = " ".join(f"word{n % 997} of" for n in range(60_000))
    texts = {
        1: "the cat sat on the mat and the dog lay by the door", 2: "the cat sat on the mat and the dog lay by the door",
        3: "the cat sat on the mat and the dog lay by the gate", 4: "", 5: None, 6: " \n\t ", 7: "one", 8: long_text,
        9: "Ünïcode — çà et là\n\nzwei  drei", 10: "### $$$ ||| @@@",
    }
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 2}", 0, 0, "x") for i, t in texts.items()]
    rows += [(None, "no id here", "s1", 0, 0, "x"), (7, "one", "s1", 0, 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, node long, part string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
