"""Load tokenizers for use inside Spark tasks."""

from __future__ import annotations

import os

from tokenizers import Tokenizer


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """A tokenizer from its file's content, with one thread: Spark runs a task on every core already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer_json)
