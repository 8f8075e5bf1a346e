"""Small documents with odd rows for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Null, empty and wordless texts, and one long text of a single word.
ODD_TEXTS = [None, "", " \n\t ", "...", "a", "A b. a B! 7", "word " * 3000, "é ß 日本   x"]


@pytest.fixture(scope="session")
def rows():
    """Documents that share passages, with exact and near copies and a repeated row."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(1, 7))) for _ in range(300)]
    passages = [[draw.choice(vocabulary) for _ in range(draw.randint(20, 90))] for _ in range(6)]
    texts = list(ODD_TEXTS)
    for i in range(150):
        words = [draw.choice(vocabulary) for _ in range(draw.randint(0, 120))]
        if i % 3 == 0:
            passage = list(draw.choice(passages))
            if i % 2:
                passage[draw.randrange(len(passage))] = "changed"
            words[len(words) // 2:len(words) // 2] = passage
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    for text in texts[20:30]:
        texts += [text, re.sub(r"\w+$", "end", text)]
    found = [(i, t, "en" if i % 9 else None, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return [*found, found[40]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
