"""Helpers for building small synthetic corpora."""

import os
import random
import re
import zlib
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support import create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
SYLLABLES = "ka lo mi ren tu sha vo bel din or um pa ze fi gor nul".split()


def random_words(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed, count=60, syllables=SYLLABLES):
    return " ".join(random_words(seed, count, syllables))


def replace_random_words(text, seed, count):
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), count):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, texts, sources=None, langs=None):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    sources = sources or ["host"] * len(texts)
    langs = langs or [None] * len(texts)
    lengths = (None if text is None else len(text) for text in texts)
    return create_df(
        spark,
        zip(range(len(texts)), texts, langs, sources, lengths),
        SCHEMAS["documents"],
    )


def make_labels_df(spark, labels):
    return create_df(spark, enumerate(labels), "doc_id long, label int")


def collect_column(df, name):
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def read_sample_column(data_dir, table, name):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(columns["doc_id"], columns[name]))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_end_token(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
