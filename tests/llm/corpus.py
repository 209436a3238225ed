"""Small test corpora with edge-case rows. All texts are synthetic."""

import os
import random
import zlib
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.helpers import table

# Names the operators use for output or intermediate columns, included to expose name collisions.
CLASHING_COLUMNS = (
    "score quality found ids shard slot size kept weight row_key bucket label words item start digest _key0"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "12345 !!!",
    "It's  two\n\nlines  \n\n",
    "ΣΟΦΟΣ İstanbul Kelvin\u212a e\u0301 \u0301x",
    "no\u00a0break \u2003 wide\u3000 \u0085next \x1c\x00 end",
    "日本語のテキスト 🙂🙂 한국어",
    "a <|endoftext|> b <|startoftext|>",
    "x" * 20_000,
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from (id, text, optional language) rows, adding ``CLASHING_COLUMNS``."""
    df = table(spark, "doc_id long, text string, lang string", rows).repartition(
        num_partitions
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with every edge-case text, a very long text, a duplicate row, a duplicate id and a null id."""
    long_text = generate_text(random.Random(1), 60_000)
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
        (None, "no id"),
    ]


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ta re mi no ku sel dor an pi lo",
) -> str:
    """Generate a text of random words with one to four syllables each."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_syllable_sets(rng: random.Random, num_languages: int) -> list[str]:
    """Generate five random syllables per language."""
    return [
        " ".join("".join(rng.choices(ascii_lowercase, k=3)) for _ in range(5))
        for _ in range(num_languages)
    ]


def get_reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append the end-of-sequence id."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def id_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def id_checksum(ids: Sequence[int]) -> int:
    """Return the CRC-32 of :func:`id_bytes`."""
    return zlib.crc32(id_bytes(ids))
