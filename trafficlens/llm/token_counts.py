"""Token counts without token ids: each distinct pre-token is segmented once.

No piece of the vocabulary runs on past the end of a word, so a text's token
count is the sum, over its pre-tokens (a run of blanks and the word after it),
of pre-token frequency times pieces in the pre-token. Frequencies are joined
to the piece counts inside the task that reads the text, because a shuffle of
every (document, pre-token) row would move more bytes than the corpus has.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLANK = "▁"
_PRETOKEN = re.compile(f"{_BLANK}+[^{_BLANK}]*")
#: Piece counts kept per Python process; beyond that the table starts anew.
MAX_PRETOKENS = 400_000


def pretokens(text: str) -> Counter[str]:
    """Pre-tokens of a text with their frequencies; each is written with blanks as U+2581."""
    if not text:
        return Counter()
    if "  " not in text and _BLANK not in text and text[0] != " " and text[-1] != " ":
        return Counter(text.split(" "))
    found = Counter(_PRETOKEN.findall(_BLANK + text.replace(" ", _BLANK)))
    return Counter({word[1:]: n for word, n in found.items()})


class PieceCounts(dict):
    """Pieces per pre-token; a pre-token is keyed without its first blank."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)

    def total(self, text: str) -> int:
        frequencies = pretokens(text)
        if len(self) > MAX_PRETOKENS:
            self.clear()
        if missing := [word for word in frequencies if word not in self]:
            plain = [word.replace(_BLANK, " ") for word in missing]
            for word, ids in zip(missing, self.processor.encode(plain, num_threads=1)):
                self[word] = len(ids) if word else 1
        return sum(n * self[word] for word, n in frequencies.items())


@lru_cache(2)
def _piece_counts(model: bytes) -> PieceCounts:
    return PieceCounts(model)


def token_counter(spark: SparkSession, model_file: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to its token count (bigint).

    ``model_file`` is a sentencepiece model whose pieces never span a word's
    end (checked); it defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``. It is read
    here once and sent to the tasks. No begin, end or other special token is
    added, and special strings in a text count as the ordinary text they are.
    A null text counts as empty, which has 0 tokens.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    processor = PieceCounts(model).processor
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(re.search(f"[^{_BLANK}]{_BLANK}", piece) for piece in pieces):
        raise ValueError(f"{path} has pieces that span words; its counts can't be added up by word")
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _piece_counts(shared.value)
        for texts in batches:
            yield texts.fillna("").map(counts.total).astype("int64")

    return count
