"""Token counts of whole texts, as the tokenizer's own library gives them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta

MARKER = "▁"  # stands for a space in SentencePiece vocabularies
_SINGLE_SPACE = re.compile(r"(?<=[^ ]) (?=[^ ])")
_PART = 100_000  # characters of a long text passed to the library at a time


def cuts_at_spaces(model) -> bool:
    """Whether no piece of a SentencePiece model reaches over a space that follows another character."""
    ends_words = model.trainer_spec.treat_whitespace_as_suffix
    return not ends_words and not any(MARKER in p.piece.lstrip(MARKER) for p in model.pieces)


def safe_parts(text: str, size: int) -> Iterator[str]:
    """Cut a text before a space that stands between two other characters, each part at least ``size`` long.

    That space is left out: the library puts one before every text it is given,
    so the parts have the tokens that they have in place.
    """
    start = 0
    while match := _SINGLE_SPACE.search(text, start + size):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


@lru_cache(maxsize=4)
def counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, without begin, end or added special tokens.

    ``.model`` files are read by sentencepiece, ``.json`` files by tokenizers.
    """
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    plain = model.normalizer_spec
    free = not plain.precompiled_charsmap and not plain.remove_extra_whitespaces and plain.add_dummy_prefix
    safe = free and cuts_at_spaces(model)

    def count(texts: list[str]) -> list[int]:
        parts = [list(safe_parts(text, _PART)) if safe and len(text) > _PART else [text] for text in texts]
        sizes = iter(map(len, processor.encode([part for own in parts for part in own], num_threads=1)))
        return [sum(islice(sizes, len(own))) for own in parts]

    return count


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text with the tokenizer file ``tokenizer``.

    The file must be at this path on every executor. ``documents`` has ``doc_id``
    and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens). A null text counts as empty: no bytes, no tokens. Repeated
    rows each get a row; an empty table gives an empty result.

    Only counts leave the Python workers. Texts are passed to the library in
    runs of about a megabyte, long ones in parts that end where no token can
    reach across.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            tokens = []
            for run in ta.slices(texts):
                tokens += count(texts.slice(run.first, run.end - run.first).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
