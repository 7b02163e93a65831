"""SentencePiece models run by the tokenizers library: encoding to ids and back.

The model file is a protobuf message. From it follow the normaliser, the marker
that stands for spaces, the pieces with their scores (as a unigram model, or as
merge ranks of a BPE model) and the byte pieces that spell unknown characters.
The rebuilt tokenizer encodes batches on several threads.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from . import text_arrays as ta
from .token_counts import MARKER, cuts_at_spaces


_REMEMBERED = 400_000  # words whose tokens a worker keeps
_JOINED = 1000  # words encoded as one text


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """The pairs that form a piece, best piece first."""
    order = {piece: i for i, piece in enumerate(scores)}
    pairs = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                pairs.append((-score, order[piece], order[left], left, right))
    return [(left, right) for *_, left, right in sorted(pairs)]


def tokenizer_from(model: ModelProto) -> Tokenizer:
    """The tokenizers-library equivalent of a SentencePiece unigram or BPE model."""
    pieces, spec = model.pieces, model.normalizer_spec
    unknown = next(i for i, p in enumerate(pieces) if p.type == p.UNKNOWN)
    if model.trainer_spec.model_type == TrainerSpec.BPE:
        usable = {p.piece: p.score for p in pieces if p.type in (p.NORMAL, p.USER_DEFINED)}
        core = models.BPE(
            vocab={p.piece: i for i, p in enumerate(pieces)},
            merges=_merges(usable),
            unk_token=pieces[unknown].piece,
            fuse_unk=True,
            byte_fallback=model.trainer_spec.byte_fallback,
        )
    elif model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, model.trainer_spec.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")

    steps: list = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    steps.append(normalizers.Replace(" ", MARKER))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    if cuts_at_spaces(model):  # then words can be encoded (and remembered) one by one
        words = Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(words, "isolated")
    undo: list = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    if spec.add_dummy_prefix:
        undo.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(undo)
    return tokenizer


class Codec:
    """A rebuilt tokenizer beside the original library's, with the tokens of words seen lately.

    ``by_words`` tells whether texts can be cut at spaces: then equal words have
    equal tokens wherever they stand, and each is encoded once.
    """

    def __init__(self, tokenizer: Tokenizer, original: SentencePieceProcessor, by_words: bool):
        self.tokenizer, self.original, self.by_words = tokenizer, original, by_words
        pieces = map(original.id_to_piece, range(original.get_piece_size()))
        self._opens = np.array([p.startswith(MARKER) for p in pieces])  # tokens that begin a word
        self.forget()

    def forget(self) -> None:
        self._place: dict[int, int] = {}
        self.ids = np.zeros(0, np.int32)  # tokens of all words, one after the other
        self.ends = np.zeros(1, np.int64)  # where each word's tokens end
        self.same = np.zeros(0, bool)  # the original library agrees
        self.back = np.zeros(0, bool)  # they decode to the word

    def _learn(self, hashes: list[int], words: list[str], size: int) -> None:
        """Encode new words, ``size`` of them as one text, and check them against the original library."""
        groups = [words[i : i + size] for i in range(0, len(words), size)]
        texts = [" ".join(group) for group in groups]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        theirs = self.original.encode(texts, num_threads=1)
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        sizes, same, whole, kept, again = [], [], [], [], []
        for i, group in enumerate(groups):
            own = np.array(ids[i], np.int32)
            begins = np.flatnonzero(self._opens[own]) if len(group) > 1 else np.zeros(1, np.int64)
            good = ids[i] == theirs[i], texts[i] == back[i]
            if len(group) > 1 and not (all(good) and len(begins) == len(group)):
                again.append((hashes[i * size : i * size + len(group)], group))
                continue
            sizes.append(np.diff(np.append(begins, len(own))))
            same.append(np.full(len(group), good[0]))
            whole.append(np.full(len(group), good[1]))
            kept.append(own)
            first = self.same.size + sum(map(len, same[:-1]))
            self._place.update(zip(hashes[i * size : i * size + len(group)], range(first, first + len(group))))
        if kept:
            self.same, self.back = np.concatenate([self.same, *same]), np.concatenate([self.back, *whole])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes)))
            self.ids = np.concatenate([self.ids, *kept])
        for own_hashes, group in again:
            self._learn(own_hashes, group, 1)

    def places(self, hashes: list[int], word: Callable[[int], str]) -> np.ndarray:
        """Position in the tables of each hashed word; ``word(i)`` gives the text of an unknown one."""
        if self.ends.size + len(hashes) > _REMEMBERED:
            self.forget()
        new = [i for i, h in enumerate(hashes) if h not in self._place]
        words = [word(i) for i in new]
        # Plain words are joined into longer texts, whose tokens tell where each word begins.
        joined = [self.by_words and w != "" and " " not in w and MARKER not in w for w in words]
        plain, odd = list(compress(new, joined)), list(compress(new, map(not_, joined)))
        self._learn([hashes[i] for i in plain], list(compress(words, joined)), _JOINED)
        self._learn([hashes[i] for i in odd], list(compress(words, map(not_, joined))), 1)
        return np.fromiter(map(self._place.__getitem__, hashes), np.int64, len(hashes))


@lru_cache(maxsize=2)
def load(path: str) -> Codec:
    os.environ.setdefault("RAYON_NUM_THREADS", "2")  # threads of a batch; executors run several tasks
    model = ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    spec = model.normalizer_spec
    free = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.add_dummy_prefix
    original = SentencePieceProcessor(model_proto=model.SerializeToString())
    return Codec(tokenizer_from(model), original, free and cuts_at_spaces(model))


def _units(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each word with the spaces before it starts, and each text's first such unit.

    Every text that is not empty begins with an added space. Spaces at its end
    belong to its last unit.
    """
    data, begins = texts.data, texts.offsets[:-1]
    space = data == 0x20
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    last_solid = np.maximum.accumulate(np.where(space, -1, np.arange(len(data))))[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1]
    ends = texts.offsets[1:][np.diff(texts.offsets) > 0]
    trailing = last_solid + 1
    starts[trailing[trailing < ends]] = False
    starts[begins] = True
    starts = np.flatnonzero(starts[:-1])
    return starts, np.searchsorted(starts, texts.offsets)


def encode(codec: Codec, column: pa.Array) -> Iterator[tuple[pa.ListArray, pa.Array, pa.Array]]:
    """Token ids of texts, whether they equal the original library's, and whether they decode to the text.

    One result for each run of about a megabyte of text.
    """
    column = pc.fill_null(column, "")
    if codec.by_words:
        column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise("", column, " "))
    for texts in ta.slices(column):
        if codec.by_words:
            starts, firsts = _units(texts)
            hashes = ta.run_hashes(texts.data, starts, np.append(starts[1:], len(texts.data)))
        else:
            firsts = np.arange(len(texts.offsets))
            starts, hashes = texts.offsets[:-1], np.arange(len(texts.offsets) - 1)
        ends = np.append(starts[1:], len(texts.data))
        keys, sample, unit = np.unique(hashes, return_index=True, return_inverse=True)
        raw, skip = texts.data.tobytes(), int(codec.by_words)
        begin, end = starts[sample].tolist(), ends[sample].tolist()
        if not codec.by_words:
            codec.forget()
        unit = codec.places(keys.tolist(), lambda i: raw[begin[i] + skip : end[i]].decode())[unit]
        counts = codec.ends[unit + 1] - codec.ends[unit]
        ends_at = np.concatenate([[0], np.cumsum(counts)])
        tokens = codec.ids[np.repeat(codec.ends[unit] - ends_at[:-1], counts) + np.arange(ends_at[-1])]
        wrong = [np.concatenate([[0], np.cumsum(~good[unit])])[firsts] for good in (codec.same, codec.back)]
        yield (
            pa.ListArray.from_arrays(pa.array(ends_at[firsts].astype(np.int32)), pa.array(tokens)),
            *(pa.array(np.diff(w) == 0) for w in wrong),
        )


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """Token ids of every whole text, without begin and end tokens.

    ``model`` is the path of a SentencePiece model file, the same on every
    executor. ``documents`` has ``text``; all columns are kept except ``text`` and
    any that are named like the new ones: ``token_ids``, ``n_tokens``,
    ``same_as_original`` (the sentencepiece library gives the same ids) and
    ``round_trip`` (decoding gives the text again; false for texts that hold the
    marker character itself).

    A null text counts as empty and has no tokens. Repeated rows each get a row;
    an empty table gives an empty result.
    """
    added = {
        "token_ids": ArrayType(IntegerType()),
        "n_tokens": LongType(),
        "same_as_original": BooleanType(),
        "round_trip": BooleanType(),
    }
    kept = [c for c in documents.columns if c != "text" and c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(model)
        for batch in batches:
            row = 0
            for ids, same, back in encode(codec, batch.column("text")):
                others = [batch.column(c).slice(row, len(ids)) for c in kept]
                row += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [*others, ids, pc.list_value_length(ids).cast(pa.int64()), same, back], names=[*kept, *added]
                )

    schema = StructType([documents.schema[c] for c in kept])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return documents.select(*[documents[c] for c in kept], "text").mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """The texts of ``token_ids`` in a column ``text``; other columns are kept. Null ids give an empty text."""
    kept = [c for c in encoded.columns if c not in ("token_ids", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(model).tokenizer
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                ids = [own or [] for own in part.column("token_ids").to_pylist()]
                texts = pa.array(tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], texts], names=[*kept, "text"])

    schema = StructType([encoded.schema[c] for c in kept]).add("text", "string")
    return encoded.select(*[encoded[c] for c in kept], "token_ids").mapInArrow(run, schema)
