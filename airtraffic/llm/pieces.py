"""SentencePiece BPE encoding and decoding, implemented as vectorised merge rounds.

The distinct words in a chunk of texts are concatenated into one symbol array. Each round finds every word's best-ranked
pair with a segmented minimum, merges its leftmost occurrence in all words at once, and compacts the arrays. Words with
no mergeable pair are excluded from later rounds. Words are also split between characters that are never adjacent in any
piece, since no merge can join them; this limits the number of rounds for scripts without spaces, URLs and encoded data.

The sentencepiece package is only used to load the model file and to verify the encoder's output on probe texts.
"""

import heapq
import os
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.llm.batches import (
    as_bytes,
    chunked_udf,
    list_array,
    sizes_to_offsets,
    pack_binary_array,
    concat_ranges,
    struct_array,
    unpack_binary_array,
)

WORD_MARK = "▁"
NO_PAIR = np.iinfo(np.int32).max
# A word needs one round per merge. Words longer than this are merged with a heap to avoid quadratic cost.
MAX_ROUNDS = 200
# Larger chunks have fewer distinct words per byte.
ENCODE_CHUNK_BYTES = 2 << 20
PROBE_TEXT = (
    "  Ａ probe,\twith <s>  2024 odd\u00a0ﬁgures:\n\U0010fffd e\u0301" + " " * 40
)


def get_model_path(
    name: str = "piece_bpe_32k.model", model_dir: str | None = None
) -> str:
    return os.path.join(model_dir or os.environ["TOKENIZER_DIR"], name)


class PieceModel:
    """Lookup tables for a BPE model with byte fallback, a dummy prefix and no other normalisation."""

    def __init__(self, path: str) -> None:
        processor = _load_processor(path)
        self.size = processor.vocab_size()
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        ids = list(range(self.size))
        pieces = processor.id_to_piece(ids)
        scores = np.array(processor.get_score(ids))
        self.is_control = np.array(processor.is_control(ids))
        self.is_byte = np.array(processor.is_byte(ids))
        is_normal = ~(
            self.is_control | self.is_byte | np.array(processor.is_unknown(ids))
        )
        vocab = {
            pieces[piece_id].replace(WORD_MARK, " "): piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }

        # An out-of-vocabulary character gets a temporary id above the vocabulary range until byte fallback is applied.
        def to_symbol(text: str) -> int | None:
            return vocab.get(text, self.size + ord(text) if len(text) == 1 else None)

        char_pieces = sorted(
            (ord(piece), piece_id)
            for piece, piece_id in vocab.items()
            if len(piece) == 1
        )
        self.code_points, self.letter_ids = np.array(char_pieces).T
        splits = (
            (to_symbol(piece[:i]), to_symbol(piece[i:]), vocab[piece])
            for piece in vocab
            for i in range(1, len(piece))
        )
        pairs = sorted(
            (left << 32 | right, piece_id)
            for left, right, piece_id in splits
            if None not in (left, right)
        )
        self.pair_keys, self.pair_ids = np.ascontiguousarray(np.array(pairs).T)
        self.pair_ranks = np.unique(-scores, return_inverse=True)[1][
            self.pair_ids
        ].astype(np.int32)
        self.bonds = np.unique(
            [
                ord(left) << 32 | ord(right)
                for piece in vocab
                for left, right in pairwise(piece)
            ]
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        surfaces = [
            piece.replace(WORD_MARK, " ").encode() if normal else b""
            for piece, normal in zip(pieces, is_normal)
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array(surfaces, pa.binary())
        self.opens_word = is_normal & [piece.startswith(WORD_MARK) for piece in pieces]

        probe = [
            PROBE_TEXT,
            " ".join(piece for piece, score in zip(pieces, scores) if score == 0),
        ]
        if not self.is_byte.any() or self.encode(
            pa.array(probe)
        ).to_pylist() != processor.encode(probe, num_threads=1):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves texts unnormalised"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids, including the BOS and EOS ids."""
        prefixed = [
            b" " + text.replace(WORD_MARK.encode(), b" ") if text else b""
            for text in as_bytes(texts)
        ]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in prefixed])
        # No piece has a space after a non-space character, so merges never cross the start of a run of spaces.
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(pack_binary_array(data, np.diff(word_offsets)))
        ids, counts = self._encode_words(words.dictionary.cast(pa.string()))
        word_ids = words.indices.to_numpy()
        flat_ids = ids[
            concat_ranges(sizes_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        token_offsets = sizes_to_offsets(counts[word_ids])[
            np.searchsorted(word_offsets, text_offsets)
        ]
        with_bos_eos = np.insert(
            flat_ids,
            token_offsets.repeat(2)[1:-1],
            [self.begin_id, self.end_id] * len(texts),
        )
        return list_array(with_bos_eos, np.diff(token_offsets) + 2)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping control ids and replacing each invalid UTF-8 byte with U+FFFD."""
        ids = id_lists.flatten().fill_null(self.end_id).to_numpy()
        bounds = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError("token id outside the vocabulary")
        surfaces = self.surfaces.take(ids)
        offsets = np.frombuffer(surfaces.buffers()[1], np.int32)
        data = memoryview(surfaces.buffers()[2] or b"")
        non_control = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        texts = []
        for first, end in zip(
            non_control[np.searchsorted(non_control, bounds[:-1])].tolist(),
            bounds[1:].tolist(),
        ):
            # Strip the dummy prefix. A control id terminates a byte sequence, so no character can span one.
            start = (
                offsets[first] + self.opens_word[ids[first]]
                if first < end
                else offsets[end]
            )
            breaks = offsets[first:end][self.is_control[ids[first:end]]].tolist()
            texts.append(
                "".join(
                    _decode_utf8(data[low:high])
                    for low, high in pairwise([start, *breaks, offsets[end]])
                )
            )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count per word."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<i4"
        )
        symbol_table = self.size + np.arange(
            max(code_points.max(initial=0), self.code_points[-1]) + 1
        )
        symbol_table[self.code_points] = self.letter_ids
        symbols = symbol_table[code_points]
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)

        pieces = self._merge(symbols, self._unbreakable_lengths(code_points, word_ids))
        pieces, word_ids = pieces[pieces >= 0], word_ids[pieces >= 0]

        is_unknown = pieces >= self.size
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in (pieces[is_unknown] - self.size).tolist()
        ]
        repeats = np.ones(len(pieces), np.int64)
        repeats[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = pieces.repeat(repeats).astype(np.int32)
        ids[is_unknown.repeat(repeats)] = self.byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return ids, np.bincount(word_ids.repeat(repeats), minlength=len(words))

    def _unbreakable_lengths(
        self, code_points: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the segment lengths after splitting the words at every character bigram that no piece contains."""
        keys = code_points[:-1].astype(np.int64) << 32 | code_points[1:]
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = (word_ids[1:] != word_ids[:-1]) | (
            self.bonds[np.searchsorted(self.bonds, keys, "right") - 1] != keys
        )
        return np.diff(np.flatnonzero(is_start), append=len(code_points))

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges per word, returning each piece id at its first character's position and -1 elsewhere."""
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        is_long = lengths > MAX_ROUNDS
        pieces = np.full(len(symbols), -1)
        short_idx = np.flatnonzero(~is_long[word_ids])
        pieces[short_idx] = self._merge_in_rounds(
            symbols[short_idx], word_ids[short_idx]
        )
        for start, length in zip(
            sizes_to_offsets(lengths)[:-1][is_long], lengths[is_long]
        ):
            pieces[start : start + length] = self._merge_by_heap(
                symbols[start : start + length]
            )
        return pieces

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge rank (`NO_PAIR` if not mergeable) and the merged piece id for each symbol pair."""
        keys = left << 32 | right
        idx = np.searchsorted(self.pair_keys, keys, "right") - 1
        return (
            np.where(self.pair_keys[idx] == keys, self.pair_ranks[idx], NO_PAIR),
            self.pair_ids[idx],
        )

    def _merge_in_rounds(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        pieces, positions = np.full(len(symbols), -1), np.arange(
            len(symbols), dtype=np.int32
        )
        ranks, merged = np.full(len(symbols), NO_PAIR, np.int32), np.zeros(
            len(symbols), np.int32
        )
        changed = positions
        while len(symbols):
            ranks[changed] = NO_PAIR
            is_last = np.append(word_ids[1:] != word_ids[:-1], True)
            changed = changed[~is_last[changed]]
            ranks[changed], merged[changed] = self._look_up(
                symbols[changed], symbols[changed + 1]
            )

            sizes = np.diff(np.flatnonzero(is_last), prepend=-1)
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)),
                sizes_to_offsets(sizes)[:-1],
            )
            has_pair = best >> 32 != NO_PAIR
            leftmost = best[has_pair] & 0xFFFFFFFF
            is_active = has_pair.repeat(sizes)
            pieces[positions[~is_active]] = symbols[~is_active]

            symbols[leftmost], is_active[leftmost + 1] = merged[leftmost], False
            is_changed = np.zeros(len(symbols), bool)
            is_changed[leftmost] = is_changed[leftmost - 1] = True
            active = np.flatnonzero(is_active)
            symbols, word_ids, positions, ranks, merged = (
                arr[active] for arr in (symbols, word_ids, positions, ranks, merged)
            )
            changed = np.flatnonzero(is_changed[active])
        return pieces

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one very long word using a heap, in the same order as `_merge_in_rounds`."""
        symbols, pair_cache, heap = word.tolist(), {}, []
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))

        def get_merge(left: int) -> tuple[int, int]:
            if left < 0 or symbols[left] < 0 or next_idx[left] == len(symbols):
                return NO_PAIR, -1
            pair = symbols[left], symbols[next_idx[left]]
            if pair not in pair_cache:
                pair_cache[pair] = tuple(map(int, self._look_up(*np.array(pair))))
            return pair_cache[pair]

        def push_candidates(positions: Sequence[int]) -> None:
            for left in positions:
                if (rank := get_merge(left)[0]) != NO_PAIR:
                    heapq.heappush(heap, rank << 32 | left)

        push_candidates(range(len(symbols)))
        while heap:
            queued_rank, left = divmod(heapq.heappop(heap), 1 << 32)
            rank, piece_id = get_merge(left)
            if rank == queued_rank:
                right = next_idx[left]
                (
                    symbols[left],
                    symbols[right],
                    next_idx[left],
                    prev_idx[next_idx[right]],
                ) = (piece_id, -1, next_idx[right], left)
                push_candidates((prev_idx[left], left))
        return symbols


def encode(
    docs: DataFrame, model: PieceModel, output: str = "token_ids", packed: bool = False
) -> DataFrame:
    """Encode each row's full `text` as token ids in the `output` column, replacing any column of that name.

    The ids are an array of ints, or with `packed` a binary value of little-endian unsigned 32-bit integers. Null text
    is treated as empty and yields only the BOS and EOS ids. Rows are encoded independently, without a shuffle.
    """
    kernel = (
        (lambda texts: _pack_token_ids(model.encode(texts))) if packed else model.encode
    )
    encode_udf = chunked_udf(
        kernel, "binary" if packed else "array<int>", ENCODE_CHUNK_BYTES
    )
    return docs.withColumn(output, encode_udf(_valid_text()))


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode the token ids in `ids_col` (array or packed binary) to text in the `output` column.

    Null or empty input decodes to an empty string. Null elements are skipped, and out-of-range ids raise an error.
    """
    if df.select(ids_col).dtypes[0][1] == "binary":
        return df.withColumn(
            output,
            chunked_udf(
                lambda packed: model.decode(_unpack_token_ids(packed)), "string"
            )(ids_col),
        )
    return df.withColumn(
        output, chunked_udf(model.decode, "string")(F.col(ids_col).cast("array<int>"))
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add packed `token_ids`, as in `encode`, and their `decoded` text, using one Python worker per task, not two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        id_lists = model.encode(texts)
        return struct_array(
            token_ids=_pack_token_ids(id_lists), decoded=model.decode(id_lists)
        )

    result = chunked_udf(
        round_trip, "token_ids binary, decoded string", ENCODE_CHUNK_BYTES
    )(_valid_text())
    fields = {name: F.col("decoded")[name] for name in ("token_ids", "decoded")}
    return docs.withColumn("decoded", result).withColumns(fields)


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _load_processor(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    return pack_binary_array(
        id_lists.flatten().to_numpy().astype("<u4"), id_lists.value_lengths().to_numpy()
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    return list_array(*unpack_binary_array(packed, "<i4"))


def _decode_utf8(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", str(data, "utf-8", "surrogateescape")
        )
