"""SentencePiece encoding and decoding that produces the same ids and texts as the ``sentencepiece`` library.

The library loads the model and normalises the text. Each task then concatenates the distinct words of a batch and
segments them in one pass, so the cost of a word is independent of its frequency. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from musterroll.llm.documents import text_or_empty
from musterroll.llm.piece_lattice import Lattice, to_code_points
from musterroll.llm.workers import (
    map_bounded_batches,
    prepare_workers,
    release_memory,
    slice_by_bytes,
    get_utf8_buffers,
)

SPACE_MARK = "▁"
# Size in bytes of each chunk of a batch's distinct words. One suffix array is built per chunk.
INDEX_BYTES = 1 << 18


@dataclass
class PieceModel:
    """A BPE or unigram SentencePiece model. User-defined symbols are treated as ordinary pieces."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return PieceModel, (self.content,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalise = self._processor.normalize
        words, offsets = self._words(
            pa.array((normalise(text.as_py()) for text in texts), pa.string())
        )
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string())
        segmented = pa.concat_arrays(
            [
                self._segment(distinct[chunk])
                for chunk in slice_by_bytes(distinct, INDEX_BYTES)
            ]
        )
        ids_by_word = segmented.take(dict_encoded.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[offsets]
        if self._byte_ids is None:
            ids, offsets = _collapse_runs(ids, offsets, self._processor.unk_id())
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        offsets = np.cumulative_sum(
            token_ids.value_lengths().fill_null(0).to_numpy(), include_initial=True
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), pa.scalar(b"")
        )
        prefix = " " if self._processor.normalize("a").startswith(SPACE_MARK) else ""
        return pa.array(
            (
                text.as_py().decode(errors="replace").removeprefix(prefix)
                for text in joined
            ),
            pa.string(),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split between characters that are not adjacent in any piece. Return the words and per-text word offsets."""
        content, offsets = get_utf8_buffers(texts)
        boundaries = np.ones(len(content) + 1, bool)
        boundaries[1:-1] = self._may_cut[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return words, boundaries.searchsorted(offsets)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        code_points = to_code_points(
            pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
                0
            ].as_py()
            + " "
        )
        separators = np.cumsum(pc.utf8_length(words).to_numpy() + 1) - 1
        symbols = self._lattice.symbols(code_points)
        symbols[separators] = 0
        starts, pieces = self._lattice.path(symbols, self._by_merges)

        word_ends = starts.searchsorted(separators)
        counts = np.ones(len(pieces), np.int64)
        is_fallback = (pieces == self._lattice.unknown) & (self._byte_ids is not None)
        is_fallback[word_ends], counts[word_ends] = False, 0
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in code_points[starts[is_fallback]].tolist()
        ]
        counts[is_fallback] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(pieces, counts).astype(np.int32)
        if fallback_bytes:
            ids[np.repeat(is_fallback, counts)] = self._byte_ids[
                np.frombuffer(b"".join(fallback_bytes), np.uint8)
            ]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)[word_ends]), ids)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _text_pieces(self) -> dict[int, str]:
        model = self._processor
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = (
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        return {piece_id: model.id_to_piece(piece_id) for piece_id in ids}

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        can_split = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        for piece in self._text_pieces.values():
            for first, second in pairwise(piece.encode()):
                can_split[first << 8 | second] = False
        return can_split

    @cached_property
    def _lattice(self) -> Lattice:
        scores = {
            piece_id: self._processor.get_score(piece_id)
            for piece_id in self._text_pieces
        }
        return Lattice(self._text_pieces, scores, self._processor.unk_id())

    @cached_property
    def _by_merges(self) -> bool:
        """Whether the model is BPE. The library does not expose the type, but only unigram supports n-best encoding."""
        try:
            return not self._processor.nbest_encode("a", nbest_size=1)
        except RuntimeError:
            return True

    @cached_property
    def _byte_ids(self) -> np.ndarray | None:
        """The piece id for each byte value, or None if the model has no byte fallback."""
        ids = [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return np.array(ids) if all(map(self._processor.is_byte, ids)) else None

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self._processor
        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece_id, piece in self._text_pieces.items()
        }
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        if self._byte_ids is not None:
            surfaces |= {
                piece_id: bytes([byte])
                for byte, piece_id in enumerate(self._byte_ids.tolist())
            }
        return pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(model.vocab_size())]
        )


def _collapse_runs(
    ids: np.ndarray, offsets: np.ndarray, target_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``target_id`` within each text, and return the new ids and offsets."""
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = (ids[1:] == target_id) & (ids[:-1] == target_id)
    is_repeat[offsets] = False
    return ids[~is_repeat[:-1]], offsets - np.cumsum(is_repeat)[offsets]


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    No BOS or EOS token is added. A null or empty text has no tokens and round-trips. A text that contains a literal
    ``SPACE_MARK``, or is changed by normalisation, does not. Ties between merges go to the leftmost one. Duplicate
    rows and null ids are encoded like any other row. Other columns are ignored, and empty input gives empty output.
    Long texts are not truncated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_and_verify(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Encode and verify one batch at a time, releasing memory after each because ids are larger than their text."""
        for batch in batches:
            token_ids = broadcast_model.value.encode(batch["text"])
            round_trip = pc.equal(
                broadcast_model.value.decode(token_ids), batch["text"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "round_trip": round_trip,
                }
            )
            release_memory()

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    encoded = map_bounded_batches(
        texts,
        encode_and_verify,
        "doc_id bigint, token_ids array<int>, round_trip boolean",
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "round_trip",
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode to the unknown piece,
    and invalid UTF-8 bytes to U+FFFD.
    """
    prepare_workers(encoded.sparkSession)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(token_ids)

    return encoded.select("doc_id", decode("token_ids").alias("text"))
